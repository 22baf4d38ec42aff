"""Reference SQL, in DuckDB's dialect, stating what each query returns.

Each relation is one ``<name>.sql`` file beside the Python code that computes
it. A file's ``-- needs:`` line names the relations it reads besides the landed
tables; ``reference_sql(name)`` assembles them into one ``WITH`` statement.
The tests run these statements over the landed Parquet tables and compare the
results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("sources", "operators", "plans")


def _path(name: str) -> Path:
    for folder in _FOLDERS:
        p = _ROOT / folder / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(f"no reference SQL for {name!r}")


def _read(name: str) -> tuple[list[str], str]:
    needs: list[str] = []
    body: list[str] = []
    for line in _path(name).read_text().splitlines():
        stripped = line.strip()
        if stripped.startswith("-- needs:"):
            needs += [n.strip() for n in stripped[len("-- needs:"):].split(",") if n.strip()]
        elif not stripped.startswith("--"):
            body.append(line)
    return needs, "\n".join(body).strip()


def available() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in (_ROOT / folder).glob("*.sql"))


def reference_sql(name: str) -> str:
    """One self-contained statement for ``name``, its dependencies as CTEs in order."""
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for dep in _read(n)[0]:
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_read(n)[1]}\n)" for n in order[:-1]]
    body = _read(name)[1]
    return f"WITH {', '.join(ctes)}\n{body}" if ctes else body


LANDED_TABLES = (
    "watchlist",
    "price_bars",
    "asset_profiles",
    "macro_downloads",
    "ingest_runs",
    "sector_fixes",
    "sector_quotas",
)
