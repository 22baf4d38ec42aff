"""Provider profile snapshots: parsing and per-symbol attributes.

Payloads are JSON objects as text. They are parsed with Spark's JSON reader
into ``map<string,string>``: strings come back unquoted with escapes decoded,
numbers and booleans as they are written, JSON null as a NULL value, and nested
values as JSON text. Malformed text parses to NULL and is flagged invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.columns import numeric_coerce
from panelforge.policy import UNKNOWN_SECTOR
from panelforge.sources.bars import fetch_version

ATTRS_TYPE = "map<string,string>"
#: What stands before a number since the last one, whole strings included, and the number.
_NUMBER_IN_JSON = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'


def _last_entries(entries: Column) -> Column:
    """A map of the last entry of each key."""

    def is_last(e: Column, i: Column) -> Column:
        later = F.slice(entries, i + 2, F.size(entries))
        return ~F.exists(later, lambda x: x["key"] == e["key"])

    distinct_keys = F.size(F.array_distinct(F.transform(entries, lambda e: e["key"]))) == F.size(entries)
    return F.map_from_entries(F.when(distinct_keys, entries).otherwise(F.filter(entries, is_last)))


def parse_payload(payload: str | Column = "payload") -> Column:
    """Struct of ``valid`` (a single JSON object) and ``attrs`` (its top-level keys)."""
    p = F.col(payload) if isinstance(payload, str) else payload
    # As the only element of an array, a payload can't hide text after its object.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = lambda text: F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{ATTRS_TYPE}>", strict)
    parsed = read(p)
    valid = F.coalesce((F.size(parsed) == 1) & parsed[0].isNotNull(), F.lit(False))
    # The reader rewrites numbers (1.50 becomes 1.5), but not if they are quoted. Nested values keep the reader's text.
    as_written = F.get(read(F.regexp_replace(p, _NUMBER_IN_JSON, '$1"$2"')), F.lit(0))
    nested = lambda v: v.startswith("{") | v.startswith("[")
    entries = F.zip_with(F.map_entries(F.get(parsed, F.lit(0))), F.map_values(as_written), lambda e, v: F.struct(e["key"], F.when(nested(e["value"]), e["value"]).otherwise(v)))
    return F.struct(valid.alias("valid"), F.when(valid, _last_entries(entries)).alias("attrs"))


def asset_profile_scan(asset_profiles: DataFrame) -> DataFrame:
    """One row per landed profile (repeats kept) with its validity and key-value map."""
    return asset_profiles.select(
        "ticker", "run_id", "fetched_at", parse_payload("payload").alias("p")
    ).select("ticker", "run_id", "fetched_at", "p.valid", "p.attrs")


def _integral(text: Column) -> Column:
    """Integral part of a numeric text, as a long; NULL when not a number. Digits after the point are cut, never rounded."""
    number = F.trim(text)
    plain = F.regexp_extract(number, r"^([+-]?\d+)(\.\d*)?$", 1)
    return F.when(plain != "", plain.try_cast("bigint")).otherwise(number.try_cast("decimal(38,18)").try_cast("bigint"))


def _key(attrs: Column, key: str) -> Column:
    return F.map_contains_key(attrs, F.lit(key))


def latest_profiles(asset_profiles: DataFrame) -> DataFrame:
    """Latest landed payload per ticker: latest fetch, then larger run id.

    A grouped ``max_by`` lets Spark keep one payload per ticker and input
    partition before the shuffle, so a symbol profiled in every run costs no
    more network than any other.
    """
    return asset_profiles.groupBy("ticker").agg(
        F.max_by("payload", fetch_version()).alias("payload")
    )


def latest_profile_rows(asset_profiles: DataFrame) -> DataFrame:
    """Latest landed profile row per ticker, keeping its run id and fetch time."""
    version = fetch_version()
    return asset_profiles.groupBy("ticker").agg(
        *[F.max_by(c, version).alias(c) for c in ("run_id", "fetched_at", "payload")]
    )


def attributes_of_payloads(latest: DataFrame) -> DataFrame:
    """Profile attributes of one payload per ticker (see ``profile_attributes``)."""
    parsed = latest.select("ticker", parse_payload("payload").alias("p")).select("ticker", "p.valid", "p.attrs")
    return profile_attributes(parsed)


def profile_attributes(parsed: DataFrame) -> DataFrame:
    """Sector, dividend yield and size from parsed profiles, with provider defaults.

    Defaults apply to absent keys only: a key present with JSON null stays
    NULL, and a null ``totalAssets`` does not fall back to ``marketCap``.
    """
    a = F.col("attrs")
    ok = F.col("valid")
    sector = F.when(_key(a, "sector"), a["sector"]).otherwise(F.lit(UNKNOWN_SECTOR))
    div_yield = F.when(_key(a, "dividendYield"), numeric_coerce(a["dividendYield"])).otherwise(F.lit(0.0))
    aum = (
        F.when(_key(a, "totalAssets"), _integral(a["totalAssets"]))
        .when(_key(a, "marketCap"), _integral(a["marketCap"]))
        .otherwise(F.lit(0).cast("bigint"))
    )
    return parsed.select(
        "ticker",
        ok.alias("profile_ok"),
        F.when(ok, sector).alias("sector"),
        F.when(ok, div_yield).alias("div_yield"),
        F.when(ok, aum).alias("aum"),
    )


def profile_defaults(asset_profiles: DataFrame) -> DataFrame:
    """One row per profiled ticker from its latest profile; older valid ones are not used."""
    return attributes_of_payloads(latest_profiles(asset_profiles))
