"""The command line runs a job and prints its rows."""

from __future__ import annotations

import os

from panelforge import __main__ as cli


def test_cli_lists_every_job_and_runs_one(spark, data_dir, capsys):
    assert "universe_assets" in cli.job_names() and "ingest_panel" in cli.job_names()
    assert cli.main(["watchlist_check", os.path.join(data_dir, "sf0.01"), "--show", "5"]) == 0
    out = capsys.readouterr().out
    assert "watchlist_check:" in out and "n_listed" in out
