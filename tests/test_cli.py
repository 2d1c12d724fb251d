"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import cityflow.__main__ as cli
from tests.conftest import data_dir


def test_lists_every_job(capsys):
    table = cli.jobs()
    assert {"top_free_bikes", "dashboard_panels", "stream_station_feed", "map_refresh_history"} <= set(table)
    assert "records" not in table and "run_feed" not in table
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.strip().splitlines()) == len(table)


def test_runs_a_job(spark, capsys):
    assert cli.main(["run", "top_free_bikes", data_dir("odd"), "--show", "5"]) == 0
    assert "rank" in capsys.readouterr().out
