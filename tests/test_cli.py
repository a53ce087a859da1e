from __future__ import annotations

import pytest

from shoptrail.cli import EXIT_CHECK_FAILED, main
from shoptrail.sources.stored_table import VersionedTable
from tests.helpers import purchase, table, write_files
from tests.made_up_shop import CSV_HEADER


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the exit code and stdout."""

    def run_cli(command: str) -> tuple[int, str]:
        exit_code = main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return exit_code, capsys.readouterr().out

    return run_cli


def test_lists_and_runs_queries_by_name(run, shop_dir):
    assert "channel_revenue: " in run("list")[1]
    exit_code, output = run(f"query revenue_completeness {shop_dir} --as-of 2025-04-09")
    assert exit_code == 0 and "2025-04-09" in output
    with pytest.raises(SystemExit):
        run(f"query no_such_query {shop_dir}")


def test_failed_audit_sets_exit_code(run, tmp_path):
    csv_text = "event_name,event_timestamp,value\npurchase,2025-03-01,-1\n"
    write_files(tmp_path, {"in/a.csv": csv_text})
    exit_code, output = run("audit @/in @/report")
    assert exit_code == EXIT_CHECK_FAILED and "negative_revenue" in output
    assert run("audit @/in @/report")[0] == run("audit @/nowhere @/other")[0] == 1
    assert "bad_value" in run("clean @/in @/clean")[1]


def test_end_to_end_from_csv_import_to_alerts(run, tmp_path):
    write_files(tmp_path, {"in/a.csv": f"{CSV_HEADER}\nc,/,,2025-03-01,purchase,,\n"})
    assert run("import @/in @/model")[0] == 0
    assert run("alert @/model/transactions --as-of 2025-03-02")[0] == EXIT_CHECK_FAILED
    assert run("alert @/model/transactions --as-of 2025-03-03")[0] == 0
    assert "OVERALL SUMMARY" in run("report @/model/transactions")[1]
    exit_code, output = run("monitor @/in @/monitoring --sessions @/model/sessions")
    assert exit_code == EXIT_CHECK_FAILED and "Severe pipeline problem" in output
    assert "alert_history" in run("purge @/monitoring")[1]


def test_runs_jobs_on_raw_events_table(run, spark, tmp_path):
    table(spark, "raw_events", [purchase("2025-03-01")]).write.parquet(
        str(tmp_path / "raw")
    )
    assert "inserted" in run("refresh @/raw @/model first")[1]
    assert run("stream sessions @/raw @/live")[0] == 0
    assert run("daily @/raw @/monitoring")[0] == 0
    assert run("daily @/raw @/monitoring --last-day 2025-03-03")[0] == EXIT_CHECK_FAILED
    (staged_partition,) = (tmp_path / "monitoring").glob(
        "staged_events/data/*/delivery_date=2025-03-02"
    )
    assert (
        f"No longer used: {staged_partition.parent}"
        in run("purge @/monitoring --as-of 2025-06-01")[1]
    )
    assert run("deadline @/monitoring --as-of 2025-03-02")[0] == 0
    assert run("deadline @/monitoring --as-of 2025-03-04")[0] == EXIT_CHECK_FAILED


def test_unused_lists_only_superseded_table_directories(run, spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path / "table")
    versioned_table.replace(spark.range(1))
    (superseded_dir,) = (tmp_path / "table" / "data").iterdir()
    versioned_table.replace(spark.range(2))
    assert run("unused @/table") == (0, f"{superseded_dir}\n")

    write_files(tmp_path, {"other/data/precious/a.csv": "x"})
    assert run("unused @/other") == (0, "")
