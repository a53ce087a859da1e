"""Tests for the data quality audit of flat exports. All events, including corrupted ones, are synthetic."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from shoptrail.operators import (
    audit_report,
    free_form_times,
    ordering,
    row_checks,
    volume,
)
from shoptrail.plans import audit, cleaning, issue_exports
from shoptrail.queries import quality
from shoptrail.sources.csv_exports import write_export
from shoptrail.sources.tables import read_table
from tests.comparison import assert_tables_equal
from tests.helpers import (
    get_single_row,
    recorded_scans,
    table,
    parse_utc,
    values,
    write_files,
)


def make_flat_events(spark, **columns: list):
    return table(
        spark,
        "flat_events",
        [dict(zip(columns, row)) for row in zip(*columns.values())],
    )


def read_json_output(output_dir: Path) -> dict:
    (file,) = output_dir.glob("*.json")
    return json.loads(file.read_text())


def read_csv_output(output_dir: Path) -> list[dict]:
    texts = [file.read_text() for file in sorted(output_dir.glob("*.csv"))]
    return [
        row for text in texts for row in csv.DictReader(text.splitlines(keepends=True))
    ]


def test_purchases_after_any_add_to_cart_are_not_flagged(spark):
    event_names = ["purchase", "ADD_TO_CART", "purchase", "purchase"]
    events = make_flat_events(
        spark, event_name=event_names, user_id=["u"] * 4, client_id=[*"aabb"]
    )
    assert values(ordering.purchases_without_cart(events), "row_id") == [0]
    by_client_df = ordering.purchases_without_cart(events.drop("user_id"))
    assert values(by_client_df, "row_id", "client_id", by="row_id") == [
        (0, "a"),
        (2, "b"),
        (3, "b"),
    ]


def test_flags_spike_when_cardinality_more_than_doubles(spark):
    daily_counts = enumerate([2, 4, 9, 0, 1], start=1)
    timestamps, user_ids = zip(
        *(
            (f"2025-03-0{day}", f"u{n}")
            for day, count in daily_counts
            for n in range(count)
        )
    )
    spikes = volume.cardinality_spikes(
        make_flat_events(spark, event_timestamp=timestamps, user_id=user_ids)
    )
    assert values(spikes, "is_spike", by="event_date") == [
        False,
        False,
        True,
        False,
        True,
    ]


def test_clipping_detects_outage_masked_by_spike(spark):
    daily_counts = [20, 21] * 8 + [0, 20, 500]
    timestamps = [
        f"2025-03-{day:02d}"
        for day, count in enumerate(daily_counts, 1)
        for _ in range(count)
    ]
    daily_df = volume.clipped_volume_anomalies(
        make_flat_events(spark, event_timestamp=timestamps)
    )
    anomalies = values(daily_df.filter("is_anomaly"), "event_count", "removed_in_round")
    assert dict(anomalies) == {500: 1, 0: 2}


@pytest.mark.parametrize(
    "period, counts", [("month", [1, 0, 2]), ("week", [1, 0, 0, 0, 1, 1])]
)
def test_aggregates_volume_by_month_or_week(spark, period, counts):
    events = make_flat_events(
        spark, event_timestamp=["2025-01-31", "2025-03-02", "2025-03-03", "junk"]
    )
    volume_df = volume.volume_anomalies(events, period=period)
    assert values(volume_df, "event_count", by="event_date") == counts


def test_reports_missing_value_column(spark):
    events = make_flat_events(spark, event_name=["purchase"]).drop("value")
    assert values(row_checks.revenue_value_issues(events), "issue") == [
        "missing_value_field"
    ]


def test_infers_free_form_timestamps(spark):
    cases = {
        "02/03/2025 21:01": ("2025-03-02 21:01", "day_first", True),
        "03/02/2025": ("2025-03-02", "month_first", True),
        "31.12.2024 23:59:58": ("2024-12-31 23:59:58", "day_first", False),
        "12/31/2024 1:05 PM": ("2024-12-31 13:05", "month_first", False),
        "2025/3/1 7:05": ("2025-03-01 07:05", "year_first", False),
        "2025-03-01T10:00+02:00": ("2025-03-01 08:00", "year_first", False),
        "Sat, 01 Mar 2025 10:00:00 GMT": ("2025-03-01 10:00", "month_name", False),
        "March 1, 2025": ("2025-03-01", "month_name", False),
        "20250301T101500Z": ("2025-03-01 10:15", "compact", False),
        "20250301": ("2025-03-01", "compact", False),
        "1740823200": ("2025-03-01 10:00", "epoch_seconds", False),
        "1740823200250": ("2025-03-01 10:00:00.250", "epoch_millis", False),
        "00:05:00": ("2025-03-03 00:05", "clock_only", True),
        "2025": ("2025-01-01", "year_only", True),
        "2025-02-30": (None, "unrecognized", False),
        "Invalid Date": (None, "unrecognized", False),
        "9" * 18: (None, "unrecognized", False),
    }
    events = make_flat_events(
        spark, event_timestamp=[*cases, "2025-03-02 23:50:00", "", None]
    )
    inferred_df = free_form_times.guess_free_form_timestamps(events).drop("row_id")
    assert {text: tuple(inferred) for text, *inferred in values(inferred_df, "*")} == {
        text: (ts and parse_utc(ts), *rest) for text, (ts, *rest) in cases.items()
    }


def test_resolves_ambiguous_dates_per_sender(spark):
    cases = [
        ("us", "12/31/2024 12:05AM utc", "2024-12-31 00:05", False),
        (
            "us",
            " 02/03/2025  1:00:00.1234567 pm -0500",
            "2025-02-03 18:00:00.123456",
            False,
        ),
        ("eu", "31/12/2024", "2024-12-31", False),
        ("eu", "02/03/2025", "2025-03-02", False),
        ("new", "02/03/2025", "2025-03-02", True),
        (None, "monday, 3-mar-2025 05:30+05:30", "2025-03-03", False),
        (None, "20250301 5:33 PM +01:00", "2025-03-01 16:33", False),
        (None, "2025-03-01T10:00:00Z", "2025-03-01 10:00", False),
        *(
            ("us", text, None, False)
            for text in ("2025", "10:00", "1/2/2025 13:00 PM", None)
        ),
    ]
    rows = [{"sender": sender, "event_timestamp": text} for sender, text, *_ in cases]
    parsed_df = free_form_times.parse_timestamps_by_sender(
        table(spark, "partner_events", rows)
    )
    assert values(parsed_df, "parsed_ts", "is_ambiguous", by="row_id") == [
        (ts and parse_utc(ts), is_ambiguous) for *_, ts, is_ambiguous in cases
    ]


def test_parsed_partner_timestamps_follow_arrival_order(spark, data_root):
    parsed_df = quality.read_partner_times(spark, str(data_root / "sf0.1"))
    timestamps = values(parsed_df, "parsed_ts", by="row_id")
    non_null = list(filter(None, timestamps))
    large_gap_count = sum(
        abs(curr - prev).days > 3 for prev, curr in zip(non_null, non_null[1:])
    )
    assert len(non_null) > 0.93 * len(timestamps) and large_gap_count < 0.03 * len(
        non_null
    )


def test_recovers_reformatted_timestamps(spark, shop_dir):
    events = row_checks.normalize_timestamps(read_table(spark, shop_dir, "flat_events"))
    reformatted_df = events.dropna(subset="parsed_ts").selectExpr(
        "row_id",
        "date_trunc('second', parsed_ts) AS original",
        """CASE row_id % 20
            WHEN 0 THEN date_format(parsed_ts, 'dd/MM/yyyy HH:mm:ss')
            WHEN 1 THEN date_format(parsed_ts, 'M/d/yyyy h:mm:ss a')
            WHEN 2 THEN string(unix_seconds(parsed_ts))
            WHEN 3 THEN date_format(parsed_ts, 'HH:mm:ss')
            ELSE event_timestamp END AS event_timestamp""",
    )
    inferred_df = free_form_times.guess_free_form_timestamps(reformatted_df).join(
        reformatted_df, "row_id"
    )
    matches = [
        inferred == original
        for inferred, original in values(inferred_df, "guessed_ts", "original")
    ]
    assert len(matches) > 1000 and sum(matches) > 0.97 * len(matches)


def test_report_matches_individual_checks(spark, awkward_dir, tmp_path):
    write_export(
        read_table(spark, awkward_dir, "flat_events").repartition(3), tmp_path / "in"
    )
    audit.audit_export(
        spark, tmp_path / "in", tmp_path / "out", sample_size=7, full_output=True
    )
    details = read_json_output(tmp_path / "out" / "dq_summary")["details"]

    for name, query in {
        "bad_timestamps": quality.bad_timestamps,
        "duplicate_transaction": quality.duplicate_transactions,
        "event_sequence_issues": quality.purchases_without_cart,
        "malformed_event_properties": quality.malformed_json,
    }.items():
        row_ids = values(query(spark, awkward_dir), "row_id", by="row_id")
        assert (details[f"{name}_count"], details[f"{name}_sample"]) == (
            len(row_ids),
            row_ids[:7],
        )
    daily_counts = values(
        quality.volume_anomalies(spark, awkward_dir), "event_date", "event_count"
    )
    assert details["volume_by_period"] == {
        str(day): count for day, count in daily_counts
    }
    currencies = quality.distinct_currencies(spark, awkward_dir)
    assert details["unique_currencies"] == values(currencies, "currency", by="currency")

    failed_ids = values(
        quality.export_full_issues(spark, awkward_dir), "row_id", by="row_id"
    )
    sample_rows, full_rows = (
        read_csv_output(tmp_path / "out" / n)
        for n in ("dq_issues_sample", "dq_full_issues")
    )
    assert [int(row["row_id"]) for row in sample_rows] == failed_ids[:7]
    assert sorted(int(row["row_id"]) for row in full_rows) == failed_ids


def test_audit_outputs_share_scans_of_malformed_export(spark, tmp_path):
    lines = [
        "row_id,event_name,event_timestamp,user_id,transaction_id,value,currency,event_properties",
        '9,purchase,2025-03-01,u,,abc,EUR,"{\n""a"":1\n}"',
        "7,view,2025-03-01,,,xyz,,",
        "1,purchase,2025-03-01,u,U,5,USD,",
        *["2,,2025-03-01,,T,5,USD,"] * 2,
        "junk,purchase,2025-03-01,u,U,-5,GBP,",
        "",
        "8,,,,,,,",
        "3,too,short",
    ]
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "\n".join(lines), "empty.csv": ""}
    )
    with recorded_scans() as scans:
        audit.audit_export(spark, input_dir, tmp_path, sample_size=3, full_output=True)
    report = read_json_output(tmp_path / "dq_summary")
    summary = report["summary"]
    details = report["details"]
    assert (summary["total_rows"], summary["rejected_lines"]) == (6, 2)
    assert (details["null_counts"]["user_id"], details["null_counts"]["value"]) == (
        4,
        1,
    )
    assert details["type_issues"][0]["message"] == 'Cannot read "xyz" as a number'
    assert details["unique_currencies"] == ["EUR", "USD"]
    assert details["duplicate_transaction_sample"] == [2, 2]
    assert details["event_sequence_issues_sample"] == [1, 9]
    assert [
        row["row_id"] for row in read_csv_output(tmp_path / "dq_issues_sample")
    ] == [*"227"]
    assert sorted(
        row["row_id"] for row in read_csv_output(tmp_path / "dq_full_issues")
    ) == [*"22789"]
    # Five full scans of the checked rows, one up to the last sampled row, and four of their sales rows.
    assert (
        sum("fails_row_check#" in scan and "occurrences#" not in scan for scan in scans)
        == 10
    )


@pytest.mark.parametrize("body", ["", "purchase,2025-03-01,5\n"])
def test_clean_export_passes_and_writes_no_issues(spark, tmp_path, body):
    input_dir = write_files(tmp_path / "in", {"a.csv": "event_name,at,value\n" + body})
    audit.audit_export(spark, input_dir, tmp_path, time_field="at", full_output=True)
    report = read_json_output(tmp_path / "dq_summary")
    assert (report["summary"]["failed"], report["summary"]["total_rows"]) == (
        False,
        bool(body),
    )
    assert report["details"]["null_counts"]["value"] == 0
    assert report["details"]["null_counts"]["currency"] is None
    assert read_csv_output(tmp_path / "dq_issues_sample") == []
    assert (tmp_path / "dq_issues_sample").exists()
    assert not (tmp_path / "dq_full_issues").exists()

    with pytest.raises(FileExistsError, match="already exists"):
        audit.audit_export(spark, input_dir, tmp_path)


def test_missing_columns_fail_audit_without_raising(spark, tmp_path):
    lines = '{"transaction_id": 1, "amount": "own", "source": "app"}\njunk\n{"transaction_id": "1"}'
    input_dir = write_files(tmp_path / "in", {"a.jsonl": lines})
    scorecard = get_single_row(
        audit_report.scorecard(audit.audit_export(spark, input_dir, tmp_path, "jsonl"))
    )
    assert scorecard["fail_reasons"] == "required_fields_missing,duplicate_transactions"
    assert scorecard["rejected_lines"] == 1
    assert scorecard["bad_timestamp_rows"] is None and scorecard["nan_values"] is None
    first_issue = read_csv_output(tmp_path / "dq_issues_sample")[0]
    assert first_issue["raw_line"] == lines.split("\n")[0]


def audit_test_files(spark, tmp_path, files: dict[str, str]) -> dict:
    """Write and audit the given synthetic malformed files, and return the scorecard row."""
    file_format = next(iter(files)).split(".")[-1]
    report = audit.audit_export(
        spark, write_files(tmp_path / "in", files), tmp_path, file_format
    )
    return get_single_row(audit_report.scorecard(report))


def test_truncated_line_does_not_drop_subsequent_rows(spark, tmp_path):
    truncated_csv = 'event_name,event_timestamp,value,event_properties\npurchase,2025-03-01,5,"{""a\n'
    scorecard = audit_test_files(
        spark, tmp_path, {"a.csv": truncated_csv + "purchase,2025-03-01,-5,\n" * 100}
    )
    assert (
        scorecard["total_rows"],
        scorecard["rejected_lines"],
        scorecard["failed"],
    ) == (100, 1, True)
    assert scorecard["negative_values"] == 100


def test_uses_per_file_headers_and_rejects_invalid_row_ids(spark, tmp_path):
    files = {
        "a.csv": "row_id,value,event_name,Value,parsed_ts\n7,-1,purchase,5,own\njunk,1,x,y,z\n",
        "b.csv": "event_name,row_id\nview,9\n<html>\n",
    }
    scorecard = audit_test_files(spark, tmp_path, files)
    assert (scorecard["total_rows"], scorecard["rejected_lines"]) == (2, 2)
    assert (scorecard["negative_values"], scorecard["nan_values"]) == (1, 1)
    first_issue = read_csv_output(tmp_path / "dq_issues_sample")[0]
    assert (
        first_issue["row_id"],
        first_issue["Value_"],
        first_issue["parsed_ts_"],
    ) == ("7", "5", "own")


def test_handles_arbitrary_json_keys_and_high_cardinality_currencies(spark, tmp_path):
    records = [
        {
            "value": -1,
            "Value": 1,
            "file_name": "x",
            f"key{n}": n,
            "currency": f"C{n:04d}",
        }
        for n in range(1001)
    ]
    scorecard = audit_test_files(
        spark, tmp_path, {"a.jsonl": "\n".join(map(json.dumps, records))}
    )
    assert (scorecard["negative_values"], scorecard["currencies"]) == (1001, 1001)
    currencies = read_json_output(tmp_path / "dq_summary")["details"][
        "unique_currencies"
    ]
    assert currencies == [record["currency"] for record in records]


def test_rerun_overwrites_issue_exports_for_all_checks(spark, tmp_path):
    events = make_flat_events(
        spark, value=["0", "-1", "-2", "-3"], event_timestamp=["junk", "", "", ""]
    )
    exports = issue_exports.write_issues_by_check(
        events.repartition(3), tmp_path, sample_size=2
    )
    assert exports.full.count() == 5
    (partition_dir,) = tmp_path.glob("data/*/export=negative_values_sample")
    assert [
        (row["check_name"], row["value"]) for row in read_csv_output(partition_dir)
    ] == [
        ("negative_values", "-1"),
        ("negative_values", "-2"),
    ]
    rerun_exports = issue_exports.write_issues_by_check(
        make_flat_events(spark, value=["0", "1"]), tmp_path
    )
    assert [values(df, "check_name") for df in rerun_exports] == [["zero_values"]] * 2


def test_writes_one_report_per_input_file(spark, tmp_path):
    valid_event = {
        "event_name": "x",
        "event_timestamp": None,
        "transaction_id": "T",
        "currency": "USD",
    }
    invalid_event = {
        **valid_event,
        "transaction_id": "U",
        "currency": "EUR",
        "value": -1,
    }
    valid_line = json.dumps(valid_event)
    invalid_line = json.dumps(invalid_event)
    files = {"a.jsonl": valid_line, "b.jsonl": f"{valid_line}\n\n{invalid_line}"}
    audit.audit_each_file(spark, write_files(tmp_path / "in", files), tmp_path)
    passed_report, failed_report = (
        read_json_output(tmp_path / "dq_summary" / f"file={name}") for name in files
    )
    assert (passed_report["source"], passed_report["summary"]["fail_reasons"]) == (
        "a.jsonl",
        [],
    )
    assert failed_report["summary"]["fail_reasons"] == [
        "revenue_has_nulls",
        "negative_revenue",
    ]
    assert failed_report["details"]["revenue_issues_sample"] == {
        "nan": [1],
        "zero": [],
        "negative": [3],
    }
    assert failed_report["details"]["unique_currencies"] == ["EUR", "USD"]


def test_rerun_overwrites_clean_and_quarantine_outputs(spark, awkward_dir, tmp_path):
    cleaning.write_cleaned_events(
        read_table(spark, awkward_dir, "flat_events"), tmp_path
    )
    events = make_flat_events(
        spark, event_id=[*"aaa"], event_timestamp=["junk", "2025-03-01", "2025-03-01"]
    )
    clean_df, quarantine_df = cleaning.write_cleaned_events(events, tmp_path)
    assert_tables_equal(
        clean_df.drop("parsed_ts", "amount"), events.filter("row_id = 1")
    )
    assert values(quarantine_df, "outcome", by="row_id") == ["bad_timestamp", "repeat"]
