from __future__ import annotations

import re
from functools import partial

import pytest

from shoptrail.operators import session_reports, sessions
from shoptrail.operators.enrichment import enrich_events
from shoptrail.operators.increments import update_sessions
from shoptrail.queries import clickstream
from shoptrail.session import materialize
from tests.comparison import assert_tables_equal
from tests.helpers import get_single_row, purchase, table, values, make_raw_event


def events(spark, *rows: dict):
    return enrich_events(table(spark, "raw_events", list(rows)))


def test_inactivity_gap_is_measured_in_whole_minutes(spark):
    sessionized_df = sessions.assign_sessions(
        events(
            spark,
            make_raw_event("2025-03-01 10:00:00", "stays"),
            make_raw_event("2025-03-01 10:30:59", "stays"),
            make_raw_event("2025-03-01 10:00:59", "leaves"),
            make_raw_event("2025-03-01 10:31:00", "leaves"),
        )
    )
    assert values(sessionized_df, "session_id", "new_session_flag", by="row_id") == [
        ("stays_1", 1),
        ("stays_1", 0),
        ("leaves_1", 1),
        ("leaves_2", 1),
    ]


def test_sessionizes_table_with_timestamp_column_and_no_row_id(spark):
    rows = [
        make_raw_event(None),
        make_raw_event(None),
        make_raw_event("2025-03-01"),
        make_raw_event("2025-03-01"),
    ]
    raw_df = table(spark, "raw_events", rows).drop("row_id", "delivery_date")
    enriched_df = enrich_events(raw_df.withColumnRenamed("timestamp_str", "timestamp"))
    assert values(
        sessions.build_sessions(enriched_df), "events_count", by="session_seq"
    ) == [1, 1, 2]
    sessionized_df = sessions.assign_sessions(enriched_df)
    assert sorted(values(sessionized_df, "new_session_flag")) == [0, 1, 1, 1]


def test_null_timestamps_sort_first_and_null_client_ids_form_one_visitor(spark):
    rows = [
        make_raw_event("2025-03-01", None),
        make_raw_event("junk", None),
        make_raw_event(None, None),
        make_raw_event(None, ""),
    ]
    sessionized_df = sessions.assign_sessions(events(spark, *rows))
    assert values(sessionized_df, "session_id", by="row_id") == ["_3", "_1", "_2", "_1"]


def test_session_summary_uses_max_channel_and_whole_second_duration(spark):
    rows = [
        make_raw_event("2025-03-01 10:00:00.900", channel="ads"),
        make_raw_event("2025-03-01 10:00:01.100"),
    ]
    session = get_single_row(sessions.build_sessions(events(spark, *rows, rows[1])))
    assert (session["events_count"], session["unique_pages"]) == (3, 2)
    assert (session["channel"], session["session_duration_seconds"]) == ("direct", 1)


def test_counts_distinct_pages_per_session(spark):
    pages = {
        "10:00": "/a",
        "10:25": "/b",
        "10:50": None,
        "11:15": "/a",
        "11:40": "",
        "11:41": "/b",
    }
    pages |= {"12:12": "/a", "12:40": "/b", "13:05": "/a", "18:00": None}
    timestamped_rows = [
        make_raw_event(f"2025-03-01 {time}:00", None, page_url=page)
        for time, page in pages.items()
    ]
    null_ts_rows = [
        make_raw_event(None, None, page_url=page) for page in ("/a", "/a", None)
    ]
    duplicate_id_rows = [
        make_raw_event(None, page_url=page, row_id=row_id)
        for row_id in (99, 2**40)
        for page in ("/a", "/a", "/b")
    ]
    sessions_df = sessions.build_sessions(
        events(spark, *timestamped_rows, *null_ts_rows, *duplicate_id_rows)
    )
    assert values(
        sessions_df, "session_id", "events_count", "unique_pages", by="session_id"
    ) == [
        ("_1", 1, 1),
        ("_2", 1, 1),
        ("_3", 1, 0),
        ("_4", 6, 3),
        ("_5", 3, 2),
        ("_6", 1, 0),
        ("c_1", 3, 2),
        ("c_2", 3, 2),
    ]
    assert sessions.build_sessions(events(spark)).isEmpty()


def test_pages_are_shuffled_once_without_session_aggregates(spark, capsys):
    sessions.build_sessions(
        events(spark, make_raw_event("2025-03-01"), make_raw_event(None))
    ).explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput (.*)", capsys.readouterr().out
    )
    (page_exchange_input,) = (
        columns for columns in exchange_inputs if re.search(r"page(_url)?#", columns)
    )
    assert not re.search(r"min#|max#|channel#|session_start#", page_exchange_input)


@pytest.mark.parametrize("gap_minutes", [0, 1, 45, 1440])
def test_sessionization_matches_sequential_reference(spark, awkward_dir, gap_minutes):
    enriched_df = clickstream.enrich_events(spark, awkward_dir)
    sessionized_df = sessions.assign_sessions(enriched_df, gap_minutes)
    state_by_client = {}
    for client_id, event_ts, seq in values(
        sessionized_df,
        "client_id",
        "event_ts",
        "session_seq",
        by=["event_ts", "row_id"],
    ):
        minute = event_ts and event_ts.timestamp() // 60
        prev_minute, prev_seq = state_by_client.get(client_id, (None, 0))
        assert seq == prev_seq + (
            prev_minute is None or minute - prev_minute > gap_minutes
        )
        state_by_client[client_id] = minute, seq


@pytest.mark.parametrize("gap_minutes", [0, 30, 1440])
def test_incremental_update_matches_full_rebuild(spark, awkward_dir, gap_minutes):
    enriched_df = materialize(clickstream.enrich_events(spark, awkward_dir))
    history_df = enriched_df.filter("row_id % 9 != 0")
    new_events_df = enriched_df.filter("row_id % 9 = 0")
    build = partial(sessions.build_sessions, gap_minutes=gap_minutes, first_row_id=True)
    updated_df = update_sessions(
        materialize(build(history_df)), history_df, new_events_df, gap_minutes
    )
    assert_tables_equal(updated_df, build(enriched_df))


def test_rejects_negative_gap(spark):
    with pytest.raises(ValueError, match="gap_minutes"):
        sessions.build_sessions(events(spark), gap_minutes=-1)


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir"])
def test_approx_page_count_is_exact_for_typical_sessions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_tables_equal(
        clickstream.sessions_approx_pages(spark, data_dir),
        clickstream.build_sessions(spark, data_dir),
    )


def test_approx_page_count_is_within_tolerance_for_high_cardinality_session(spark):
    crawler_events = [
        make_raw_event(
            f"2025-03-01 {n % 24:02d}:{n % 59:02d}:00", page_url=f"/p{n % 20_000}"
        )
        for n in range(30_000)
    ]
    session = get_single_row(
        sessions.build_sessions(events(spark, *crawler_events), approx_pages=True)
    )
    assert session["unique_pages"] == pytest.approx(20_000, rel=0.02)


def test_funnel_requires_steps_in_order(spark):
    def make_session_events(client_id: str, *steps: str) -> list[dict]:
        return [
            make_raw_event(
                f"2025-03-01 {10 + n // 2}:{n % 2 * 30:02d}:00",
                client_id,
                event_name=name,
            )
            for n, name in enumerate(steps)
        ]

    cart, checkout = "add_to_cart", "checkout_started"
    rows = [
        *make_session_events(
            "complete", checkout, "purchase", cart, checkout, "purchase", checkout
        ),
        *make_session_events("checks out too late", cart, "purchase", checkout),
        *make_session_events("checks out too early", checkout, cart, "purchase"),
        purchase(None),
    ]
    funnel_df = session_reports.purchase_funnel(events(spark, *rows))
    assert values(funnel_df, "*") == [("desktop", 4, 3, 2, 1, 3)]
