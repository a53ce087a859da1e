"""Seeded random input tables for tests. All rows, including the corrupted ones, are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.sources.schemas import EXPORT_COLUMNS, TABLES, TRACKER_COLUMNS

# Timestamps are offset from a few base values to land on, just before and just after each boundary.
BASE_TIMESTAMPS = [datetime(2025, 3, day, 2, 30) for day in (1, 8, 11, 15, 18, 25, 31)]
TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 1, 15, 30, 31, 60, 61, -30, -150, 1440)
]
TIME_JITTERS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 900_000, 59_999_999)
]

INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "2025",
    "10:00:00",
    "2025-02-30",
    "2025-03-01T24:00:00",
    "1/3/25",
]
CLIENT_IDS = ["robot"] * 6 + [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "😴",
    "ｚ",
    "b",
    "c",
    "d",
    "e",
    "f",
]
EVENT_NAMES = [
    *["page_viewed", "add_to_cart", "checkout_started", "purchase"] * 3,
    *[
        "Add_To_Cart",
        "add_to_cart ",
        "add_to_cart_item",
        "Checkout Completed",
        "ORDER-COMPLETE",
    ],
    *["purchase_refunded", "transaction", "", None],
]
QUERY_STRINGS = [
    *[
        "",
        "",
        "?ref=x",
        "?utm_source=",
        "?utm_source=Ads#top",
        "?a=1&UTM-SOURCE=Été&utm_source=b",
    ],
    *[
        "&utm_source=none",
        "?x?utm_source=none",
        "?utm=source=odd",
        "?utm_source=direct",
    ],
]
REFERRERS = [
    None,
    "",
    "  ",
    "https://GOOGLE.example",
    "https://reddit.com/",
    "https://a.example",
]
AMOUNTS = [
    *["12.5", "40", "7.25", "19.99"] * 3,
    *["0", "-0.0", "-3", " 5 ", "+.5", "1.5e2", "0.00005", "9000", "1e999"],
    *["NaN", "inf", "12d", "$5", "1,299.00", "", " ", None],
]
MALFORMED_JSON = [
    *[
        "",
        " ",
        "{",
        '{"revenue":1,}',
        "{'revenue':1}",
        '{"revenue":1} x',
        '{"revenue":1}]',
        "NaN",
    ],
    *[
        "null",
        "17",
        '"revenue"',
        '[{"revenue":1}]',
        '{\n "a": "b,\\"c\\""\n}',
        "1,2",
        None,
    ],
]
CSV_HEADER = "client_id,page_url,referrer,timestamp,event_name,event_data,user_agent"


def _random_timestamp(random: Random) -> datetime:
    return (
        random.choice(BASE_TIMESTAMPS)
        + random.choice(TIME_OFFSETS)
        + random.choice(TIME_JITTERS)
    )


def _random_timestamp_str(random: Random) -> str | None:
    ts = _random_timestamp(random).replace(tzinfo=timezone.utc)
    india_ts, pacific_ts = (
        ts.astimezone(timezone(timedelta(minutes=m))) for m in (330, -480)
    )
    formatted = [
        f"{ts:%Y-%m-%dT%H:%M:%S.%f}Z",
        f"{ts:%Y-%m-%dT%H:%M:%S.%f}999-00:00",
        f" {ts:%Y-%m-%d %H:%M:%S} ",
        f"{india_ts:%Y-%m-%dT%H:%M:%S.%f%z}",
        pacific_ts.isoformat(),
    ]
    return random.choice(
        [*formatted * 2, f"{ts:%Y-%m-%d}", random.choice(INVALID_TIMESTAMPS)]
    )


def _random_payload(random: Random) -> str | None:
    if random.random() < 0.15:
        return random.choice(MALFORMED_JSON)
    order_ids = [f"T{random.randrange(150)}"] * 6 + [
        7,
        True,
        "",
        "  ",
        "{x}",
        {"id": 1},
        None,
    ]
    amounts = [random.choice(AMOUNTS), 12.5, 30, -4.25, 0, [1], None]
    fields = {
        key: random.choice(order_ids)
        for key in ("transaction_id", "order_id", "orderId")
    }
    fields |= {
        key: random.choice(amounts) for key in ("revenue", "total", "value", "price")
    }
    fields |= {"product_id": 'P"1"é', "Revenue": 1, "a/b": {"revenue": 2}}
    text = json.dumps(
        {key: value for key, value in fields.items() if random.random() < 0.7}
    )
    return (
        text.replace('"revenue"', '"\\u0072evenue"') if random.random() < 0.1 else text
    )


def _random_row_ids(random: Random, count: int) -> list[int]:
    """Return sorted, unique IDs, both negative and positive, that span several row blocks."""
    return sorted(random.sample(range(-3_000_000, 5_000_000), count))


def _random_raw_event(random: Random) -> dict:
    page_urls = [
        f"https://shop.example/p{random.randrange(3)}{random.choice(QUERY_STRINGS)}"
    ] * 9
    return {
        "client_id": random.choice(CLIENT_IDS),
        "page_url": random.choice([*page_urls, "", None]),
        "referrer": random.choice(REFERRERS),
        "timestamp_str": _random_timestamp_str(random),
        "event_name": random.choice(EVENT_NAMES),
        "event_data": _random_payload(random),
        "user_agent": random.choice(["iPad Mobile", "TABLET", *["Desk"] * 5, "", None]),
        "delivery_date": date(2025, 3, random.choice([1, 2, 9, 15, 16, 17, 30])),
    }


def _random_flat_event(random: Random) -> dict:
    return {
        "event_id": random.choice(
            [f"e{random.randrange(400)}"] * 5 + ["resent", "", None]
        ),
        "event_name": random.choice(EVENT_NAMES),
        "event_timestamp": _random_timestamp_str(random),
        "user_id": random.choice(
            [*CLIENT_IDS, *(f"u{random.randrange(150)}" for _ in range(20))]
        ),
        "client_id": random.choice(CLIENT_IDS),
        "transaction_id": random.choice(
            [f"T{random.randrange(300)}"] * 3 + ["pending", "", None]
        ),
        "value": random.choice(AMOUNTS),
        "currency": random.choice(
            ["USD"] * 6 + ["usd", " EUR ", "€", "EURO", " ", "", None]
        ),
        "product_id": random.choice(["P1", "P2", "p1", "P1 ", "gone", "", None]),
        "event_properties": random.choice(['{"a":1}'] * 20 + MALFORMED_JSON),
    }


def _random_transaction(random: Random) -> dict:
    ts = _random_timestamp(random).replace(tzinfo=timezone.utc) - timedelta(
        days=random.choice([0, 0, 0, 59])
    )
    return {
        "transaction_id": random.choice([f"T{random.randrange(300)}", "", None]),
        "client_id": random.choice(
            [*CLIENT_IDS, *(f"b{random.randrange(90)}" for _ in range(20))]
        ),
        "transaction_time": random.choice([ts] * 9 + [None]),
        "revenue": random.choice([12.5, 40.0, 7.25, 0.0, -3.0, None, None]),
        "channel": random.choice(["direct", "Unknown", "", None]),
        "device": random.choice(["mobile", "Mobile", None]),
        "received_at": ts + random.choice(TIME_OFFSETS),
    }


def _to_line_records(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": 5 + 2 * index, "line_text": line}
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _random_csv_files(random: Random) -> dict[str, list[str]]:
    def random_line() -> str:
        event = _random_raw_event(random)
        fields = [
            (event[column] or "").replace("\n", " ") for column in TRACKER_COLUMNS
        ]
        text = ",".join(
            '"' + field.replace('"', '""') + '"' if set(field) & set('",') else field
            for field in fields
        )
        variants = [text + "\r", text + ",", text[:60], '"' + text, "", "\r"]
        return random.choice([text] * 12 + variants)

    headers = {
        "usual.csv": "\ufeff" + CSV_HEADER + "\r",
        "renamed.csv": CSV_HEADER.replace("timestamp", "Timestamp").replace(
            "referrer", '"client_id"'
        ),
        "broken.csv": '"' + CSV_HEADER,
        "blank.csv": "",
    }
    files = {
        name: [header, *(random_line() for _ in range(60))]
        for name, header in headers.items()
    }
    return {**files, "header.csv": [CSV_HEADER], "twice.csv": [CSV_HEADER, CSV_HEADER]}


def _random_jsonl_files(random: Random) -> dict[str, list[str]]:
    def random_line(missing_columns: tuple[str, ...]) -> str:
        event = _random_flat_event(random)
        text = json.dumps(
            {
                name: event[name]
                for name in EXPORT_COLUMNS
                if name not in missing_columns
            }
        )
        return random.choice(
            [text] * 15 + [text[:40], text + "x", "[1]", "{}", " ", ""]
        )

    missing_by_sender = {
        "all": (),
        "kiosk": ("user_id", "value"),
        "old": ("event_name", "event_timestamp"),
    }
    files = {
        f"{name}.jsonl": [random_line(missing_by_sender[name]) for _ in range(120)]
        for name in missing_by_sender
    }
    return {
        **files,
        "blank.jsonl": [" "],
        "odd name=1.jsonl": ['{"event_name":null}', "junk"],
    }


def _random_run(random: Random) -> dict:
    ts = _random_timestamp(random) + timedelta(days=random.choice([0, 28, 29]))
    return {
        "run_date": ts.date(),
        "run_time": ts,
        "total_events": random.choice([1000, 1001, 1002] * 9 + [0, None]),
        "bad_ts_pct": 0.1,
        "total_revenue": random.choice([Decimal("10.05"), Decimal("99.99"), None]),
    }


def _random_alert(random: Random) -> dict:
    ts = _random_timestamp(random) - timedelta(
        minutes=random.choice([0, 5]), days=random.choice([0, 0, 365])
    )
    return {
        "run_time": random.choice([ts] * 9 + [None, datetime(2024, 4, 1)]),
        "severity": random.choice(
            ["critical", "CRITICAL", "critical ", "warning", None]
        ),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    random = Random(seed)

    def generate_rows(row_factory, count: int, id_column: str = "row_id") -> list[dict]:
        rows = [row_factory(random) for _ in range(count)]
        rows += random.choices(rows, k=count // 10)
        random.shuffle(rows)
        return [
            {id_column: row_id, **row}
            for row_id, row in zip(_random_row_ids(random, len(rows)), rows)
        ]

    return {
        "raw_events": generate_rows(_random_raw_event, 900),
        "flat_events": generate_rows(_random_flat_event, 700),
        "transaction_feed": generate_rows(_random_transaction, 500),
        "csv_lines": _to_line_records(_random_csv_files(random)),
        "jsonl_lines": _to_line_records(_random_jsonl_files(random)),
        "product_catalog": [
            {"product_id": "P1"},
            {"product_id": "P2"},
            {"product_id": ""},
        ],
        "metric_history": generate_rows(_random_run, 80),
        "alert_history": generate_rows(_random_alert, 120, "alert_id"),
        "unfiltered_events": generate_rows(_random_raw_event, 300),
        "partner_events": generate_rows(_random_flat_event, 300),
    }


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
