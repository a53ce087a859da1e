"""Tests for string parsing and classification. The malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from shoptrail.functions import amounts, json_text, timestamps
from shoptrail.functions.event_names import (
    is_audit_purchase,
    is_monitored_purchase,
    is_purchase,
)
from shoptrail.operators.enrichment import enrich_events
from shoptrail.operators.staging import parse_staging_fields
from tests.helpers import table, parse_utc, values


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of a dict to its value."""

    def assert_maps(column_fn, cases: dict) -> None:
        input_df = spark.createDataFrame([(text,) for text in cases], "text string")
        result_df = input_df.withColumn("result", column_fn(F.col("text")))
        assert dict(values(result_df, "text", "result")) == cases

    return assert_maps


def test_parses_valid_timestamps(check):
    check(
        timestamps.parse_instant,
        {
            "2025-03-01": parse_utc("2025-03-01 00:00"),
            " 2025-03-01T10:00:00Z ": parse_utc("2025-03-01 10:00"),
            "2025-03-01 10:00:00.1234569": parse_utc("2025-03-01 10:00:00.123456"),
            "2025-03-01T02:00:00+0530": parse_utc("2025-02-28 20:30"),
            "2025-03-01T10:00:00.5-18:00": parse_utc("2025-03-02 04:00:00.5"),
            "0001-01-02": parse_utc("0001-01-02 00:00"),
        },
    )


def test_invalid_timestamps_parse_to_null(check):
    texts = [None, "", " ", "2025", "10:00:00", "1740823200", "01/03/2025", "2025-3-1"]
    texts += ["2025-02-30", "2025-03-01Z", "2025-03-01\n", "\t2025-03-01", "٢٠٢٥-03-01"]
    times = [
        "10:00",
        "24:00:00",
        "23:59:60",
        "10:00:00.",
        "10:00:00z",
        "10:00:00+18:01",
    ]
    check(
        timestamps.parse_instant,
        dict.fromkeys(texts + [f"2025-03-01T{t}" for t in times]),
    )


def test_wall_clock_drops_utc_offset(check):
    cases = {
        "2025-03-01T02:00:00+05:30": datetime(2025, 3, 1, 2),
        "2025-03-01T02:00:00+1900": None,
    }
    check(timestamps.parse_wall_clock, cases)


def test_extracts_normalized_utc_offset(check):
    offsets = {
        "": "none",
        "Z": "+00:00",
        "-00:00": "+00:00",
        "+0530": "+05:30",
        "-08:00": "-08:00",
    }
    check(
        timestamps.written_offset,
        {f"2025-03-01 10:00:00{z}": out for z, out in offsets.items()},
    )


def test_number_parsing(check):
    valid = {
        " 12.50 ": 12.5,
        "+3": 3.0,
        "1.5e2": 150.0,
        ".5": 0.5,
        "5.": 5.0,
        "-0.0": 0.0,
    }
    invalid = [
        "NaN",
        "inf",
        "12d",
        "$5",
        "1,299.00",
        "0x10",
        "1e999",
        "1e",
        ".",
        "1\n",
        "",
        None,
    ]
    check(amounts.parse_number, valid | dict.fromkeys(invalid))


def test_money_parsing_rounds_half_up_and_never_raises(check):
    check(
        amounts.parse_money,
        {
            "0.00005": Decimal("0.0001"),
            "-1.00005": Decimal("-1.0001"),
            "99999999999999.9999": Decimal("99999999999999.9999"),
            "99999999999999.99995": None,
            "1e-999999999": Decimal(0),
            "0e50": Decimal(0),
            "1e999999999": None,
            "12d": None,
        },
    )


def test_percentage_is_exact(spark):
    pairs = [
        (part, whole)
        for whole in (*range(1, 90), 800, 20_000)
        for part in range(whole + 1)
    ]
    counts = spark.createDataFrame(pairs, "part long, whole long")
    result_df = counts.withColumn(
        "pct", amounts.percentage(F.col("part"), F.col("whole"))
    )
    for part, whole, pct in values(result_df, "part", "whole", "pct"):
        assert pct == (Decimal(100 * part) / whole).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_json_validation_matches_strict_parser(check):
    def is_valid(text: str) -> bool:
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    rng = Random(3)
    seeds = [
        '{"a":[1,2.5e3,{"b":null}],"a":"x\\"\\u00e9"}',
        "[true, false]",
        '"s"',
        "-0.5",
        "{}",
    ]
    texts = {
        *seeds,
        "NaN",
        "-Infinity",
        " ",
        "1,2",
        "1],[2",
        '{"a":1}\n',
        json.dumps("x" * 60_000),
    }
    while len(texts) < 4000:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            inserted = rng.choice(["", *"{}[],:\"'\\ \n\t01e.-+/x"])
            text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
        texts.add(text)
    check(json_text.is_valid_json, {text: is_valid(text) for text in texts})


def test_extracts_payload_fields(spark):
    cases = {
        '{"transaction_id":" T\\u00e9","revenue":" 12.5 "}': (" Té", 12.5),
        '{"transaction_id":7,"\\u0072evenue":1e2}': ("7", 100.0),
        '{"transaction_id":true,"revenue":"abc"}': ("true", None),
        '{"transaction_id":{"a":1},"revenue":[1]}': (None, None),
        '{"transaction_id":"{\\"a\\":1}","Revenue":1}': ('{"a":1}', None),
        '{"transaction_id":"","x":{"revenue":1},"x":2}': ("", None),
        '{"revenue":1} x': (None, None),
        "{'revenue':1}": (None, None),
        '[{"revenue":1}]': (None, None),
    }
    events = enrich_events(
        table(spark, "raw_events", [{"event_data": text} for text in cases])
    )
    assert values(events, "transaction_id", "revenue", by="row_id") == list(
        cases.values()
    )


def test_staging_falls_back_to_alternate_payload_keys(spark):
    cases = {
        '{"transaction_id":" ","orderId":" A","value":2,"amount":3}': (
            " A",
            Decimal(2),
        ),
        '{"order_id":5,"revenue":{"net":1},"amount":"3.00005"}': (
            "5",
            Decimal("3.0001"),
        ),
        '{"revenue":"abc","total":5}': (None, None),
    }
    raw = table(spark, "raw_events", [{"event_data": text} for text in cases])
    staged = parse_staging_fields(raw)
    assert values(staged, "transaction_id", "revenue_val", by="row_id") == list(
        cases.values()
    )


def test_channel_classification(spark):
    cases = {
        ("/?a=1&utm_source=Ads#top", None): "ads#top",
        ("/?utm_source=", "https://google.example"): "",
        ("/?UTM-Source=ÉTÉ%20x&utm_source=second", None): "été%20x",
        ("/?" + "a=1&" * 5000 + "utm_source=far", None): "far",
        ("/&utm_source=x", "  "): "direct",
        (
            "/?a?utm_source=x&xutm_source=y",
            "https://climbing.example",
        ): "organic_search",
        (None, "https://REDDIT.com/"): "social",
        ("/", "https://tXco.example"): "referral",
    }
    raw = table(
        spark,
        "raw_events",
        [{"page_url": url, "referrer": referrer} for url, referrer in cases],
    )
    assert values(enrich_events(raw), "channel", by="row_id") == list(cases.values())


def test_device_classification(spark):
    cases = {
        "iPad Mobile": "mobile",
        "ANDROID Tablet": "mobile",
        "iPad": "tablet",
        None: "desktop",
    }
    raw = table(spark, "raw_events", [{"user_agent": agent} for agent in cases])
    assert values(enrich_events(raw), "device_category", by="row_id") == list(
        cases.values()
    )


def test_purchase_predicates_match_different_event_names(check):
    predicates = (is_audit_purchase, is_purchase, is_monitored_purchase)
    check(
        lambda name: F.array(*(predicate(name) for predicate in predicates)),
        {
            "PURCHASE": [True, True, True],
            "transaction": [True, False, False],
            "Checkout Completed": [False, True, True],
            "purchase_refunded": [False, True, True],
            "checkout_started": [False, False, True],
            None: [False, False, False],
        },
    )
