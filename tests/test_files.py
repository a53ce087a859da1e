"""Tests for file ingestion. All file contents, including malformed lines, are synthetic."""

from __future__ import annotations

import gzip
import json
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from shoptrail.plans import audit, imports
from shoptrail.queries import files
from shoptrail.sources import csv_exports, csv_files, jsonl_files
from shoptrail.sources.lines import read_lines
from shoptrail.sources.schemas import EXPORT_COLUMNS
from shoptrail.sources.tables import read_table
from tests.comparison import assert_tables_equal
from tests.helpers import settings, values, write_files
from tests.made_up_shop import CSV_HEADER

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "5000",
    "spark.sql.files.openCostInBytes": "9",
}


def test_lines_are_numbered_across_splits(spark, tmp_path):
    contents = {
        "a/x y.txt": [f"line {n}" * (n % 5) for n in range(3000)],
        "b/x y.txt": ["one\r", "", "three"],
    }
    input_dir = tmp_path / "in box"
    write_files(input_dir, {name: "\n".join(lines) for name, lines in contents.items()})
    (input_dir / "b" / "z+1.gz").write_bytes(gzip.compress(b"packed\nlines\n"))
    with settings(spark, SMALL_SPLITS_CONF):
        actual = values(
            read_lines(spark, f"{input_dir}/*"), "*", by=["file_name", "line_no"]
        )
    assert actual == [
        (name, line_no, line)
        for name, lines in {**contents, "b/z+1.gz": ["packed", "lines"]}.items()
        for line_no, line in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize(
    "archive, read",
    [
        ("csv_lines", csv_files.read_events_csv),
        ("jsonl_lines", jsonl_files.read_events_jsonl),
    ],
)
def test_raw_files_match_parquet_archive(spark, awkward_dir, tmp_path, archive, read):
    contents = defaultdict(str)
    for name, _, line in values(
        read_table(spark, awkward_dir, archive), "*", by="line_no"
    ):
        contents[name] += line + "\n"
    with settings(spark, SMALL_SPLITS_CONF):
        from_files = read(spark, write_files(tmp_path, contents))
        assert_tables_equal(from_files, read(spark, f"{awkward_dir}/{archive}.parquet"))


def test_csv_quoting(spark, tmp_path):
    long_text = '"' * 30_000
    lines = [
        "\ufeffevent_data,extra,client_id\r",
        '"{""x"":1,""y"":2}",,NA',
        '"",x, padded ',
        f'"{long_text * 2}",,',
        'a"b,x,y',
        '"open,x,y',
        '"a" ,x,y',
        "too,few",
    ]
    events = csv_files.read_events_csv(
        spark, write_files(tmp_path, {"a.csv": "\n".join(lines)})
    )
    assert Counter(
        values(events, "event_data", "client_id", "page_url", "is_malformed")
    ) == {
        ('{"x":1,"y":2}', "NA", None, False): 1,
        (None, " padded ", None, False): 1,
        (long_text, None, None, False): 1,
        (None, None, None, True): 4,
    }


def as_value(text: str | None):
    """Normalize JSON text so that equivalent representations compare equal."""
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True).replace(
            "-0.0", "0.0"
        )
    except (TypeError, ValueError):
        return text


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir"])
def test_jsonl_reader_matches_python_json_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = Counter()
    for name, _, line in values(read_table(spark, data_dir, "jsonl_lines"), "*"):
        try:
            record = json.loads(line, parse_constant=int)
        except ValueError:
            record = None
        is_malformed = not isinstance(record, dict)
        fields = [
            None if is_malformed else record.get(column) for column in EXPORT_COLUMNS
        ]
        texts = [
            v if v is None or isinstance(v, str) else json.dumps(v) for v in fields
        ]
        if line.strip():
            expected[
                name, *(as_value(text or None) for text in texts), is_malformed
            ] += 1
    rows = values(files.read_events_jsonl(spark, data_dir), "*")
    assert (
        Counter(
            (name, *map(as_value, texts), malformed) for name, *texts, malformed in rows
        )
        == expected
    )


def test_jsonl_reader_preserves_integer_literals(spark, tmp_path):
    first_id, second_id = "1" * 40, "1" * 39 + "2"
    lines = [
        f'{{"transaction_id": {first_id}, "value": -0, "event_properties": {{"n": -0}}}}',
        f'{{"value": 0, "event_properties": "a: -0, b", "transaction_id":{second_id}}}',
        f'{{"transaction_id": {first_id}, "value": -0}} junk',
    ]
    input_dir = write_files(tmp_path, {"a.jsonl": "\n".join(lines)})
    events = jsonl_files.read_events_jsonl(spark, input_dir)
    first, second, third = values(events, "transaction_id", "value", "event_properties")
    assert (*first[:2], json.loads(first[2])) == (first_id, "-0", {"n": 0})
    assert (second, third) == ((second_id, "0", "a: -0, b"), (None, None, None))


def test_jsonl_reader_supports_any_number_of_fields(spark, tmp_path):
    wide_record = {f"key{n}": str(n) for n in range(1001)}
    lines = [
        '{"a.b": 1, "ts": null, "it\'s \\"?\\"": {"k": [true]}}',
        json.dumps(wide_record),
        "junk",
    ]
    input_dir = write_files(tmp_path, {"a.jsonl": "\n".join(lines)})
    events = jsonl_files.read_events_jsonl(spark, input_dir, fields=None)
    assert [members and dict(members) for members in values(events, "members")] == [
        {"a.b": "1", "ts": None, 'it\'s "?"': '{"k":[true]}'},
        wide_record,
        None,
    ]


@pytest.fixture
def awkward_texts(spark):
    rng = Random(8)
    tokens = [*'",\\\n\r \t#é😴\0\x1a\x85\u2028\ufeff', "\r\n", "null", "NA", '""']
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)]
    rows = [
        (str(n), text, texts[-n])
        for n, text in enumerate([None, "x" * 60_000, *texts[2:]])
    ]
    return spark.createDataFrame(rows, "n string, first string, last string")


def test_csv_export_round_trip(awkward_texts, tmp_path):
    original = awkward_texts.selectExpr("first", "bigint(n)", "last")
    assert_tables_equal(csv_exports.write_export(original, tmp_path / "out"), original)


def test_multiline_records_are_read_across_splits(spark, awkward_texts, tmp_path):
    csv_exports.write_export(awkward_texts.coalesce(2), tmp_path / "out")
    with settings(spark, SMALL_SPLITS_CONF):
        export, rejected_count = csv_exports.read_export(spark, tmp_path / "out")
    assert values(export, *awkward_texts.columns, by="row_id") == values(
        awkward_texts, "*"
    )
    assert rejected_count == 0
    assert_tables_equal(csv_exports.read_export(spark, tmp_path / "out").rows, export)


def parse_sequentially(lines: list[str]) -> tuple[list[tuple], int]:
    """Parse two-field CSV records in order, rejecting only the current line on failure."""
    field_pattern = r'("(?:[^"]|"")*"|[^",\n]*)'
    rows, rejected_count, start = [], 0, 0
    while start < len(lines):
        ends = range(start + 1, len(lines) + 1)
        end = next(
            (end for end in ends if "".join(lines[start:end]).count('"') % 2 == 0),
            start,
        )
        if record := re.fullmatch(
            f"{field_pattern},{field_pattern}", "\n".join(lines[start:end])
        ):
            texts = (
                f[1:-1].replace('""', '"') if '"' in f else f for f in record.groups()
            )
            rows.append((start + 1, *(text or None for text in texts)))
            start = end
        else:
            rejected_count += bool(lines[start])
            start += 1
    return rows, rejected_count


def test_malformed_line_handling_matches_sequential_parser(spark, tmp_path):
    rng = Random(5)
    tokens = ['"', '"', ",", "x", '""', 'x,"', '",x', '","']
    lines = [
        "x,y",
        *("".join(rng.choices(tokens, k=rng.randint(0, 2))) for _ in range(3000)),
    ]
    input_dir = write_files(tmp_path, {"a.csv": "\n".join(["a,b", *lines])})
    with settings(spark, SMALL_SPLITS_CONF):
        export, rejected_count = csv_exports.read_export(spark, input_dir)
    assert (values(export, "*", by="row_id"), rejected_count) == parse_sequentially(
        lines
    )


def test_spreadsheet_exports_are_numbered_in_input_order(spark, tmp_path):
    header = "\ufeffa.b,c\r\n"
    contents = {
        "1.csv": header + "NA,x\r\n",
        "2.csv": header + '"y",null\r\nlast,row\r\n',
    }
    input_dir = write_files(tmp_path, contents)
    export, _ = audit.load_export(spark, input_dir, null_tokens=["NA", "null"])
    assert export.columns == ["row_id", "a.b", "c"]
    assert values(export, "*", by="row_id") == [
        (1, None, "x"),
        (2, "y", None),
        (3, "last", "row"),
    ]


def test_required_fields_are_configurable(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": "id,Time\n"})
    field_checks = audit.check_file_fields(
        spark, input_dir, "csv", required=["id"], time_field="time"
    )
    assert values(field_checks, "field", "is_missing", by="field") == [
        ("id", False),
        ("time", True),
    ]


def test_load_overwrites_staging_and_reports_rejected_lines(spark, tmp_path):
    first_dir = write_files(tmp_path / "first", {"a.csv": f"{CSV_HEADER}\nold,,,,,,\n"})
    second_dir = write_files(
        tmp_path / "second", {"b.csv": "any header\nnew,,,,,,\n\ncut,short\n"}
    )
    imports.load_staging(spark, first_dir, tmp_path / "target")
    result = imports.load_staging(spark, second_dir, tmp_path / "target")
    assert values(result.staged, "client_id") == ["new"]
    assert result.rejected_count == 1
    assert values(result.rejected, "*") == [("b.csv", 4, "cut,short", "too_few_fields")]

    with pytest.raises(FileNotFoundError, match="nowhere"):
        imports.load_staging(spark, tmp_path / "nowhere", tmp_path / "target")


def test_imported_files_can_be_queried_by_view_name(spark, tmp_path):
    contents = {
        "a.csv": "timestamp,client_id,page_url\n2025-03-01,c,/?utm_source=Ads\n",
        "b.csv": f'{CSV_HEADER}\nc,/,,2025-03-02,purchase,"{{""revenue"":5}}",\n',
    }
    imports.import_and_transform(
        spark, write_files(tmp_path / "in", contents), tmp_path / "out"
    )
    attribution = spark.sql("SELECT first_click_channel, revenue FROM vw_attribution")
    assert values(attribution, "*") == [("ads", 5.0)]
    assert values(spark.table("vw_sessions"), "session_id", by="session_seq") == [
        "c_1",
        "c_2",
    ]
