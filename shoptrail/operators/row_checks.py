"""Row-level data quality checks for auditing a flat export.

Export columns are strings, and each row has a unique ``row_id``. Empty strings are treated as
null, and a missing column is treated as all null unless a check documents otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.amounts import parse_number
from shoptrail.functions.event_names import is_audit_cart, is_audit_purchase
from shoptrail.functions.json_text import is_valid_json
from shoptrail.functions.text import empty_as_null, literal_column
from shoptrail.functions.timestamps import parse_instant

TIME_FIELD = "event_timestamp"

# Identity, order and monetary columns included in the audit's null counts.
NULL_CHECKED_FIELDS = (
    "user_id",
    "client_id",
    "transaction_id",
    "value",
    "currency",
    "product_id",
)
VALUE_ISSUES = ("nan", "zero", "negative")
CHECK_COLUMNS = (
    "parsed_ts",
    "parsed_value",
    "bad_timestamp",
    "bad_number",
    "malformed_json",
    "value_issue",
    "fails_row_check",
)


def column_or_null(events: DataFrame, name: str) -> Column:
    """Return a string column with empty strings as null, or a null literal if it is missing."""
    if name not in events.columns:
        return F.lit(None).cast("string")
    return empty_as_null(literal_column(name))


def event_time(events: DataFrame, time_field: str = TIME_FIELD) -> Column:
    """Return the time column as a timestamp, parsing it if necessary."""
    if dict(events.dtypes).get(time_field) == "timestamp":
        return literal_column(time_field)
    return parse_instant(column_or_null(events, time_field))


def nullify_empty_strings(events: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_cols = [name for name, dtype in events.dtypes if dtype == "string"]
    return events.withColumns(
        {name: column_or_null(events, name) for name in string_cols}
    )


def missing_fields(
    events: DataFrame, required: Sequence[str] = ("event_name", TIME_FIELD)
) -> list[str]:
    """Return the required columns missing from the schema, without reading any data."""
    return [name for name in required if name not in events.columns]


def check_required_fields(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Check each file's ``present_fields``, returning one row per file and required field."""
    present = F.coalesce("present_fields", F.array())
    missing = F.array_except(F.lit(list(required)), present)
    return files.withColumn("field", F.explode(F.lit(list(required)))).select(
        "file_name",
        "field",
        F.array_contains(missing, F.col("field")).alias("is_missing"),
        (F.array_size(missing) == 0).alias("required_fields_present"),
    )


def _null_count(events: DataFrame, name: str) -> Column:
    if name not in events.columns:
        return F.lit(None).cast("bigint")
    return F.count_if(column_or_null(events, name).isNull())


def null_counts(
    events: DataFrame, fields: Sequence[str] = NULL_CHECKED_FIELDS
) -> DataFrame:
    """Count nulls per field. A missing column reports null, to distinguish it from zero nulls."""
    counts = F.map_from_arrays(
        F.lit(list(fields)), F.array(*(_null_count(events, name) for name in fields))
    )
    return events.agg(counts.alias("counts"), F.count("*").alias("total_rows")).select(
        F.explode("counts").alias("field", "null_count"), "total_rows"
    )


def identity_nulls(events: DataFrame) -> DataFrame:
    """Count rows with a null ``user_id``, a null ``client_id``, or both (anonymous rows)."""
    anonymous = (
        column_or_null(events, "user_id").isNull()
        & column_or_null(events, "client_id").isNull()
    )
    return events.agg(
        _null_count(events, "user_id").alias("user_id_nulls"),
        _null_count(events, "client_id").alias("client_id_nulls"),
        F.count_if(anonymous).alias("anonymous_rows"),
    )


def normalize_timestamps(events: DataFrame, time_field: str = TIME_FIELD) -> DataFrame:
    """Add ``parsed_ts``, the time column as a UTC timestamp, or null if it cannot be parsed."""
    return events.withColumn("parsed_ts", event_time(events, time_field))


def with_row_checks(events: DataFrame, time_field: str = TIME_FIELD) -> DataFrame:
    """Replace empty strings with null and add the ``CHECK_COLUMNS``. Supports streaming input.

    ``bad_timestamp``, ``bad_number`` and ``malformed_json`` flag non-null, unparseable values.
    ``value_issue`` is null for a positive amount, and for all rows if there is no value column.
    ``fails_row_check`` flags rows that should be quarantined.
    """
    amount = F.col("parsed_value")
    properties = column_or_null(events, "event_properties")
    is_invalid_amount = F.lit("value" in events.columns) & (
        F.coalesce(amount, F.lit(0.0)) <= 0
    )
    issue = F.when(amount == 0, "zero").when(amount < 0, "negative").otherwise("nan")
    checks = {
        "bad_timestamp": column_or_null(events, time_field).isNotNull()
        & F.col("parsed_ts").isNull(),
        "bad_number": column_or_null(events, "value").isNotNull() & amount.isNull(),
        "malformed_json": properties.isNotNull() & ~is_valid_json(properties),
        "value_issue": F.when(is_invalid_amount, issue),
    }
    string_cols = {
        name: column_or_null(events, name)
        for name, dtype in events.dtypes
        if dtype == "string"
    }
    # A filter short-circuits in this order, so JSON is parsed only if the other checks pass.
    has_failure = is_invalid_amount | F.col("bad_timestamp") | F.col("malformed_json")
    return (
        normalize_timestamps(events, time_field)
        .withColumn("parsed_value", parse_number(column_or_null(events, "value")))
        .withColumns({**checks, **string_cols})
        .withColumn("fails_row_check", has_failure)
    )


def export_columns(checked: DataFrame) -> list[str]:
    """Return the original export columns, excluding those added by ``with_row_checks``."""
    return [name for name in checked.columns if name not in CHECK_COLUMNS]


def bad_timestamps(events: DataFrame, time_field: str = TIME_FIELD) -> DataFrame:
    """Return rows whose timestamp is present but cannot be parsed."""
    flagged = with_row_checks(events, time_field).filter("bad_timestamp")
    return flagged.select(
        "row_id", column_or_null(events, time_field).alias(time_field)
    )


def malformed_json(events: DataFrame, column: str = "event_properties") -> DataFrame:
    """Return rows where ``column`` is present but is not a single, strictly valid JSON value."""
    json_str = column_or_null(events, column)
    is_malformed = json_str.isNotNull() & ~is_valid_json(json_str)
    return events.filter(is_malformed).select("row_id", json_str.alias(column))


def number_error_message(value: Column) -> Column:
    """Build the audit's error message for a non-numeric amount."""
    return F.concat(F.lit('Cannot read "'), value, F.lit('" as a number'))


def numeric_type_issues(events: DataFrame, column: str = "value") -> DataFrame:
    """Return one row with the count and first example of non-numeric values, if there are any."""
    raw_value = column_or_null(events, column)
    return (
        events.filter(raw_value.isNotNull() & parse_number(raw_value).isNull())
        .groupBy(F.lit(f"{column}_parse_error").alias("check_name"))
        .agg(
            F.count("*").alias("bad_rows"),
            F.min("row_id").alias("first_row_id"),
            F.min_by(raw_value, "row_id").alias("first_value"),
        )
        .withColumn("message", number_error_message(F.col("first_value")))
    )


def revenue_value_issues(events: DataFrame) -> DataFrame:
    """Return rows whose amount is negative, zero, null or non-numeric, regardless of event name.

    If the export has no value column, return a single ``missing_value_field`` issue.
    """
    if "value" not in events.columns:
        schema = "row_id bigint, issue string, amount double"
        return events.sparkSession.createDataFrame(
            [(None, "missing_value_field", None)], schema
        )
    issues = with_row_checks(events).filter(F.coalesce("parsed_value", F.lit(0.0)) <= 0)
    return issues.select("row_id", "value_issue", "parsed_value").toDF(
        "row_id", "issue", "amount"
    )


def product_reference_issues(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return cart and purchase events whose ``product_id`` is null or not in the catalog."""
    name = column_or_null(events, "event_name")
    product_id = column_or_null(events, "product_id")
    issue = F.when(F.col("product_id").isNull(), "missing_product").otherwise(
        "unknown_product"
    )
    product_events = events.filter(
        is_audit_cart(name) | is_audit_purchase(name)
    ).select("row_id", name.alias("event_name"), product_id.alias("product_id"))
    # Null join keys bypass the join because they would all be shuffled to one partition.
    return (
        product_events.dropna(subset="product_id")
        .join(catalog, "product_id", "left_anti")
        .unionByName(product_events.filter(F.col("product_id").isNull()))
        .select("row_id", "event_name", "product_id", issue.alias("issue"))
    )
