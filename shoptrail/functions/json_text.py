"""Strict parsing of JSON string columns.

Spark's parser stops after the first value, so it accepts ``{"a":1} junk`` as valid. To detect this,
the text is parsed as the first element of an array whose second element is a checksum of the text.
The checksum ends up in second position only if the text was exactly one value, so a single parse
both validates and extracts. A *document* is that parsed array; read it with the accessors below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import contains_any

# Integers that do not round-trip through the parser: negative zero and decimal overflows.
_LOSSY_INTEGER_PATTERN = r"(?:-0|-?[1-9]\d{38,}+)(?=\s*[,}])"
_LOSSY_FIELD_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*{_LOSSY_INTEGER_PATTERN}))*+:\s*)({_LOSSY_INTEGER_PATTERN})'


def _quote_lossy_integers(text: Column) -> Column:
    """Quote lossy integer field values so they round-trip exactly; null if there are none."""
    quoted = F.regexp_replace(text, _LOSSY_FIELD_PATTERN, '$1"$2"')
    return F.when(text.rlike(rf":\s*{_LOSSY_INTEGER_PATTERN}"), quoted)


def _parse_with_checksum(text: Column) -> Column:
    checksum = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )


def _checksum_matches(document: Column, text: Column) -> Column:
    return F.try_variant_get(document, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def _get_field_as(document: Column, key: str, data_type: str) -> Column:
    if key.isidentifier():
        return F.try_variant_get(document, f"$[0].{key}", data_type)
    # JSON paths cannot escape every character, so other keys fall back to a slower map lookup.
    return F.try_element_at(json_to_map(document), F.lit(key)).try_cast(data_type)


def is_valid_json(text: Column) -> Column:
    """Return whether the entire text is a single standard JSON value; false for null."""
    return _checksum_matches(_parse_with_checksum(text), text)


def starts_with_object(text: Column) -> Column:
    """Return whether the text is a JSON object, assuming it is valid JSON."""
    return text.rlike(r"\A\s*\{")


def with_parsed_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add the parsed document as ``output_col``, null where the text is not valid JSON."""
    parsed_df = df.withColumn(output_col, _parse_with_checksum(text))
    return parsed_df.withColumn(
        output_col,
        F.when(_checksum_matches(F.col(output_col), text), F.col(output_col)),
    )


def with_json_fields(
    df: DataFrame, output_col: str, text: Column, keys: Sequence[str]
) -> DataFrame:
    """Add a struct ``output_col`` with each key's value as a string; null for objects and arrays.

    Most events have none of the keys, so text is parsed only if it contains a key or a Unicode
    escape that could encode one. Each step is a separate column so Spark evaluates it only once.
    """
    lossless_text = F.coalesce(_quote_lossy_integers(text), text)
    candidate = F.when(contains_any(text, [*keys, "\\u"]), lossless_text)
    document = F.col("_document")
    field_cols = {key: f"_member_{index}" for index, key in enumerate(keys)}

    def get_scalar_field(key: str) -> Column:
        value = F.col(field_cols[key])
        looks_nested = value.startswith("{") | value.startswith("[")
        is_string = (
            F.schema_of_variant(_get_field_as(document, key, "variant")) == "STRING"
        )
        return F.when(~looks_nested | is_string, value).alias(key)

    return (
        with_parsed_json(
            df.withColumn("_candidate", candidate), "_document", F.col("_candidate")
        )
        .withColumns(
            {
                column: get_json_field(document, key)
                for key, column in field_cols.items()
            }
        )
        .withColumn(output_col, F.struct(*map(get_scalar_field, keys)))
        .drop("_candidate", "_document", *field_cols.values())
    )


def get_json_field(document: Column, key: str) -> Column:
    """Return a top-level field as text: strings unescaped, other values as JSON, null if absent."""
    return _get_field_as(document, key, "string")


def parse_lossless_integers(text: Column) -> Column:
    """Parse the text with its lossy integers quoted, for use with ``get_exact_json_field``.

    Nearly all texts have no lossy integers and return null without being parsed.
    """
    return _parse_with_checksum(_quote_lossy_integers(text))


def get_exact_json_field(
    document: Column, lossless_document: Column, key: str
) -> Column:
    """Like ``get_json_field``, but preserve the sign and all digits of an integer value."""
    value = get_json_field(document, key)
    is_nested = value.startswith("{") | value.startswith("[")
    return F.when(
        lossless_document.isNotNull() & ~is_nested,
        get_json_field(lossless_document, key),
    ).otherwise(value)


def has_json_field(document: Column, key: str) -> Column:
    """Return whether the object has the top-level key, even if its value is JSON null."""
    return _get_field_as(document, key, "variant").isNotNull()


def json_to_map(document: Column) -> Column:
    """Return the top-level fields as a map of variants; null unless the document is an object."""
    return F.try_variant_get(document, "$[0]", "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(
            variant_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"),
            F.lower(variant_type),
        )
        .when(variant_type == "VOID", "null")
        .otherwise("number")
    )
