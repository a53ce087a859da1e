"""Generator expressions that avoid extra scans and repeated parsing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_columns(
    columns: Mapping[str, Column], name_column: str, value_column: str
) -> Column:
    """Return a generator expression that unpivots ``columns`` into one name/value row each."""
    entries = (
        F.struct(F.lit(name).alias(name_column), value.alias(value_column))
        for name, value in columns.items()
    )
    return F.inline(F.array(*entries))


def pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator expression to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, so each reference
    to a parsed column in the filter parses the text again. A generator prevents this.
    """
    return F.explode(F.array(value))
