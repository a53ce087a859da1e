"""Predicates and cleaning helpers for string columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks from a file header."""
    return F.col("`" + name.replace("`", "``") + "`")


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Strings containing only spaces are kept."""
    return F.when(text != "", text)


def blank_as_null(text: Column) -> Column:
    """Convert empty or all-space strings to null, leaving other values untrimmed."""
    return F.when(F.trim(text) != "", text)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the literal substrings."""
    return reduce(or_, (text.contains(substring) for substring in substrings))
