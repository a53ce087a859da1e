"""Temporary views for ad-hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import completeness
from shoptrail.plans.curated import Model


def _register_views(views: Mapping[str, DataFrame]) -> list[str]:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_model_views(model: Model) -> list[str]:
    """Create or replace a ``vw_<table>`` temp view per model table and return the view names."""
    return _register_views(
        {f"vw_{name}": table for name, table in model._asdict().items()}
    )


def publish_views(model: Model, as_of: datetime) -> list[str]:
    """Register the four model views and five revenue quality views, and return their names."""
    transactions = model.transactions
    return publish_model_views(model) + _register_views(
        {
            "vw_dq_revenue_completeness": completeness.revenue_completeness(
                transactions, as_of
            ),
            "vw_dq_null_revenue_transactions": completeness.revenue_issues(
                transactions, as_of
            ),
            "vw_dq_revenue_completeness_trend": completeness.completeness_trend(
                transactions, as_of
            ),
            "vw_dq_revenue_completeness_by_dimension": completeness.completeness_by_dimension(
                transactions
            ),
            "vw_dq_revenue_completeness_by_client": completeness.completeness_by_client(
                transactions, as_of
            ),
        }
    )


def view_sizes(spark: SparkSession, view_names: Sequence[str]) -> DataFrame:
    """Query each view by name and return its row count."""
    row_counts = (
        spark.table(name).agg(
            F.lit(name).alias("view_name"), F.count("*").alias("row_count")
        )
        for name in view_names
    )
    return reduce(DataFrame.union, row_counts)
