"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    A dimension that unexpectedly grows falls back to a shuffled join instead of
    flooding every executor's memory. Rows are counted in each task, so none
    move for the check; pass a written table if ``df`` is costly to compute.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the least ``order`` columns, compared in turn.

    Remaining columns break any further tie. Runs as a partial aggregate, so each
    task sends at most one row per key to the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]).select(
        *df.columns
    )


def same(left: Column, right: Column) -> Column:
    """Equality that a join checks on the pairs of its key, instead of making it part of the key.

    Joins whose keys are all the waybill find rows where the first one put them. With
    the site as a second key, Spark by default moves all rows again, joined ones too.
    """
    return (left <= right) & (left >= right)


def distinct_per_parcel(df: DataFrame, *columns: str) -> DataFrame:
    """The different values of waybill and ``columns``, left where joins on waybill look for them."""
    found = df.groupBy("waybill").agg(F.collect_set(F.struct(*columns)).alias("_found"))
    return found.select("waybill", F.inline("_found"))
