"""Where parcels are: every scan of a parcel in order, and the stock that lies at each site overnight."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.sources.tables import Tables


def parcel_tracking_history(t: Tables) -> DataFrame:
    """Every distinct scan of every parcel, numbered in order, with the hours since the timed scan before.

    All scans meet once, by waybill; removing repeats and numbering reuse that
    partitioning. A parcel has a handful of scans, so its window stays small.
    """
    sources = [
        ("arrival", t.arrival, "site_name", "arrival_date", F.col("arrival_time"), None),
        ("attempt", t.delivery, "site", "delivery_date", F.col("delivery_time"), None),
        ("issue", t.issue_parcel, "site", "scan_date", F.lit(None), F.col("type")),
        ("signed", t.signed, "site", "scan_date", F.col("signed_time"), None),
        ("returned", t.returns, "site", "return_date", F.col("return_time"), None),
    ]
    scans = reduce(
        DataFrame.unionByName,
        [
            df.select(
                "waybill",
                F.lit(rank).alias("rank"),
                F.lit(event).alias("event"),
                F.col(site).alias("site"),
                F.col(day).alias("event_date"),
                time.cast("timestamp_ntz").alias("event_time"),
                (F.lit(None) if detail is None else detail).cast("string").alias("detail"),
            )
            for rank, (event, df, site, day, time, detail) in enumerate(sources)
        ],
    )
    in_order = Window.partitionBy("waybill").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("event_date", "event_time", "rank", "site", "detail")]
    )
    before = F.last("event_time", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    seconds = (F.col("event_time") - before).cast("interval second").cast("decimal(18,6)").cast("double")
    return (
        scans.repartition("waybill")
        .distinct()
        .select(
            "waybill",
            F.row_number().over(in_order).alias("event_no"),
            "event",
            "site",
            "event_date",
            "event_time",
            "detail",
            (seconds / 3600).alias("hours_since_previous"),
        )
    )


def parcel_stays(t: Tables) -> DataFrame:
    """Each overnight stay of a parcel at a site: waybill, site, from_day and to_day (first day gone, or null).

    A parcel lies where it last arrived until it arrives elsewhere, is signed for
    or is returned.
    """
    latest = F.max(F.struct("arrival_time", "site_name"))
    arrived = (
        t.arrival.where("waybill IS NOT NULL AND arrival_date IS NOT NULL")
        .repartition("waybill")
        .groupBy("waybill", F.col("arrival_date").alias("from_day"))
        .agg(latest.alias("latest"))
        .select("waybill", "from_day", F.col("latest.site_name").alias("site"))
    )
    gone = (
        t.signed.select("waybill", F.col("scan_date").alias("day"))
        .unionByName(t.returns.select("waybill", F.col("return_date").alias("day")))
        .groupBy("waybill")
        .agg(F.min("day").alias("gone"))
    )
    by_day = Window.partitionBy("waybill").orderBy("from_day")
    moved = arrived.withColumns({"first": F.row_number().over(by_day) == 1, "last_site": F.lag("site").over(by_day)}).where(
        F.col("first") | ~F.col("site").eqNullSafe(F.col("last_site"))
    )
    return (
        moved.withColumn("next", F.lead("from_day").over(by_day))
        .join(gone, "waybill", "left")
        .select("waybill", "site", "from_day", F.least("next", "gone").alias("to_day"))
        .where("to_day IS NULL OR to_day > from_day")
    )


def site_daily_stock(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Parcels lying at each site at the start and end of each day from ``lo`` to ``hi``, with those in and out.

    Stays become daily counts in and out per site; all days before ``lo`` add up
    to the first opening stock. Only these counts meet in a window by site.
    """
    start = F.date_sub(F.lit(lo), 1)
    moves = (
        parcel_stays(t)
        .select("site", F.explode(F.array(
            F.struct(F.col("from_day").alias("day"), F.lit(1).alias("n_in"), F.lit(0).alias("n_out")),
            F.struct(F.col("to_day").alias("day"), F.lit(0).alias("n_in"), F.lit(1).alias("n_out")),
        )).alias("m"))
        .where(F.col("m.day") <= F.lit(hi))
        .groupBy("site", F.greatest("m.day", start).alias("day"))
        .agg(F.sum("m.n_in").alias("received"), F.sum("m.n_out").alias("released"))
    )
    calendar = moves.select("site").distinct().select(
        "site", F.explode(F.sequence(start, F.lit(hi))).alias("day"), F.lit(0).alias("received"), F.lit(0).alias("released")
    )
    closing = F.sum(F.col("received") - F.col("released")).over(Window.partitionBy("site").orderBy("day"))
    return (
        moves.unionByName(calendar)
        .groupBy("site", "day")
        .agg(F.sum("received").alias("received"), F.sum("released").alias("released"))
        .withColumn("closing", closing)
        .withColumn("opening", F.col("closing") - F.col("received") + F.col("released"))
        .where((F.col("day") >= F.lit(lo)) & ((F.col("opening") > 0) | (F.col("closing") > 0)))
        .select("site", "day", "opening", "received", "released", "closing")
    )
