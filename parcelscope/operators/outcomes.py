"""What becomes of parcels: how long they lie, and which ways they take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.operators.quality import squash_spaces
from parcelscope.operators.tracking import parcel_tracking_history
from parcelscope.session import shared_dir
from parcelscope.sources.tables import Tables


def parcel_cases(t: Tables, as_of: dt.date) -> DataFrame:
    """One case per arrived parcel as known on ``as_of``: site, parcel_type, age_days and outcome.

    The site is that of the parcel's latest arrival, and its age counts from its first
    arrival there to its first signature or return anywhere ('signed' wins a tie), or to
    ``as_of`` if it has neither.
    """
    day = F.lit(as_of)
    per_site = (
        t.arrival.where(F.col("arrival_date") <= day)
        .repartition("waybill")
        .groupBy("waybill", "site_name")
        .agg(F.min("arrival_date").alias("start"), F.max(F.struct("arrival_date", "arrival_time")).alias("latest"), F.max("cod").alias("cod"))
    )
    arrived = per_site.groupBy("waybill").agg(F.max(F.struct("latest", "site_name", "start")).alias("last"), F.max("cod").alias("cod"))
    ends = (
        t.signed.select("waybill", F.col("scan_date").alias("day"), F.lit(False).alias("is_return"))
        .unionByName(t.returns.select("waybill", F.col("return_date").alias("day"), F.lit(True).alias("is_return")))
        .where(F.col("day") <= day)
        .groupBy("waybill")
        .agg(F.min(F.struct("day", "is_return")).alias("end"))
    )
    age = rules.days_between(F.coalesce("end.day", day), F.col("last.start"))
    return arrived.join(ends, "waybill", "left").select(
        F.col("last.site_name").alias("site"),
        rules.arrival_parcel_type(F.col("cod")).alias("parcel_type"),
        F.greatest(age, F.lit(0)).alias("age_days"),
        F.when(F.col("end.is_return"), "returned").when(F.col("end").isNotNull(), "signed").alias("outcome"),
    )


def parcel_outcome_curves(t: Tables, as_of: dt.date) -> DataFrame:
    """How many parcels are still open, signed for or returned at each age, per site and payment type.

    Parcels that are open on ``as_of`` count for as long as they have been watched and then
    drop out (the Kaplan-Meier estimate, with the share of each outcome beside it), so a
    site does not look slow only because its parcels are new. Parcels are counted per age
    before the running products, so windows hold one row per day of age.
    """
    by_age = parcel_cases(t, as_of).groupBy("site", "parcel_type", "age_days").agg(
        F.count("*").alias("cases"), *[F.count_if(F.col("outcome") == o).alias(o) for o in ("signed", "returned")]
    )
    group = Window.partitionBy("site", "parcel_type")
    older = group.orderBy("age_days").rowsBetween(0, Window.unboundedFollowing)
    younger = group.orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    ended = by_age.withColumn("at_risk", F.sum("cases").over(older)).where("signed + returned > 0")
    open_share = F.product(1 - (F.col("signed") + F.col("returned")) / F.col("at_risk")).over(younger)
    ended = ended.withColumn("open_share", open_share)
    ended = ended.withColumn("before", F.coalesce(F.lag("open_share").over(group.orderBy("age_days")), F.lit(1.0)))
    shares = [F.sum(F.col("before") * F.col(o) / F.col("at_risk")).over(younger).alias(f"{o}_share") for o in ("signed", "returned")]
    return ended.select("site", "parcel_type", "age_days", "at_risk", "signed", "returned", "open_share", *shares)


def frequent_journeys(t: Tables, min_percent: float = 1) -> DataFrame:
    """Sequences of scans that at least ``min_percent`` of all parcels go through, and how many of those were returned.

    Other scans may lie between. Patterns grow by one scan at a time: each journey keeps
    the place where its match of a pattern first ends, and only scans behind that place can
    follow. A pattern that too few parcels share is dropped, as no longer one can be more
    frequent. Parcels with the same journey are one row with a count from the start.
    """
    spark = t.site.sparkSession
    shared_dir(spark)
    issue = F.concat(F.lit("issue: "), F.lower(squash_spaces("detail")))
    label = F.when(F.col("event") == "issue", issue).otherwise(F.col("event"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("event_no", label.alias("label")))), lambda e: e["label"])
    journeys = (
        parcel_tracking_history(t)
        .groupBy("waybill")
        .agg(in_order.alias("journey"), F.bool_or(F.col("event") == "returned").cast("long").alias("returned"))
        .groupBy("journey")
        .agg(F.count("*").alias("parcels"), F.sum("returned").alias("returned"))
        .checkpoint()
    )
    least = (journeys.agg(F.sum("parcels")).first()[0] or 0) * min_percent / 100

    ahead = F.slice("journey", F.col("place") + 1, F.size("journey"))
    found = spark.createDataFrame([], "pattern array<string>, parcels long, returned long")
    matches = journeys.select("*", F.array().cast("array<string>").alias("pattern"), F.lit(0).alias("place"))
    while True:
        step = matches.withColumn("ahead", ahead).withColumn("next", F.explode(F.array_distinct("ahead")))
        place = (F.col("place") + F.array_position("ahead", F.col("next"))).cast("int").alias("place")
        grown = step.select("journey", "parcels", "returned", F.array_append("pattern", F.col("next")).alias("pattern"), place).checkpoint()
        counts = grown.groupBy("pattern").agg(F.sum("parcels").alias("parcels"), F.sum("returned").alias("returned"))
        frequent = counts.where(F.col("parcels") >= least).checkpoint()
        if frequent.isEmpty():
            break
        found = found.unionByName(frequent)
        matches = grown.join(frequent.select("pattern"), "pattern", "left_semi")
    return found.where(F.size("pattern") > 1).select(
        F.array_join("pattern", " > ").alias("pattern"), F.size("pattern").alias("labels"), "parcels", "returned"
    )
