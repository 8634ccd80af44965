"""How sure a site's monthly rank is, by drawing the parcels again and again."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.operators import bonus
from parcelscope.policy import DEFAULT, Policy

# How often a parcel is drawn follows a Poisson distribution with mean one; over seven times
# is rarer than one in a hundred thousand draws. One entry for each 16-bit random number.
_DRAWN_AT_MOST = [round(p * 2**16) for p in accumulate(exp(-1) / factorial(k) for k in range(8))]
TIMES = np.searchsorted(_DRAWN_AT_MOST, np.arange(2**16), side="right").astype("float64")


def _times_drawn(parcels: np.ndarray, resamples: int) -> np.ndarray:
    """How often each resample (column) holds each parcel (row), given 64-bit hashes of the parcels.

    The hashes are mixed anew for every four resamples, as the SplitMix64 generator does.
    """
    steps = np.arange(1, -(-resamples // 4) + 1, dtype="uint64") * np.uint64(0x9E3779B97F4A7C15)
    mixed = parcels.view("uint64")[:, None] + steps
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return TIMES[(mixed ^ (mixed >> np.uint64(31))).view("<u2")[:, :resamples]]


def _resampled(facts: DataFrame, site: str, sums, seed: int, resamples: int, policy: Policy) -> DataFrame:
    """The additive sums of ``sums`` per resample, site and day.

    Fact rows are first summed per parcel. The parcels of a site and day then meet in one
    task, which adds them up for all resamples at once, so no row is copied per resample.
    """
    parcel = sums(facts.withColumn(site, F.struct("waybill", F.col(site).alias("name"))), policy)
    columns = [c for c in parcel.columns if c not in ("site", "kpi_date")]
    hashed = parcel.select(F.col("site.name").alias("site"), "kpi_date", F.xxhash64(F.lit(seed), "site.waybill").alias("parcel"), *columns)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            site_no = batch["site"].dictionary_encode(null_encoding="encode").indices.to_numpy()
            day_no = batch["kpi_date"].dictionary_encode(null_encoding="encode").indices.to_numpy()
            starts = np.flatnonzero(np.r_[True, (np.diff(site_no) != 0) | (np.diff(day_no) != 0)])
            times = _times_drawn(batch["parcel"].to_numpy(), resamples)
            values = np.stack([batch[c].to_numpy() for c in columns]).astype("float64")
            totals = [values[:, i:j] @ times[i:j] for i, j in zip(starts, [*starts[1:], len(times)])]
            found = np.concatenate(totals, axis=1).astype("int64")
            keys = batch.select(["site", "kpi_date"]).take(pa.array(np.repeat(starts, resamples)))
            number = pa.array(np.tile(np.arange(1, resamples + 1, dtype="int32"), len(starts)))
            yield pa.RecordBatch.from_arrays([number, *keys.columns, *map(pa.array, found)], names=["resample", "site", "kpi_date", *columns])

    schema = f"resample int, site string, kpi_date date, {', '.join(f'{c} long' for c in columns)}"
    together = hashed.repartition("site", "kpi_date").sortWithinPartitions("site", "kpi_date")
    added = together.mapInArrow(add_up, schema).groupBy("resample", "site", "kpi_date")
    return added.agg(*[F.sum(c).alias(c) for c in columns])


def site_rank_intervals(
    arrival_facts: DataFrame, delivery_facts: DataFrame, ranked: DataFrame, seed: int = 0, resamples: int = 200, policy: Policy = DEFAULT
) -> DataFrame:
    """The monthly ranking with the range in which each site's rank would mostly lie if parcels were drawn anew.

    ``ranked`` is the ranking of the ledger (month, site, payable, rank). Every resample
    draws parcels with replacement, all scans of a parcel together, and works out
    ledger, monthly pay and ranks afresh. rank_low and rank_high are the 5th and 95th
    percentile over ``resamples`` of them. Equal seeds give equal rows. Sites whose range
    reaches far above or below a cut-off owe their place to chance.
    """
    arrival = _resampled(arrival_facts, "site_name", bonus.arrival_sums, seed, resamples, policy)
    delivery = _resampled(delivery_facts, "site", bonus.delivery_sums, seed, resamples, policy)

    def with_resample(sums: DataFrame, counts) -> DataFrame:
        keyed = sums.withColumn("site", F.struct("resample", F.col("site").alias("name"))).drop("resample")
        return counts(keyed)

    ledger = bonus.price(with_resample(arrival, bonus.arrival_counts_from_sums).unionByName(with_resample(delivery, bonus.delivery_counts_from_sums)), policy)
    monthly = ledger.groupBy(F.col("site.resample").alias("resample"), rules.month_of(F.col("kpi_date")).alias("month"), F.col("site.name").alias("site"))
    paid = monthly.agg(F.sum(F.coalesce("payable", F.lit(0))).alias("drawn"))
    # A site can be without a row in a resample; it then has earned nothing.
    places = ranked.select("month", "site", F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("resample"))
    every = places.join(paid, ["resample", "month", "site"], "left").fillna(0, ["drawn"])
    rank = F.rank().over(Window.partitionBy("resample", "month").orderBy(F.desc("drawn"))).alias("drawn_rank")
    ends = F.percentile_approx("drawn_rank", [0.05, 0.95], 10_000).alias("ends")
    ranges = every.select("month", "site", rank).groupBy("month", "site").agg(ends)
    return ranked.join(ranges, ["month", "site"]).select(
        "month", "site", "payable", "rank", F.col("ends")[0].cast("int").alias("rank_low"), F.col("ends")[1].cast("int").alias("rank_high")
    )
