"""Rank ranges against plain resampling of parcels with numpy."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from parcelscope.operators import bonus, facts, rank_intervals
from parcelscope.plans import jobs
from parcelscope.policy import COD, OPEN_RUNSHEET, PREPAID, SASC, VENDOR_RETURN, DEFAULT
from parcelscope.sources.tables import load_tables


def plain_ranks(spark, location, ranked, resamples: int) -> dict[tuple, np.ndarray]:
    """Each site's rank in resamples of exactly as many parcels as there are."""
    t = load_tables(spark, location)
    af, df = facts.arrival_facts(t), facts.delivery_facts(t)
    per_parcel = [
        bonus.arrival_sums(af.withColumn("site_name", F.struct("waybill", "site_name"))).toPandas(),
        bonus.delivery_sums(df.withColumn("site", F.struct("waybill", F.col("site").alias("site_name")))).toPandas(),
    ]
    everyone = set()
    for table in t.by_table_name().values():
        if "waybill" in table.columns:
            everyone |= {r[0] for r in table.select("waybill").distinct().collect()}
    place = {w: i for i, w in enumerate(sorted(everyone))}
    months = sorted({r.month for r in ranked})
    rows = {(r.month, r.site): i for i, r in enumerate(ranked)}
    kpis = [[(SASC, "h_sasc", "n_sasc", "v_sasc"), (VENDOR_RETURN, "h_ret", "n_ret", "v_ret")], [(COD, "h_cod", "n_cod", "h_cod"), (PREPAID, "h_pre", "n_pre", "h_pre"), (OPEN_RUNSHEET, "h_or", "n_all", "h_pre")]]
    prepared = []
    for sums, entries in zip(per_parcel, kpis):
        who = np.array([place[s["waybill"]] for s in sums.site])
        key, day = np.unique([f"{s['site_name']}|{d}" for s, d in zip(sums.site, sums.kpi_date)], return_inverse=True)
        # A site's day outside every KPI has no place in the ranking, and never a total.
        to = np.array([rows.get((dt.date.fromisoformat(k[-10:]).replace(day=1), k[:-11]), 0) for k in key])
        prepared.append((who, day, len(key), to, sums, entries))
    draw, found = np.random.default_rng(1), []
    month = np.array([months.index(r.month) for r in ranked])
    for _ in range(resamples):
        times = np.bincount(draw.integers(len(place), size=len(place)), minlength=len(place))
        pay = np.zeros(len(ranked))
        for who, day, n, to, sums, entries in prepared:
            for kpi, *columns in entries:
                hits, total, volume = (np.bincount(day, times[who] * sums[c].to_numpy(), n) for c in columns)
                target = DEFAULT.target(kpi)
                met = (total > 0) & (200 * hits >= (2 * target.pct - 1) * total)
                np.add.at(pay, to[met], volume[met] * target.unit_pay)
        found.append([1 + np.count_nonzero(pay[month == month[i]] > pay[i]) for i in range(len(pay))])
    return {(r.month, r.site): ranks for r, ranks in zip(ranked, np.array(found).T)}


def test_ranges_agree_with_plain_resampling(spark, small_dir):
    got = jobs.site_rank_intervals(spark, small_dir, seed=3).collect()
    assert {tuple(r)[:4] for r in got} == {tuple(r) for r in jobs.site_ranking(spark, small_dir).collect()}
    assert all(r.rank_low <= r.rank_high for r in got)
    ranks = plain_ranks(spark, small_dir, got, 1500)
    good = 0
    for r in got:
        p1, p10, p90, p99 = np.percentile(ranks[r.month, r.site], [1, 10, 90, 99], method="nearest")
        good += p1 <= r.rank_low <= p10 and p90 <= r.rank_high <= p99
    assert good >= 0.95 * len(got)
    assert sorted(map(tuple, got)) == sorted(map(tuple, jobs.site_rank_intervals(spark, small_dir, seed=3).collect()))


def test_parcels_are_drawn_about_once_and_independently():
    times = rank_intervals._times_drawn(np.arange(20_000, dtype="int64") * 7919, 50)
    assert times.shape == (20_000, 50)
    assert abs(times.mean() - 1) < 0.01 and abs(times.var() - 1) < 0.02
    assert np.abs(np.corrcoef(times.T) - np.eye(50)).max() < 0.05
