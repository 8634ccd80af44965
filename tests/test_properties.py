"""Properties of the jobs without reference SQL: approximate, sampled, stateful and model outputs.

Approximate results are compared with exact counts computed the brute-force way;
stateful jobs with a rerun; models with held-out data.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelscope.operators import bonus, quality
from parcelscope.plans import bonus_run, jobs
from parcelscope.policy import DEFAULT
from parcelscope.sources import schema as S
from parcelscope.sources.tables import SchemaMismatch, Tables, load_tables, read_table

from .conftest import data_root


@pytest.fixture(scope="module")
def odd(spark):
    return load_tables(spark, os.path.join(data_root(), "odd"))


@pytest.fixture(scope="module")
def mid(spark):
    return load_tables(spark, os.path.join(data_root(), "sf0.01"))


def test_input_checks_count_injected_faults(spark):
    # Made-up rows: one null in a declared NOT NULL column, a repeated site and
    # a repeated amount waybill, and a signature for a parcel that never arrived.
    def frame(rows, table):
        return spark.createDataFrame(rows, S.nullable_schema(table))

    import datetime as dt

    day, at = dt.date(2023, 7, 3), dt.datetime(2023, 7, 3, 9)
    t = Tables(
        arrival=frame([("W1", "A", day, 0.0, at), ("W2", None, day, 0.0, at)], "arrival"),
        sender=frame([("W1", "V")], "sender"),
        returns=frame([], "return_scans"),
        signed=frame([("W9", "A", at, day), ("W1", "A", at, day)], "signed_scans"),
        issue_parcel=frame([], "issue_parcel"),
        delivery=frame([("W1", "A", day, None)], "delivery"),
        site=frame([("A", None), ("A", "D1"), ("B", "D2")], "site"),
        amount=frame([("W1", 1.0), ("W1", None), ("W2", 0.0)], "amount"),
    )
    got = {(r.table_name, r.check): r.violations for r in quality.input_checks(t).collect()}
    assert len(got) == 33
    assert got[("arrival", "not_null:site_name")] == 1
    assert got[("delivery", "not_null:delivery_time")] == 1
    assert got[("site", "unique:site")] == 1
    assert got[("amount", "unique:waybill")] == 1
    assert got[("signed_scans", "orphan:waybill")] == 1
    assert sum(got.values()) == 5


def test_schema_validation_rejects_mistyped_table(spark):
    path = tempfile.mkdtemp(prefix="mistyped-")
    spark.createDataFrame([("W1", "A", "2023-07-03", 0.0, "x")], "waybill string, site_name string, arrival_date string, cod double, arrival_time string").write.parquet(
        f"{path}/arrival.parquet"
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "arrival")


def test_ledger_merge_converges_from_partial_table(spark, odd):
    table = tempfile.mkdtemp(prefix="ledger-table-") + "/ledger"
    partial = odd.with_tables(
        arrival=odd.arrival.where(F.col("arrival_date") < "2023-07-01"),
        delivery=odd.delivery.where(F.col("delivery_date") < "2023-07-01"),
        signed=odd.signed.where(F.col("scan_date") < "2023-06-15"),
    )
    first = bonus_run.merge_ledger(spark, jobs.ledger_of(partial), table)
    assert first["insert"] > 0
    full = jobs.ledger_of(odd)
    stats = bonus_run.merge_ledger(spark, full, table)
    assert stats["insert"] > 0 and stats["update"] > 0
    after = sorted(map(tuple, bonus_run.read_ledger_table(spark, table).collect()), key=repr)
    assert after == sorted(map(tuple, full.collect()), key=repr)
    assert bonus_run.merge_ledger(spark, full, table) == {"insert": 0, "update": 0, "delete": 0}


def test_monthly_run_is_repeatable(spark):
    location = os.path.join(data_root(), "sf0.001")
    first = sorted(map(tuple, bonus_run.monthly_bonus_run(spark, location).collect()))
    second = sorted(map(tuple, bonus_run.monthly_bonus_run(spark, location).collect()))
    assert first == second
    months = {r[0] for r in first}
    for m in months:
        rows = [r for r in first if r[0] == m]
        assert sum(r[4] for r in rows) == min(20, len(rows))
        assert sum(r[5] for r in rows) == min(20, len(rows))


def test_dedupe_rerun_overwrites(spark, odd):
    out = tempfile.mkdtemp(prefix="clean-")
    first = sorted(map(tuple, bonus_run.dedupe_tables(odd, out).collect()))
    second = sorted(map(tuple, bonus_run.dedupe_tables(odd, out).collect()))
    assert first == second
    assert all(r[3] == r[1] - r[2] and r[3] >= 0 for r in first)
    clean = spark.read.parquet(f"{out}/delivery")
    assert clean.count() == clean.distinct().count()


def test_ledger_laws(odd):
    ledger = jobs.ledger_of(odd)
    units = {"SASC KPI": 50, "Vendor return KPI": 50, "COD": 70, "Prepaid": 50, "Open Runsheet": 50}
    rows = ledger.collect()
    assert len({(r.kpi, r.site, r.kpi_date) for r in rows}) == len(rows)
    for r in rows:
        assert 0.0 <= r.rate <= 1.0
        assert r.payable in (0, None) or r.payable == r.bonus_volume * units[r.kpi]
    repeated = odd.with_tables(issue_parcel=odd.issue_parcel.unionByName(odd.issue_parcel))
    assert sorted(map(tuple, jobs.ledger_of(repeated).collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_single_pass_ledger_equals_stacked_kpis(odd):
    af, df = jobs._facts(odd, jobs.DEFAULT)
    stacked = (
        bonus.sasc_bonus(af).unionByName(bonus.vendor_return_bonus(af))
        .unionByName(bonus.collection_bonus(df)).unionByName(bonus.open_runsheet_bonus(df))
    )
    assert sorted(map(tuple, stacked.collect()), key=repr) == sorted(map(tuple, bonus.bonus_ledger(af, df).collect()), key=repr)


def test_published_tables_of_different_policies_coexist(spark):
    location = os.path.join(data_root(), "sf0.001")
    plain = jobs.bonus_ledger(spark, location)
    deduped = jobs.bonus_ledger(spark, location, DEFAULT.with_(dedupe_scans=True))
    assert plain.inputFiles() and deduped.inputFiles()
    assert not set(plain.inputFiles()) & set(deduped.inputFiles())
    # The first table is still readable after the second run published its own.
    assert plain.count() == jobs.ledger_of(load_tables(spark, location)).count()
