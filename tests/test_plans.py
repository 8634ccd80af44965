"""How often the large scan tables are shuffled in the session that the library builds."""

import pytest
from pyspark.sql import DataFrame

from parcelscope.operators import facts, operations, quality, visits
from parcelscope.session import RECOMMENDED_CONF
from parcelscope.sources.bucketed import read_bucketed, write_bucketed
from parcelscope.sources.tables import load_tables


def shuffles_above(df: DataFrame, table: str) -> list[int]:
    """For each scan of ``table``, the number of shuffles that its rows go through."""
    found = []

    def walk(node, shuffles: int) -> None:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return walk(node.initialPlan(), shuffles)
        if name.startswith("Scan") and f"{table}.parquet" in node.toString():
            found.append(shuffles)
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i), shuffles + (name == "Exchange"))

    walk(df._jdf.queryExecution().executedPlan(), 0)
    return found


@pytest.fixture
def tables(spark, small_dir):
    session = spark.newSession()
    for key in ("spark.sql.requireAllClusterKeysForCoPartition", "spark.sql.adaptive.enabled"):
        session.conf.set(key, RECOMMENDED_CONF[key])
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    return load_tables(session, small_dir)


def test_large_tables_shuffle_once(tables):
    assert shuffles_above(facts.delivery_facts(tables), "delivery") == [1]
    assert shuffles_above(facts.arrival_facts(tables), "arrival") == [1]
    assert shuffles_above(operations.parcel_lifecycle(tables), "delivery") == [1]


def test_facts_shuffle_tables_once_with_default_settings(tables):
    tables.site.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "true")
    assert shuffles_above(facts.arrival_facts(tables), "arrival") == [1]
    assert shuffles_above(facts.delivery_facts(tables), "delivery") == [1]


def test_visits_read_and_shuffle_each_table_once(tables):
    tables.site.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "true")
    found = visits.visit_facts(tables)
    assert [shuffles_above(found, t) for t in ("arrival", "signed_scans", "return_scans", "sender")] == [[1]] * 4


def test_anomalies_read_each_table_at_most_twice(tables):
    found = quality.scan_anomalies(tables)
    assert [len(shuffles_above(found, t)) for t in ("arrival", "signed_scans", "return_scans", "delivery")] == [2, 2, 1, 1]


def test_tables_stored_by_waybill_are_joined_without_a_shuffle(tables, tmp_path, small_dir):
    def exchanges(df: DataFrame) -> int:
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    stored = write_bucketed(tables, "by_waybill", str(tmp_path), buckets=4)
    for scored in (facts.arrival_facts, facts.delivery_facts):
        assert exchanges(scored(tables)) > 3
        assert exchanges(scored(stored)) == 0
        assert scored(stored).exceptAll(scored(tables)).isEmpty() and scored(stored).count() == scored(tables).count()
    again = read_bucketed(tables.site.sparkSession, small_dir, "by_waybill_again", str(tmp_path), buckets=4)
    assert exchanges(facts.arrival_facts(again)) == 0
    assert facts.arrival_facts(again).count() == facts.arrival_facts(tables).count()


def test_parcel_lifecycle_sums_up_scans_in_one_aggregate(tables):
    plan = operations.parcel_lifecycle(tables)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate(keys=[waybill" in plan
    assert " HashAggregate(" not in plan  # tables of all scans, one for each step, would lie in memory together
