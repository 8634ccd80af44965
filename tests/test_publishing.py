"""Published tables: a failed run harms nobody, and a period reads only its months."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelscope.session import publish, published


def test_a_run_that_stops_half_way_leaves_the_last_table(spark, tmp_path):
    path = str(tmp_path / "ledger")
    with pytest.raises(FileNotFoundError):
        published(spark, path)
    first = publish(spark.range(10), path)
    failing = spark.range(0, 1000, 1, 8).select(F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(failing, path)
    assert published(spark, path).count() == 10
    publish(spark.range(20), path)
    assert published(spark, path).count() == 20
    assert first.count() == 10  # whoever still reads the earlier run keeps it


def test_a_period_reads_only_its_months(spark, tmp_path):
    path = str(tmp_path / "facts")
    days = spark.range(120).select(F.date_add(F.lit(dt.date(2023, 5, 1)), F.col("id").cast("int")).alias("day"), "id")
    assert publish(days, path, day="day").columns == ["day", "id"]
    june = published(spark, path, lo=dt.date(2023, 6, 10), hi=dt.date(2023, 6, 20))
    assert june.columns == ["day", "id"] and june.count() == 30
    assert "PartitionFilters: [isnotnull(stored_month" in june._jdf.queryExecution().executedPlan().toString()
    assert len(june.inputFiles()) > 0
