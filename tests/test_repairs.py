"""Repaired copies of the scan tables keep all rows and leave nothing more to repair."""

import os

from parcelscope.operators import repairs
from parcelscope.plans import jobs
from parcelscope.sources.tables import TABLE_ATTRS, load_tables, tables_from_frames

from .conftest import data_root


def test_repaired_copies_need_no_more_repair(spark, tmp_path):
    location, output = os.path.join(data_root(), "odd"), str(tmp_path / "repaired")
    found = jobs.repair_scan_text(spark, location, output)
    assert found.where("repaired_value IS NOT NULL").count() > 0
    source = load_tables(spark, location)
    frames = {name: getattr(source, attr) for name, attr in TABLE_ATTRS.items()}
    for name in repairs.MATCHES:
        copy = spark.read.parquet(f"{output}/{name}.parquet")
        assert copy.count() == frames[name].count()
        frames[name] = copy
    again = repairs.text_repairs(tables_from_frames(frames))
    assert sorted(again.collect()) == sorted(found.where("repaired_value IS NULL").collect())
