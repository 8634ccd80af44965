"""Column dependencies against a plain count over every set of columns."""

import os
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from parcelscope.plans import jobs
from parcelscope.session import published


def plainly(rows: list[dict], columns: list[str], max_percent: float) -> set[tuple]:
    held: dict[tuple, int] = {}
    for size in range(len(columns) + 1):
        for determinant in combinations(sorted(columns), size):
            for dependent in [*sorted(set(columns) - set(determinant)), None]:
                if any(d == dependent and set(x) <= set(determinant) for x, d in held):
                    continue
                classes = defaultdict(Counter)
                for r in rows:
                    classes[tuple(r[c] for c in determinant)][r[dependent] if dependent else None] += 1
                n = sum(sum(c.values()) - (max(c.values()) if dependent else 1) for c in classes.values())
                if 100 * n <= max_percent * len(rows):
                    held[determinant, dependent] = n
    return {(",".join(x), d, n) for (x, d), n in held.items()}


def test_job_publishes_the_breaks(spark, small_dir):
    found = jobs.column_dependencies(spark, small_dir)
    broken = published(spark, f"{jobs.output_dir(spark, small_dir)}/broken_dependencies")
    pair = ["table_name", "determinant", "dependent"]
    sums = {tuple(r)[:3]: r.n for r in broken.groupBy(*pair).agg({"violations": "sum"}).toDF(*pair, "n").collect()}
    assert sums == {tuple(r)[:3]: r.violations for r in found.collect() if r.violations}
