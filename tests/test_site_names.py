"""Names at most two edits apart, against a plain edit distance. All names are made up."""

import datetime as dt
import random

from parcelscope.operators.quality import misspelt_site_names
from parcelscope.sources.schema import SCHEMAS
from parcelscope.sources.tables import tables_from_frames


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_name_within_two_edits_is_listed(spark):
    draw = random.Random(8)
    names = {"".join(draw.choice("abé ") for _ in range(draw.randrange(9))) for _ in range(120)} | {"", "Ab  bé", "x" * 300}
    names = sorted(names)
    sites, scans = names[::2], names[1::2] + ["y" + "x" * 299, "y" * 3 + "x" * 297]
    day = dt.date(2023, 6, 1)
    frames = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    frames["site"] = spark.createDataFrame([(s, "D1") for s in sites], SCHEMAS["site"])
    frames["issue_parcel"] = spark.createDataFrame([("K", s, "Damaged", day) for s in scans for _ in range(2)], SCHEMAS["issue_parcel"])

    def plain(name: str) -> str:
        return " ".join(name.split()).lower()

    want = {(s, c, distance(plain(s), plain(c)), 2) for s in scans for c in sites if s not in sites}
    got = [tuple(r) for r in misspelt_site_names(tables_from_frames(frames)).collect()]
    assert len(got) == len(set(got)) and set(got) == {w for w in want if w[2] <= 2}
