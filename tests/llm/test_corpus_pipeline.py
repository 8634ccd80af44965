"""Each pipeline stage drops or cuts what it is for and leaves clean documents alone.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from parcelscope.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, sequence_id string"


def prose(n: int, seed: int) -> str:
    """Lines of ten words that hardly ever repeat."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(3, 9))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 10]) for i in range(0, n, 10))


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(40, 99)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def after(spark, location, stage, texts):
    """The texts left by a stage; every other column must come through unchanged."""
    docs = spark.createDataFrame([(i, t, "en", None, f"own {i}") for i, t in texts.items()], SCHEMA)
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, location)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all((r.lang, r.source, r.sequence_id) == ("en", None, f"own {r.doc_id}") for r in rows)
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.where("false"), location).count() == 0
    return {r.doc_id: r.text for r in rows}


def test_quality_rules(spark, location):
    texts = {1: prose(200, 1), 2: "too short", 3: None, 4: "", 5: "again and again " * 50, 6: "# $ % | " * 40 + prose(60, 2)}
    assert after(spark, location, "quality rules", texts) == {1: texts[1]}


def test_line_dedup(spark, location):
    shared = prose(60, 3)
    texts = {1: f"{prose(60, 4)}\n{shared}", 2: f"{shared}\n{prose(60, 5)}", 3: shared, 4: prose(60, 6)}
    assert after(spark, location, "line dedup", texts) == {1: texts[1], 2: prose(60, 5), 4: texts[4]}


def test_near_duplicates(spark, location):
    words = prose(300, 7).split(" ")
    texts = {5: " ".join(words), 3: " ".join(words[:100] + ["changed"] + words[101:]), 9: " ".join(words), 4: prose(300, 8)}
    assert after(spark, location, "near duplicates", texts) == {3: texts[3], 4: texts[4]}


def test_decontamination(spark, location):
    item = prose(40, 99)
    changed = item.split()
    changed[20] = "changed"
    texts = {1: f"{prose(80, 9)} {item}", 2: f"{' '.join(changed)} {prose(80, 10)}", 3: prose(120, 11)}
    assert after(spark, location, "decontamination", texts) == {3: texts[3]}


def test_packing_places_every_document(spark, location):
    docs = spark.createDataFrame([(i, prose(300, 20 + i), "en", None, "own") for i in range(12)], SCHEMA)
    packed = dict(corpus_pipeline.STAGES)["packing"](spark, docs, location).collect()
    assert {r.doc_id for r in packed} == set(range(12))
    filled = {}
    for r in packed:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 2048


def test_packing_keeps_columns_that_bear_the_names_of_its_own(spark):
    rows = [(i, 700 + i, f"open {i}", f"group {i}", "old", "old") for i in range(9)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, open string, _group string, sequence_id string, offset string")
    packed = packing.pack(pieces)
    assert packed.columns == ["doc_id", "length", "open", "_group", "sequence_id", "offset"]
    found = packed.collect()
    assert sorted((r.doc_id, r.open, r["_group"]) for r in found) == [(i, f"open {i}", f"group {i}") for i in range(9)]
    assert len({r.sequence_id for r in found}) == 5
