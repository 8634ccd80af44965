"""Exact duplicates against a plain grouping of the lower-cased texts. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from parcelscope.llm import queries
from parcelscope.llm.exact_dedup import exact_duplicates

A_TO_Z = {c: c + 32 for c in range(65, 91)}


def rows_with_copies() -> list[tuple[int, str | None]]:
    draw = random.Random(5)
    texts = ["", None, "a", "A", "É", "é", "ß", "SS", "x" * 200_000, "X" * 200_000, " a", "a\n"]
    texts += [" ".join(f"Word{draw.randrange(30)}" for _ in range(draw.randrange(1, 4))) for _ in range(600)]
    texts += ["a very common Text"] * 300
    draw.shuffle(texts)
    return list(enumerate(texts))


def plainly(rows) -> dict:
    texts = {doc_id: (text or "").translate(A_TO_Z) for doc_id, text in rows}
    groups: dict[str, list[int]] = {}
    for doc_id, text in texts.items():
        groups.setdefault(text, []).append(doc_id)
    return {
        doc_id: (max(groups[t]), len(groups[t]), doc_id == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for doc_id, t in texts.items()
    }


@pytest.mark.parametrize("table_bytes", [1, 200, 32 << 20])
def test_copies_are_grouped_by_their_whole_text(spark, table_bytes):
    """Also where tables hold one text or a few, so that most texts are spilled again and again."""
    rows = rows_with_copies()
    if table_bytes == 1:
        rows = rows[:60]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in exact_duplicates(docs, table_bytes).collect()}
    assert got == plainly(rows)


def test_repeated_rows_missing_ids_and_other_columns(spark):
    rows = [(7, "b", 1), (7, "B", 2), (3, "b", 3), (None, "b", 4), (None, None, 5), (9, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, head int")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert got == [(0, 0, 1, True), (0, 0, 1, True), (3, 7, 3, False), (7, 7, 3, False), (7, 7, 3, True), (9, 9, 1, True)]


def test_no_documents(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_job_returns_a_row_for_every_document(spark, tmp_path):
    rows = rows_with_copies()[:100]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in queries.exact_duplicates(spark, str(tmp_path)).collect()}
    assert got == plainly(rows)
