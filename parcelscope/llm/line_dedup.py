"""Removing later copies of repeated runs of lines, with a suffix array over line ids.

Each document is a sequence of line ids. Prefix doubling ranks all suffixes by
their first line, then by their first two, four and more, and keeps only those
that are not yet alone. A run worth removing has at least ``min_words`` words, so
doubling stops once runs of that many words are told apart. Suffixes that agree
that far lie in one interval of the suffix array; all but the first place of each
interval are later copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import WORD_GAP, write_stage

_HAS_WORD = r"[^\x20\x09-\x0D]"


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """A row per line with a word: its document, place, id, and the shortest long-enough runs that start and end there."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(
        F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("text"))),
        lambda x: x["text"].rlike(_HAS_WORD),
    )
    n_words = F.transform("lines", lambda x: F.size(F.split(F.trim(F.regexp_replace(x["text"], WORD_GAP, " ")), " ")))

    def run(counts: Column) -> Column:
        """How many of the counts, from the first, make up enough words; null if all are too few."""
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("n"))
        more = F.aggregate(
            counts,
            start,
            lambda a, x: F.when(a["words"] >= min_words, a).otherwise(F.struct((a["words"] + x).alias("words"), (a["n"] + 1).alias("n"))),
        )
        return F.when(more["words"] >= min_words, more["n"])

    # Every line has a word, so a run never needs more lines than words.
    w = F.col("n_words")
    return (
        docs.select(F.struct("doc_id", F.xxhash64(text).alias("text_id")).alias("doc"), lines.alias("lines"))
        .select("doc", "lines", n_words.alias("n_words"))
        .select("doc", "n_words", F.posexplode("lines").alias("at", "x"))
        .select(
            "doc",
            "at",
            F.col("x.line").alias("line"),
            F.xxhash64("x.text").alias("id"),
            F.xxhash64(F.lit(1), "x.text").alias("id2"),
            run(F.slice(w, F.col("at") + 1, min_words)).alias("ahead"),
            run(F.reverse(F.slice(w, F.greatest(F.lit(1), F.col("at") + 2 - min_words), F.least(F.col("at") + 1, F.lit(min_words))))).alias("back"),
        )
    )


def _ranks(keys: DataFrame, name: str) -> DataFrame:
    """Rank the distinct rows that occur more than once, in their sort order."""
    columns = keys.columns
    repeated = keys.groupBy(*columns).count().where("count > 1").select(*columns)
    # Written, because the numbers given while sorting must not change afterwards.
    return write_stage(repeated.orderBy(*columns).withColumn(name, F.monotonically_increasing_id()), "line-ranks")


def later_copies(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """The lines to remove: (doc, line), where ``doc`` is the struct (doc_id, text_id)."""
    lines = _lines(docs, min_words)
    first = _ranks(lines.select("id", "id2"), "rank0")
    # Repeated rows of a document are one document here.
    suffixes = write_stage(
        lines.join(first, ["id", "id2"]).drop("id", "id2").dropDuplicates(["doc", "at"]), "line-suffixes"
    )
    levels = max(0, min_words.bit_length() - 1)
    for k in range(levels):
        here, there = f"rank{k}", F.col(f"rank{k}").alias("next")
        pairs = suffixes.where(F.col(here).isNotNull()).select("doc", "at", here).join(
            suffixes.where(F.col(here).isNotNull()).select("doc", (F.col("at") - (1 << k)).alias("at"), there), ["doc", "at"]
        )
        ranks = _ranks(pairs.select(here, "next"), f"rank{k + 1}")
        ranked = pairs.join(ranks, [here, "next"]).select("doc", "at", f"rank{k + 1}")
        suffixes = write_stage(suffixes.join(ranked, ["doc", "at"], "left"), "line-suffixes")

    # A run of n lines is known by the ranks of its first and its last 2^k lines, k as large as fits.
    runs = suffixes.select("doc", "at", F.col("ahead").alias("n")).union(
        suffixes.select("doc", (F.col("at") - F.col("back") + 1).alias("at"), F.col("back").alias("n"))
    )
    runs = runs.where("n is not null").distinct().withColumn("k", F.floor(F.log2("n")).cast("int"))
    rank = F.array(*[F.col(f"rank{k}") for k in range(levels + 1)])
    head = suffixes.select("doc", "at", rank.alias("head"))
    tail = suffixes.select("doc", F.col("at").alias("tail_at"), rank.alias("tail"))
    runs = (
        runs.join(head, ["doc", "at"])
        .withColumn("tail_at", F.expr("at + n - shiftleft(1, k)"))
        .join(tail, ["doc", "tail_at"])
        .select("doc", "at", "n", F.get("head", F.col("k")).alias("head"), F.get("tail", F.col("k")).alias("tail"))
        .where("head is not null and tail is not null")
    )
    interval = ["n", "head", "tail"]
    first_place = runs.groupBy(*interval).agg(F.min(F.struct("doc", "at")).alias("first"))
    copies = runs.join(first_place, interval).where(F.struct("doc", "at") > F.col("first"))
    covered = copies.select("doc", F.explode(F.sequence("at", F.expr("at + n - 1"))).alias("at")).distinct()
    return covered.join(suffixes.select("doc", "at", "line"), ["doc", "at"]).select("doc", "line")


def remove_repeated_lines(docs: DataFrame, min_words: int = 10, count_as: str | None = None) -> DataFrame:
    """Remove every run of lines with at least ``min_words`` words that stands earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or further up in the same
    one. Lines are compared as they are; lines without a word are no part of a run
    and stay. Returns the columns of ``docs`` with the remaining text and, if
    ``count_as`` names it, the number of lines removed. A null text stays null and a
    null doc_id counts as the smallest. Rows that repeat both doc_id and text count as
    one and are cut alike. An empty table gives no rows.
    """
    lines = later_copies(docs.select("doc_id", "text"), min_words).groupBy("doc").agg(F.collect_set("line").alias("lines"))
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id")).alias("doc"))
    found = rows.join(lines, "doc", "left")
    gone = F.map_from_arrays("lines", F.transform("lines", lambda _: F.lit(True)))
    left = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.coalesce(F.element_at(gone, i), F.lit(False)))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    return found.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns],
        *([F.coalesce(F.size("lines"), F.lit(0)).alias(count_as)] if count_as else []),
    )
