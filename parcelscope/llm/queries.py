"""One job per text operator: ``(spark, location)`` in, the operator's full result out.

``location`` holds the tables as ``<table>.parquet``. Each job applies its
operator to the whole table and derives digests, counts and span lists from the
operator's own output, so that two runs can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import (
    decontaminate,
    exact_dedup,
    license_scan,
    line_dedup,
    packing,
    quality_rules,
    secret_scan,
    similar_sets,
    substring_dedup,
    token_store,
    web_archive,
)
from parcelscope.llm.common import new_folder, write_stage


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def quality_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_rules.rule_ledger(_table(spark, location, "documents"))
    return ledger.select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.breaks(quality_rules.BASE).alias("base_failed"),
        (~quality_rules.breaks(quality_rules.FULL)).alias("kept"),
        "failures",
        "rules_version",
        F.lit(quality_rules.FULL.version).alias("policy"),
    )


def secret_findings(spark: SparkSession, location: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document, as counts and as ``kind:start:end`` spans.

    With a ``ledger`` folder that earlier runs wrote to, only texts that they did not see are scanned.
    """
    docs = _table(spark, location, "documents").select(F.col("doc_id").alias("path"), F.col("text").alias("content"))
    found = secret_scan.scan_versions(docs, ledger or new_folder(spark, "secret-ledger"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        F.col("path").alias("doc_id"),
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(of_kind("assign", "access", "hex")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, location: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Every document's token pieces, placed in training sequences of 2,048 ids."""
    docs = _table(spark, location, "documents")
    pieces = packing.token_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/{tokenizer}", capacity=2048, end_id=0)
    return packing.pack(write_stage(pieces, "token-pieces"), capacity=2048)


def token_shards(spark: SparkSession, location: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Write every document's token ids to a store and read each back by its key."""
    docs = _table(spark, location, "documents").select(F.col("doc_id").alias("key"), "text")
    store = token_store.write_store(docs, f"{os.environ['TOKENIZER_DIR']}/{tokenizer}", end_id=2)
    found = token_store.read_ids(store, docs.select("key").distinct())
    return found.select(
        F.col("key").alias("doc_id"),
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write every page to web archives, then list the records that the archives hold."""
    archives = web_archive.write_archives(_table(spark, location, "pages"))
    records = web_archive.read_archives(archives, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_texts(spark: SparkSession, location: str) -> DataFrame:
    """Every known licence text or notice in the documents, as a whole document or a line of one."""
    return license_scan.find_licenses(_table(spark, location, "documents"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Every document's group of near duplicates: similarity 0.75 or more on five-word runs."""
    return similar_sets.similar_documents(_table(spark, location, "documents"))


def texts_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier one has, as counts and a digest."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, location, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, word for word or with a few words changed."""
    return decontaminate.find_passages(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def texts_without_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, count_as="n_lines_removed")


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the one of its exact copies that stays, letter case aside."""
    found = exact_dedup.exact_duplicates(_table(spark, location, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
