"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that its predecessor kept, as a written table, so
any stage can be run again alone. All but the last return the columns of
``documents``. Rows without a doc_id pass the stages that compare documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import decontaminate, line_dedup, packing, quality_rules, similar_sets
from parcelscope.llm.common import write_stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule, among them null and empty texts."""
    ledger = quality_rules.rule_ledger(docs, keep=docs.columns)
    return ledger.where(~quality_rules.breaks(quality_rules.FULL)).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that stand earlier in the corpus; a document with no word left goes."""
    return line_dedup.remove_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    groups = similar_sets.similar_documents(docs.select("doc_id", "text"))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontaminate.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's token pieces in training sequences of 2,048 ids."""
    pieces = packing.token_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return packing.pack(write_stage(pieces, "token-pieces"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
