"""What several text operators share: written stages, word splitting, word fingerprints."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.session import shared_dir

# Runs of white space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, under the shared folder that every executor reaches."""
    return f"{shared_dir(spark)}/text/{name}-{uuid.uuid4().hex}"


def write_stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps read the files, so a lost executor costs no recomputation and
    results that come from a side effect or a sort keep the values they had.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit fingerprint for each word of ``text``, the same in every process.

    ``bytes.split`` cuts at exactly the characters of ``WORD_GAP``.
    """
    found = text.encode().split()
    if not found:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(found, dtype=object), categorize=False)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint for each run of ``size`` consecutive words; empty if there are fewer."""
    n = len(hashes) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for j in range(size if n > 0 else 0):
        out = (out ^ hashes[j : j + n]) * _MIX
        out ^= out >> np.uint64(29)
    return out
