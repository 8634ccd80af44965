"""Copies of the tables that name no parcel, site or vendor, and still yield the same bonuses."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.policy import DEFAULT, Policy
from parcelscope.sources.tables import TABLE_ATTRS, Tables

# What the naming columns hold, in whichever table they stand.
NAMES = {"waybill": "waybill", "site": "site", "site_name": "site", "pickup_site": "site", "sender": "sender"}

# 128 bits: even among a million billion values, two are very unlikely to share a token.
TOKEN_CHARS = 32

# SHA-256 reads its input in blocks of this many bytes.
HASH_BLOCK = 64


def _key_pads(secret: str) -> tuple[bytes, bytes]:
    """The two blocks that HMAC puts before a message and before its hash."""
    key = secret.encode()
    if len(key) > HASH_BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(HASH_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def tokens(spark: SparkSession, secret: str) -> Callable[[str, Column], Column]:
    """A function of (kind, value) that gives a value's keyed hash (HMAC-SHA-256) among those of its kind.

    The key is read from a one-row table while a job runs, so it stands in no query
    plan, and in no log that keeps plans. Null stays null.
    """
    if not secret:
        raise ValueError("the secret is empty")
    pads = spark.createDataFrame([_key_pads(secret)], "inner_pad binary, outer_pad binary")
    inner_pad, outer_pad = pads.select("inner_pad").scalar(), pads.select("outer_pad").scalar()

    def token(kind: str, value: Column) -> Column:
        message = F.concat(F.lit(f"{kind}:"), value).cast("binary")
        inner = F.unhex(F.sha2(F.concat(inner_pad, message), 256))
        return F.left(F.sha2(F.concat(outer_pad, inner), 256), F.lit(TOKEN_CHARS))

    return token


def shareable_tables(t: Tables, secret: str, policy: Policy = DEFAULT) -> Tables:
    """The tables with every waybill, site name and sender replaced by a token.

    Equal values of a kind get equal tokens in all tables, so joins find what they found;
    values that differ, if only in case or spaces, get different ones. The same secret gives
    the same tokens in every run. What the rules look for stays readable: exempt senders, the
    site name with a Saturday allowance, and the ending of economy waybills. Rows and all
    other columns stay as they are. Each table is read once and no row moves.
    """
    token = tokens(t.site.sparkSession, secret)
    readable = {"site": [policy.next_day_site_name], "sender": list(policy.exempt_senders)}
    endings = sorted(policy.economy_suffixes, key=len, reverse=True)

    def shared(column: str) -> Column:
        kind, value = NAMES[column], F.col(column)
        if kind == "waybill":
            # Tokens are digits and small letters, so only these endings look like economy parcels.
            ending = F.coalesce(*[F.when(value.endswith(e), F.lit(e)) for e in endings], F.lit(""))
            return F.concat(token(kind, value), ending)
        return F.when(value.isin(readable[kind]), value).otherwise(token(kind, value))

    return t.with_tables(
        **{
            attr: getattr(t, attr).withColumns({c: shared(c) for c in getattr(t, attr).columns if c in NAMES})
            for attr in TABLE_ATTRS.values()
        }
    )


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Ledger rows, bonus volume and pay per KPI and day, which name no site."""
    total = [F.sum(F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("bonus_volume", "payable")]
    return ledger.groupBy("kpi", "kpi_date").agg(F.count("*").alias("sites"), *total)
