"""Declared schemas of the eight parcel-network tables.

Scan tables are event logs exported from an operational database: only ``site``
and ``amount`` carry a declared key, the other six are bags. Every column is
NOT NULL except ``site.type`` and ``amount.cod``.
"""

from __future__ import annotations

from pyspark.sql import types as T

ARRIVAL = T.StructType(
    [
        T.StructField("waybill", T.StringType(), False),
        T.StructField("site_name", T.StringType(), False),
        T.StructField("arrival_date", T.DateType(), False),
        T.StructField("cod", T.DoubleType(), False),
        T.StructField("arrival_time", T.TimestampNTZType(), False),
    ]
)

SENDER = T.StructType(
    [
        T.StructField("waybill", T.StringType(), False),
        T.StructField("sender", T.StringType(), False),
    ]
)

RETURN_SCANS = T.StructType(
    [
        T.StructField("waybill", T.StringType(), False),
        T.StructField("site", T.StringType(), False),
        T.StructField("return_time", T.TimestampNTZType(), False),
        T.StructField("return_date", T.DateType(), False),
        T.StructField("pickup_site", T.StringType(), False),
    ]
)

SIGNED_SCANS = T.StructType(
    [
        T.StructField("waybill", T.StringType(), False),
        T.StructField("site", T.StringType(), False),
        T.StructField("signed_time", T.TimestampNTZType(), False),
        T.StructField("scan_date", T.DateType(), False),
    ]
)

ISSUE_PARCEL = T.StructType(
    [
        T.StructField("waybill", T.StringType(), False),
        T.StructField("site", T.StringType(), False),
        T.StructField("type", T.StringType(), False),
        T.StructField("scan_date", T.DateType(), False),
    ]
)

DELIVERY = T.StructType(
    [
        T.StructField("waybill", T.StringType(), False),
        T.StructField("site", T.StringType(), False),
        T.StructField("delivery_date", T.DateType(), False),
        T.StructField("delivery_time", T.TimestampNTZType(), False),
    ]
)

SITE = T.StructType(
    [
        T.StructField("site", T.StringType(), False),
        T.StructField("type", T.StringType(), True),
    ]
)

AMOUNT = T.StructType(
    [
        T.StructField("waybill", T.StringType(), False),
        T.StructField("cod", T.DoubleType(), True),
    ]
)

# Table name -> declared schema, in the order the model documents them.
SCHEMAS: dict[str, T.StructType] = {
    "arrival": ARRIVAL,
    "sender": SENDER,
    "return_scans": RETURN_SCANS,
    "signed_scans": SIGNED_SCANS,
    "issue_parcel": ISSUE_PARCEL,
    "delivery": DELIVERY,
    "site": SITE,
    "amount": AMOUNT,
}

# Declared keys; the six scan tables have none.
KEYS: dict[str, tuple[str, ...]] = {"site": ("site",), "amount": ("waybill",)}

# Tables whose rows keep arriving while the network runs; ``site`` is reference data.
SCAN_TABLES = ("arrival", "sender", "return_scans", "signed_scans", "issue_parcel", "delivery")
GROWING_TABLES = SCAN_TABLES + ("amount",)


def required_columns(table: str) -> list[str]:
    """Columns declared NOT NULL for ``table``."""
    return [f.name for f in SCHEMAS[table].fields if not f.nullable]


def nullable_schema(table: str) -> T.StructType:
    """The declared schema with every field nullable, as files are read.

    Parquet does not enforce NOT NULL, so readers take every column as nullable
    and the not-null rules are checked as data (see ``input_checks``).
    """
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in SCHEMAS[table].fields])
