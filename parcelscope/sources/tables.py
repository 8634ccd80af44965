"""Scanning the eight tables and binding user tables to the model."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.sources.schema import SCHEMAS, nullable_schema


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class Tables:
    """The eight tables of the model as lazy DataFrames.

    ``returns`` and ``signed`` hold the ``return_scans`` and ``signed_scans``
    tables; everything downstream takes this bundle and never reads files itself.
    """

    arrival: DataFrame
    sender: DataFrame
    returns: DataFrame
    signed: DataFrame
    issue_parcel: DataFrame
    delivery: DataFrame
    site: DataFrame
    amount: DataFrame

    def by_table_name(self) -> dict[str, DataFrame]:
        """The bundle keyed by stored table name."""
        return {name: getattr(self, attr) for name, attr in TABLE_ATTRS.items()}

    def with_tables(self, **changes: DataFrame) -> "Tables":
        """A copy with some tables replaced, keyed by attribute name."""
        return replace(self, **changes)


# Stored table name -> attribute of ``Tables``.
TABLE_ATTRS: dict[str, str] = {
    "arrival": "arrival",
    "sender": "sender",
    "return_scans": "returns",
    "signed_scans": "signed",
    "issue_parcel": "issue_parcel",
    "delivery": "delivery",
    "site": "site",
    "amount": "amount",
}
assert set(TABLE_ATTRS) == set(SCHEMAS)
assert {f.name for f in fields(Tables)} == set(TABLE_ATTRS.values())


def table_path(location: str, table: str) -> str:
    """Where ``table`` is stored under ``location``: one Parquet file or folder each."""
    return f"{location.rstrip('/')}/{table}.parquet"


def check_schema(table: str, stored: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``stored`` holds every declared column with its type.

    Extra stored columns are allowed; they are pruned away by the reader.
    """
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in SCHEMAS[table].fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, table: str, validate: bool = True) -> DataFrame:
    """Scan one stored table with its declared schema.

    With ``validate`` the stored schema (from the Parquet footers) is checked
    first, so a mistyped export fails here with a clear message instead of deep
    inside a job. Either way only the declared columns are ever read.
    """
    path = table_path(location, table)
    columns = [f.name for f in SCHEMAS[table].fields]
    if validate:
        stored = spark.read.parquet(path)
        check_schema(table, stored.schema)
        return stored.select(*columns)
    return spark.read.schema(nullable_schema(table)).parquet(path)


def load_tables(spark: SparkSession, location: str, validate: bool = True) -> Tables:
    """Scan the eight tables stored under ``location`` (``<location>/<table>.parquet``).

    The eight footer reads that validation needs run concurrently.
    """
    with ThreadPoolExecutor(max_workers=len(TABLE_ATTRS)) as pool:
        frames = dict(
            zip(
                TABLE_ATTRS.values(),
                pool.map(lambda name: read_table(spark, location, name, validate), TABLE_ATTRS),
            )
        )
    return Tables(**frames)


def tables_from_frames(frames: Mapping[str, DataFrame]) -> Tables:
    """Build the bundle from DataFrames keyed by stored table name, keeping declared columns."""
    out = {}
    for name, attr in TABLE_ATTRS.items():
        df = frames[name]
        check_schema(name, df.schema)
        out[attr] = df.select(*[f.name for f in SCHEMAS[name].fields])
    return Tables(**out)


def conform(df: DataFrame, table: str, column_map: Mapping[str, str] | None = None) -> DataFrame:
    """Bind a user's table to the model's ``table``.

    ``column_map`` maps each model column to the user's column name; unmapped
    columns are looked up under their model name. Every column is cast to its
    declared type, so a date kept as ISO text or an amount kept as a decimal is
    accepted; a value that does not parse becomes NULL and shows up in
    ``input_checks``.
    """
    column_map = dict(column_map or {})
    unknown = set(column_map) - {f.name for f in SCHEMAS[table].fields}
    if unknown:
        raise KeyError(f"{table} has no columns {sorted(unknown)}")
    cols = []
    for f in SCHEMAS[table].fields:
        src = column_map.get(f.name, f.name)
        if src not in df.columns:
            raise SchemaMismatch(f"{table}: source column {src!r} for {f.name} not found")
        cols.append(F.col(f"`{src}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_tables(
    frames: Mapping[str, DataFrame], column_maps: Mapping[str, Mapping[str, str]] | None = None
) -> Tables:
    """Conform eight user tables, keyed by model table name, into the bundle."""
    column_maps = column_maps or {}
    return Tables(
        **{attr: conform(frames[name], name, column_maps.get(name)) for name, attr in TABLE_ATTRS.items()}
    )
