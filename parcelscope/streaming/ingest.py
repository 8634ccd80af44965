"""Streaming ingest of the growing scan tables into typed tables, with a quarantine.

Each table is a stream of new files. A file is read with the types it was stored
with, so a value that does not fit its column is found instead of stopping the
stream. Every micro-batch is split into rows that satisfy the
declared NOT NULL and type rules, written to the table's typed output, and rows
that break them, written to its quarantine. Both writes go to a folder named by
the batch id and replace it, so a micro-batch replayed after a failure rewrites
the same rows instead of adding them twice: with the checkpoint, every input
row is written or quarantined exactly once across stops and restarts.

``amount`` is keyed by waybill: its output keeps every version with its batch
and position, and ``current_amount`` resolves the latest version per waybill
when read (merge on read), so no batch rewrites the whole table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parcelscope.sources.schema import GROWING_TABLES, KEYS, SCHEMAS, nullable_schema
from parcelscope.sources.tables import table_path


# Most files that a micro-batch of the ingest takes, unless the caller says otherwise.
MOST_FILES = 1000


def stream_source_path(location: str, table: str) -> str:
    """File-stream path of a table: its Parquet file, or every file below its folder."""
    return f"{table_path(location, table)}*"


def read_scan_stream(
    spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The stored table as a stream, read with its declared schema."""
    reader = spark.readStream.schema(nullable_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(location, table))


def new_files(spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table's files as a stream, one row each; their contents are not read here."""
    columns = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(columns).option("maxFilesPerTrigger", str(max_files_per_trigger or MOST_FILES))
    return reader.load(stream_source_path(location, table)).select("path")


def read_files(spark: SparkSession, table: str, paths: list[str]) -> list[DataFrame]:
    """The declared columns of the files with their stored types, one DataFrame for each set of types.

    ``seq`` orders the rows: by the file's time of writing, its path, and the row's
    place in it.
    """
    by_types: dict[str, list[str]] = {}
    paths = sorted(paths)
    with ThreadPoolExecutor(max_workers=32) as pool:
        for path, types in zip(paths, pool.map(lambda path: spark.read.parquet(path).schema.json(), paths), strict=True):
            by_types.setdefault(types, []).append(path)
    seq = F.struct(
        F.col("_metadata.file_modification_time").alias("written"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.row_index").alias("row"),
    )
    columns = [f.name for f in SCHEMAS[table].fields]
    return [spark.read.parquet(*same).select(*columns, seq.alias("seq")) for same in by_types.values()]


def typed_columns(table: str) -> list[Column]:
    """Each declared column cast to its type; a value that does not fit becomes NULL."""
    return [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields]


def breaks_rules(table: str) -> Column:
    """True for a row with a NULL in a NOT NULL column or a value that does not fit its type."""
    conds = []
    for f in SCHEMAS[table].fields:
        typed = F.col(f.name).try_cast(f.dataType)
        misfit = F.col(f.name).isNotNull() & typed.isNull()
        conds.append(misfit if f.nullable else (typed.isNull()))
    return reduce(lambda a, b: a | b, conds)


def split_batch(batch: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows that keep the rules, typed, with their order; rows that break them, as text)."""
    bad = breaks_rules(table)
    good = batch.where(~bad).select(*typed_columns(table), "seq")
    quarantined = batch.where(bad).select(*[F.col(f.name).cast("string").alias(f.name) for f in SCHEMAS[table].fields])
    return good, quarantined


def _batch_writer(table: str, out_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One short row per new file of this batch.
        paths = [r.path for r in batch.collect()]
        parts = [split_batch(df, table) for df in read_files(batch.sparkSession, table, paths)]
        if not parts:
            return
        good, bad = (reduce(DataFrame.unionByName, side) for side in zip(*parts, strict=True))
        if table not in KEYS:
            good = good.drop("seq")
        good.write.mode("overwrite").parquet(f"{out_root}/tables/{table}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out_root}/quarantine/{table}/batch_id={batch_id}")

    return write


def start_ingest(
    spark: SparkSession,
    location: str,
    out_root: str,
    table: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream of one table; its progress is kept in a checkpoint under ``out_root``."""
    writer = (
        new_files(spark, location, table, max_files_per_trigger)
        .writeStream.foreachBatch(_batch_writer(table, out_root))
        .option("checkpointLocation", f"{out_root}/checkpoints/{table}")
        .queryName(f"ingest_{table}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_amount(spark: SparkSession, out_root: str) -> DataFrame:
    """The amount table with one row per waybill: the latest version ingested."""
    versions = spark.read.parquet(f"{out_root}/tables/amount")
    latest = F.max_by(F.struct("waybill", "cod"), F.struct("batch_id", "seq"))
    return versions.groupBy("waybill").agg(latest.alias("row")).select("row.waybill", "row.cod")


def ingest_report(spark: SparkSession, out_root: str, tables=GROWING_TABLES) -> DataFrame:
    """Rows written and quarantined per table (distinct waybills written for ``amount``)."""
    parts = []
    for table in tables:
        written_path = f"{out_root}/tables/{table}"
        quarantine_path = f"{out_root}/quarantine/{table}"
        written = spark.read.schema(_stored_schema(table)).parquet(written_path)
        if table in KEYS:
            n_written = written.agg(F.countDistinct(*KEYS[table]).cast("long").alias("rows_written"))
        else:
            n_written = written.agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
        as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMAS[table].fields])
        quarantined = spark.read.schema(as_text).parquet(quarantine_path)
        n_bad = quarantined.agg(F.count(F.lit(1)).cast("long").alias("rows_quarantined"))
        parts.append(
            n_written.withColumn("table_name", F.lit(table)).join(n_bad.withColumn("table_name", F.lit(table)), "table_name")
        )
    return reduce(DataFrame.unionByName, parts).select("table_name", "rows_written", "rows_quarantined")


def _stored_schema(table: str) -> T.StructType:
    """Schema of the written rows: the declared columns, the position for keyed tables, the batch."""
    seq = T.StructType.fromDDL("written timestamp, path string, row long")
    extra = [T.StructField("seq", seq)] if table in KEYS else []
    return T.StructType([*nullable_schema(table).fields, *extra, T.StructField("batch_id", T.LongType())])


def ingest_scan_tables(
    spark: SparkSession,
    location: str,
    out_root: str,
    tables=GROWING_TABLES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every new file of the growing tables under ``location``; report the totals.

    Runs each table's stream until the files present now are consumed; a later
    call resumes from the checkpoints and only takes files added since.
    """
    queries = [start_ingest(spark, location, out_root, t, max_files_per_trigger) for t in tables]
    for q in queries:
        q.awaitTermination()
    return ingest_report(spark, out_root, tables)
