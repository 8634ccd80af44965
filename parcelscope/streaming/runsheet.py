"""Live list of open delivery attempts, and running mis-sort counts, from scan streams.

Open runsheet items: an attempt stays listed until a signature or issue scan of
the same parcel, site and day arrives, however late. Each micro-batch recomputes
the (waybill, site, day) keys it touches from everything received so far and
writes, under its batch id, the keys and their open attempts. Received scans are
stored by day, so a batch reads only the days it has scans of. The live list
takes, per key, the open attempts written by the last batch that touched it
(merge on read), so no batch rewrites the whole list.

Mis-sort alerts are a plain streaming aggregation: distinct (site, day,
waybill) mis-sort scans counted per site and day, kept in Spark's state store
without a watermark, so late scans still count.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.operators.common import bounded_broadcast
from parcelscope.policy import DEFAULT, Policy
from parcelscope.streaming.ingest import read_scan_stream
from parcelscope.streaming.scans import WIDE_SCHEMA, scan_stream

RUNSHEET_TABLES = ["delivery", "signed_scans", "issue_parcel"]
KEY = ["waybill", "site", "day"]
TOUCHED_BROADCAST_ROWS = 2_000_000
STORE_SCHEMA = T.StructType([*WIDE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("waybill", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


class RunsheetStream:
    """Maintains the open attempts of the keys each micro-batch touches, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # A day's scans go to a few tasks and files, not to one.
        part = F.pmod(F.xxhash64("waybill"), F.lit(8))
        batch_path, touched_path = f"{self.root}/store/batch_id={batch_id}", f"{self.root}/touched/batch_id={batch_id}"
        batch.repartition("day", part).write.mode("overwrite").partitionBy("day").parquet(batch_path)
        keys = self.spark.read.schema(WIDE_SCHEMA).parquet(batch_path).select(*KEY).distinct()
        keys.write.mode("overwrite").parquet(touched_path)
        touched = self.spark.read.schema(keys.schema).parquet(touched_path)
        store = self.received(batch_id, touched).join(bounded_broadcast(touched, TOUCHED_BROADCAST_ROWS), KEY, "left_semi")
        attempts = store.where(F.col("table_name") == "delivery").select(*KEY, "ts")
        closers = store.where(F.col("table_name") != "delivery").select(*KEY).distinct()
        open_items = attempts.join(closers, KEY, "left_anti")
        open_items.write.mode("overwrite").parquet(f"{self.root}/items/batch_id={batch_id}")

    def received(self, batch_id: int, touched: DataFrame) -> DataFrame:
        """All scans up to the batch of the days in ``touched``; folders of other days are not read."""
        days = [r["day"] for r in touched.where("day is not null").select("day").distinct().collect()]  # calendar days
        store = self.spark.read.schema(STORE_SCHEMA).parquet(f"{self.root}/store")
        return store.where((F.col("batch_id") <= batch_id) & F.col("day").isin(days))

    def items(self) -> DataFrame:
        """The open attempts as of the last processed micro-batch."""
        try:
            touched = self.spark.read.parquet(f"{self.root}/touched")
            items = self.spark.read.schema(ITEM_SCHEMA).parquet(f"{self.root}/items")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":  # only a stream without input has no output yet
                raise
            return self.spark.createDataFrame(
                [], "waybill string, site string, delivery_date date, delivery_time timestamp_ntz"
            )
        latest = touched.groupBy(*KEY).agg(F.max("batch_id").alias("batch_id"))
        return items.join(latest, [*KEY, "batch_id"]).select(
            "waybill", "site", F.col("day").alias("delivery_date"), F.col("ts").alias("delivery_time")
        )


def run_open_runsheet_stream(
    spark: SparkSession, location: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume the delivery, signature and issue files now present; return the open attempts."""
    maintainer = RunsheetStream(spark, root)
    query = (
        scan_stream(spark, location, RUNSHEET_TABLES, max_files_per_trigger)
        .select(*[f.name for f in WIDE_SCHEMA.fields])
        .writeStream.foreachBatch(maintainer.process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .queryName("open_runsheet_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return maintainer.items()


def missort_counts_stream(issue_stream: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Streaming count of distinct mis-sorted waybills per site and scan day."""
    return (
        issue_stream.where(F.col("type") == policy.missort_type)
        .select("site", "scan_date", "waybill")
        .dropDuplicates(["site", "scan_date", "waybill"])
        .groupBy("site", "scan_date")
        .agg(F.count(F.lit(1)).cast("long").alias("missorted_parcels"))
    )


def run_missort_alerts_stream(
    spark: SparkSession,
    location: str,
    root: str,
    policy: Policy = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the issue files now present; return the running count per site and day.

    Each micro-batch emits the counts it changed (update mode); they are written
    under the batch id, and the current count of a (site, day) is the one from
    the last batch that changed it.
    """
    root = root.rstrip("/")

    def write_updates(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")

    query = (
        missort_counts_stream(read_scan_stream(spark, location, "issue_parcel", max_files_per_trigger), policy)
        .writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", f"{root}/checkpoint")
        .queryName("missort_alerts_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        updates = spark.read.parquet(f"{root}/updates")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "site string, scan_date date, missorted_parcels long")
    latest = F.max_by(F.col("missorted_parcels"), F.col("batch_id"))
    return updates.groupBy("site", "scan_date").agg(latest.cast("long").alias("missorted_parcels"))
