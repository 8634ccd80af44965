"""The daily bonus ledger kept current while scans stream in.

Every fact row belongs to exactly one waybill (all fact joins match on it), so
the additive KPI sums per site and day are a sum of per-parcel contributions.
The stream keeps all scans of a parcel in its state, keyed by waybill, and hands
each micro-batch the parcels it touches with everything known about them. Their
contribution after the batch minus their contribution before it is added to the
running sums. So no batch reads earlier scans from storage, a late signature,
return or issue scan revises the day it bears on, however old, and no row is ever
dropped by a time limit.

The state lies in RocksDB on the executors' disks, so it may be far larger than
their memory; the checkpoint holds its changes. It is spread over as many
partitions as ``spark.sql.shuffle.partitions`` names when the stream first starts.

Per micro-batch (``foreachBatch``), all writes go to folders named by the batch
id and replace them, so a batch replayed after a failure produces the same
sums; a commit marker is written last. The running sums hold one row per site
and day, so each snapshot stays small whatever the scan volume.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import bonus, facts
from parcelscope.policy import DEFAULT, Policy
from parcelscope.sources.schema import GROWING_TABLES
from parcelscope.sources.tables import read_table
from parcelscope.streaming.scans import scan_stream, tables_from_wide

ARRIVAL_SUM_COLUMNS = ("n_sasc", "h_sasc", "v_sasc", "n_ret", "h_ret", "v_ret")
DELIVERY_SUM_COLUMNS = ("n_cod", "h_cod", "n_pre", "h_pre", "n_all", "h_or")

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's settings are put back."""
    before = {k: spark.conf.get(k, None) for k in STATE_STORE_CONF}
    for k, v in STATE_STORE_CONF.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def parcels_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """All scans received so far of each parcel that new scans touch: (waybill, scans).

    ``read_at`` is the same for all scans of a micro-batch, also when it is replayed.
    """
    position = (F.col("_metadata.file_modification_time").alias("written"), F.col("_metadata.row_index").alias("row"))
    scans = scan_stream(spark, location, list(GROWING_TABLES), max_files_per_trigger, *position)
    known = F.struct(F.unix_micros(F.current_timestamp()).alias("read_at"), *[c for c in scans.columns if c != "waybill"])
    received = scans.where("waybill is not null").select("waybill", known.alias("scan"))
    return received.groupBy("waybill").agg(F.collect_list("scan").alias("scans"))


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as e:
        # Unreadable state must stop the stream; only missing state means a first run.
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class LedgerStream:
    """Incremental maintenance of the daily KPI sums under ``root``."""

    def __init__(self, spark: SparkSession, site: DataFrame, root: str, policy: Policy = DEFAULT):
        self.spark = spark
        self.site = site
        self.root = root.rstrip("/")
        self.policy = policy

    # -- storage ------------------------------------------------------------

    def _last_commit_before(self, batch_id: int) -> int | None:
        commits = _read_or_none(self.spark, f"{self.root}/commits")
        if commits is None:
            return None
        row = commits.where(F.col("batch_id") < batch_id).agg(F.max("batch_id").alias("b")).first()
        return None if row is None or row["b"] is None else int(row["b"])

    def _state(self, kind: str, batch_id: int | None) -> DataFrame | None:
        if batch_id is None:
            return None
        return _read_or_none(self.spark, f"{self.root}/state_{kind}/batch_id={batch_id}")

    # -- contributions ------------------------------------------------------------

    def _sums(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        amount = (
            rows.where(F.col("table_name") == "amount")
            .groupBy("waybill")
            .agg(F.max_by(F.col("num"), F.struct("read_at", "written", "row")).alias("cod"))
        )
        t = tables_from_wide(rows, self.site, amount)
        a = bonus.arrival_sums(facts.arrival_facts(t, self.policy), self.policy)
        d = bonus.delivery_sums(facts.delivery_facts(t, self.policy), self.policy)
        return a, d

    @staticmethod
    def _combine(parts: list[tuple[DataFrame, int]], columns: tuple[str, ...]) -> DataFrame:
        signed = [df.select("site", "kpi_date", *[(F.col(c) * sign).alias(c) for c in columns]) for df, sign in parts]
        total = reduce(DataFrame.unionByName, signed).groupBy("site", "kpi_date").agg(
            *[F.sum(c).cast("long").alias(c) for c in columns]
        )
        nonzero = reduce(lambda x, y: x | y, [F.col(c) != 0 for c in columns])
        return total.where(nonzero)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Fold the parcels that one micro-batch touches into the running sums."""
        path = f"{self.root}/touched/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        scans = self.spark.read.schema(batch.schema).parquet(path).select("waybill", F.inline("scans"))
        first, now = scans.agg(F.min("read_at"), F.max("read_at")).first()
        after_a, after_d = self._sums(scans)
        # Parcels that are all new, as in a stream's first batch, have added nothing yet.
        before_a, before_d = self._sums(scans.where(F.col("read_at") < F.lit(now))) if first != now else (None, None)
        prev = self._last_commit_before(batch_id)
        for kind, after, before, columns in (
            ("arrival", after_a, before_a, ARRIVAL_SUM_COLUMNS),
            ("delivery", after_d, before_d, DELIVERY_SUM_COLUMNS),
        ):
            parts = [(after, 1)]
            if before is not None:
                parts.append((before, -1))
            state = self._state(kind, prev)
            if state is not None:
                parts.append((state, 1))
            new_state = self._combine(parts, columns)
            new_state.write.mode("overwrite").parquet(f"{self.root}/state_{kind}/batch_id={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(
            f"{self.root}/commits/batch_id={batch_id}"
        )

    # -- result ---------------------------------------------------------------

    def ledger(self) -> DataFrame:
        """The ledger as of the last committed micro-batch."""
        last = self._last_commit_before(2**62)
        if last is None:
            empty = self.spark.createDataFrame([], "site string, kpi_date date")
            arrival = empty.select("*", *[F.lit(0).cast("long").alias(c) for c in ARRIVAL_SUM_COLUMNS])
            delivery = empty.select("*", *[F.lit(0).cast("long").alias(c) for c in DELIVERY_SUM_COLUMNS])
        else:
            arrival = self._state("arrival", last)
            delivery = self._state("delivery", last)
        counts = bonus.arrival_counts_from_sums(arrival).unionByName(bonus.delivery_counts_from_sums(delivery))
        return bonus.price(counts, self.policy)


def run_ledger_stream(
    spark: SparkSession,
    location: str,
    root: str,
    policy: Policy = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every scan file now present under ``location`` and return the current ledger.

    Progress is kept in a checkpoint under ``root``; a later call resumes where
    the previous one stopped and folds in only the files added since.
    """
    site = read_table(spark, location, "site")
    maintainer = LedgerStream(spark, site, root, policy)
    writer = (
        parcels_stream(spark, location, max_files_per_trigger)
        .writeStream.outputMode("update")
        .foreachBatch(maintainer.process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .queryName("bonus_ledger_stream")
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        query = writer.start()
    query.awaitTermination()
    return maintainer.ledger()
