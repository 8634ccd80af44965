"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.parcelscope.output.dir"

# The partition columns of published tables that are stored by month, or by month and site.
MONTH = "stored_month"
SITE = "stored_site"

# Settings the jobs are designed for. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and switches joins to
# broadcast once runtime sizes are known.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A join on (waybill, site) may then use rows already partitioned on waybill.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "parcelscope", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a private temporary folder (set once, for the session); on a
    cluster the setting is required, since executors cannot see a machine-local
    folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelscope-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, location: str, variant: object = None) -> str:
    """Output folder of the jobs run over the input at ``location``.

    It lies under the folder that ``spark.parcelscope.output.dir`` names, which
    keeps published tables and stream progress across sessions; without that
    setting, under the shared folder.
    Derived from the input location, so a rerun over the same input adds a run to
    the same tables, which ``published`` reads from then on. A ``variant`` (such
    as a non-default rule policy) gets its own sub-folder, derived from its
    ``repr``, so runs under different rules never overwrite each other's tables.
    """
    tag = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    root = spark.conf.get(OUTPUT_CONF, None) or f"{shared_dir(spark)}/parcelscope"
    out = f"{root.rstrip('/')}/{tag}"
    if variant is not None:
        out += "/variant-" + hashlib.sha1(repr(variant).encode()).hexdigest()[:12]
    return out


def publish(df: DataFrame, path: str, day: str | None = None, site: str | None = None) -> DataFrame:
    """Write ``df`` as the newest run of the table at ``path``, and return what was written.

    Every run has a folder of its own, and ``published`` reads the newest complete one. So
    a run that fails leaves the last table in place, and whoever still reads an earlier run
    keeps its files. With ``day``, a date column, rows are stored by calendar month; with
    ``site`` too, each month and site has a folder of its own, which holds all columns.
    Returning the written table also cuts the lineage: readers of the result do not
    recompute the joins that built it. Old runs are for the storage's retention rule to remove.
    """
    run = f"{path}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if day is None:
        df.write.parquet(run)
    elif site is not None:
        # Rows of one folder meet in few tasks, so in few files; a busy site's are split.
        stored = df.withColumn(MONTH, F.trunc(day, "month")).withColumn(SITE, F.col(site))
        stored.hint("rebalance", MONTH, SITE).write.partitionBy(MONTH, SITE).parquet(run)
    else:
        df.withColumn(MONTH, F.trunc(day, "month")).write.partitionBy(MONTH).parquet(run)
    return df.sparkSession.read.parquet(run).select(*df.columns)


def published(spark: SparkSession, path: str, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """The newest complete run of the table that ``publish`` wrote to ``path``.

    ``lo`` and ``hi`` keep the months that hold a day of that period, for tables stored by
    month; files of other months are not read.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/run=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    if not found:
        raise FileNotFoundError(f"no complete run of a table at {path}")
    df = spark.read.parquet(max(status.getPath().getParent().toString() for status in found))
    if lo is not None:
        df = df.where(F.col(MONTH) >= F.lit(lo.replace(day=1)))
    if hi is not None:
        df = df.where(F.col(MONTH) <= F.lit(hi))
    return df.drop(MONTH, SITE)


def write_copy(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a plain table at ``path``, replacing it, for readers that expect one there."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
