"""Which of a user's columns hold what the model's columns hold, judged by their values.

The comparison needs tables that are bound already and share parcels with the user's,
such as last month's export. Names are not looked at. Every column is read twice, each
time for one small sketch, so the work grows with the values alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.session import shared_dir
from parcelscope.sources.schema import SCHEMAS

# Sketches of 2^12 entries estimate shares of common values within about 2 %.
SKETCH_BITS = 12

KINDS = ("number", "text", "time")

# Code for many more columns at once grows too long to run fast.
COLUMNS_AT_ONCE = 8


def _stored(column: Column, dtype: str) -> tuple[Column, Column]:
    """A value as text, and its kind as far as the column's type tells; texts may hold anything."""
    if dtype in ("date", "timestamp", "timestamp_ntz"):
        return column.cast("timestamp_ntz").cast("string"), F.when(column.isNotNull(), "time")
    if dtype == "double":
        return column.cast("string"), F.when(F.abs(column) < float("inf"), "number").when(column.isNotNull(), "text")
    return F.trim(column.cast("string")), F.lit(None).cast("string")


def _plain(value: Column, kind: Column) -> tuple[Column, Column]:
    """A value of ``_stored`` as text that does not depend on its stored type, and whether it is a number, a time or text."""
    # Casts and patterns are slow, so they only see texts that begin like a number or a time.
    begins = kind.isNull() & (value >= "+") & (value < ":")
    is_time = begins & (F.substring(value, 5, 1) == "-") & value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}")
    time = F.when(is_time, value.try_cast("timestamp_ntz"))
    number = F.when(begins & value.rlike(r"^[+-]?[0-9.]+(E[+-]?[0-9]+)?$"), value.try_cast("double"))
    # What both columns test first is worked out once.
    kind = F.when(time.isNotNull(), "time").when(kind.isNotNull(), kind).when(number.isNotNull(), "number").when(value.isNotNull(), "text")
    return F.coalesce(time.cast("string"), number.cast("string"), value), kind


def _sums(df: DataFrame, names: list[str], key: str | None) -> DataFrame:
    """The ``_sketches`` of a few columns, without the table's name."""
    types, place = dict(df.dtypes), {name: i for i, name in enumerate(dict.fromkeys([*names, *([key] if key else [])]))}
    # Worked out once per row, and named by place, since names may hold anything.
    cells = []
    for name, i in place.items():
        value, kind = _plain(*_stored(F.col(f"`{name}`"), types[name]))
        cells += [value.alias(f"value{i}"), kind.alias(f"kind{i}")]
    sums, columns = [], []
    for i, name in enumerate(names):
        value = F.col(f"value{i}")
        if key is not None:
            value = F.when(value.isNotNull(), F.xxhash64(f"value{place[key]}", value))
        sums.append(F.theta_sketch_agg(value, SKETCH_BITS).alias(f"sketch{i}"))
        sums += [F.count_if(F.col(f"kind{i}") == kind).alias(f"{kind}{i}") for kind in KINDS]
        most = F.greatest(*[F.col(f"{kind}{i}") for kind in KINDS])
        kind = F.coalesce(*[F.when((most > 0) & (F.col(f"{kind}{i}") == most), F.lit(kind)) for kind in KINDS])
        columns.append(F.struct(F.lit(name).alias("column"), kind.alias("kind"), F.col(f"sketch{i}").alias("sketch")))
    return df.select(*cells).agg(*sums).select(F.inline(F.array(*columns)))


def _sketches(frames: Mapping[str, DataFrame], keys: Mapping[str, str] | None = None) -> DataFrame:
    """One row per column: (table, column, kind, sketch), from one pass over each column.

    With ``keys``, a value counts together with its row's key, which tells columns apart
    that hold the same values for different parcels. Tables without a key are left out.
    """
    found = []
    for table, df in frames.items():
        if keys is None or table in keys:
            for i in range(0, len(df.columns), COLUMNS_AT_ONCE):
                sums = _sums(df, df.columns[i : i + COLUMNS_AT_ONCE], keys and keys[table])
                found.append(sums.select(F.lit(table).alias("table"), "*"))
    return reduce(DataFrame.unionByName, found)


def _compared(model: DataFrame, user: DataFrame) -> DataFrame:
    """Columns of the same kind side by side, with the number and the share of values they have in common."""
    user = user.select(F.col("table").alias("user_table"), F.col("column").alias("user_column"), "kind", F.col("sketch").alias("theirs"))
    both = model.join(user, "kind")
    common = F.theta_sketch_estimate(F.theta_intersection("sketch", "theirs"))
    either = F.theta_sketch_estimate(F.theta_union("sketch", "theirs", SKETCH_BITS))
    return both.select(
        F.col("table").alias("table_name"),
        F.col("column").alias("column_name"),
        "user_table",
        "user_column",
        common.alias("common"),
        F.when(either > 0, F.least(common / either, F.lit(1.0))).otherwise(0.0).alias("score"),
    )


def propose_column_map(
    known: Mapping[str, DataFrame], user: Mapping[str, DataFrame], least_score: float = 0.1, least_lead: float = 0.1
) -> DataFrame:
    """Propose a user's table and column for every column of the model.

    ``known`` holds bound tables by model name, ``user`` the user's tables by any name.
    Returns one row per model column: table_name, column_name, user_table, user_column,
    score (share of parcel-and-value pairs that both columns have, 0 to 1), next_score
    (of the best other column of that table) and verdict:

    - ``sure``: the score is at least ``least_score`` and leads by ``least_lead``,
      and so does the table's;
    - ``doubtful``: another column or table fits nearly as well, or the same column
      fits two model columns;
    - ``none``: no column has enough in common; user_table and user_column are null.

    The key of a user's table is the column with most values in common with a key of the
    model. Tables that are empty or share no key with the model are never proposed.
    """
    first = {table: SCHEMAS[table].names[0] for table in known}
    ids = _sketches({table: df.select(first[table]) for table, df in known.items()})
    best = _compared(ids, _sketches(user)).where("common > 0").groupBy("user_table").agg(F.max_by("user_column", "common").alias("key"))
    # One row per table of the user.
    keys = {r.user_table: r.key for r in best.collect()}
    spark = next(iter(known.values())).sparkSession
    wanted = spark.createDataFrame(
        [(table, name, i) for table in known for i, name in enumerate(SCHEMAS[table].names)], "table_name string, column_name string, place int"
    )
    if not keys:
        found = wanted.select("table_name", "column_name", *[F.lit(None).cast("string").alias(c) for c in ("user_table", "user_column")])
        return found.select("*", F.lit(0.0).alias("score"), F.lit(0.0).alias("next_score"), F.lit("none").alias("verdict"))

    # A few rows that are read several times: without a checkpoint, so would the tables be.
    shared_dir(spark)
    scores = _compared(_sketches(known, first), _sketches(user, keys)).checkpoint()
    column = Window.partitionBy("table_name", "column_name", "user_table").orderBy(F.desc("score"), "user_column")
    fits = scores.withColumn("next_score", F.coalesce(F.lead("score").over(column), F.lit(0.0)))
    fits = fits.withColumn("rank", F.row_number().over(column)).where("rank = 1")

    sizes = wanted.groupBy("table_name").agg(F.count("*").alias("n_columns"))
    tables = fits.groupBy("table_name", "user_table").agg(F.sum("score").alias("total")).join(sizes, "table_name")
    tables = tables.withColumn("total", F.col("total") / F.col("n_columns"))
    table = Window.partitionBy("table_name").orderBy(F.desc("total"), "user_table")
    tables = tables.withColumn("lead", F.col("total") - F.coalesce(F.lead("total").over(table), F.lit(0.0)))
    tables = tables.withColumn("rank", F.row_number().over(table)).where("rank = 1").select("table_name", "user_table", "lead")

    chosen = fits.join(tables, ["table_name", "user_table"]).where(F.col("score") >= least_score)
    uses = F.count("*").over(Window.partitionBy("table_name", "user_column"))
    sure = (F.col("score") - F.col("next_score") >= least_lead) & (F.col("lead") >= least_lead) & (uses == 1)
    chosen = chosen.withColumn("verdict", F.when(sure, "sure").otherwise("doubtful"))
    return wanted.join(chosen, ["table_name", "column_name"], "left").orderBy("table_name", "place").select(
        "table_name",
        "column_name",
        "user_table",
        "user_column",
        *[F.round(F.coalesce(c, F.lit(0.0)), 3).alias(c) for c in ("score", "next_score")],
        F.coalesce("verdict", F.lit("none")).alias("verdict"),
    )
