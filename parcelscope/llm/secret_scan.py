"""Secret scans over every version of every file, each distinct content scanned once.

A version is a path and its content. Contents are addressed by their digest; a
ledger remembers which contents a set of rules has seen, so a later run scans
only new contents (or all of them once more if the rules changed), and findings
are joined back to every path that ever held the content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose group ``value`` has ``at_least`` characters.

    With ``random``, the value must also look drawn at random, which long names and slugs don't.
    """

    kind: str
    pattern: str
    value: int = 0
    at_least: int = 1
    random: bool = False


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        at_least=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", at_least=16),
    # A run of hexadecimal digits shorter than this can be skipped by the pattern itself.
    SecretRule("hex", r"[0-9a-f]{32,}", at_least=32),
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    # Key formats that their issuers document.
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{50,})"),
    SecretRule("gitlab", r"\bglpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("slack", r"\bxox[abeprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    SecretRule("url_login", r"\b[a-z][a-z0-9+]{1,20}://[^\x20\x09-\x0D/:@]{1,64}:([^\x20\x09-\x0D/:@]{4,128})@", value=1),
    SecretRule("random", r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9]{40,128}(?![A-Za-z0-9+/=_-])", random=True),
)

# Raised when the scan itself changes its results, so that ledgers are scanned anew.
SCAN_VERSION = 2

LEDGER_SCHEMA = "digest string, rules string, spans array<struct<start:long,rank:int,kind:string,stop:long>>"


def rules_version(rules: Sequence[SecretRule] = SECRET_RULES) -> str:
    """Changes whenever a rule or the scan does."""
    return hashlib.sha256(repr([SCAN_VERSION, *(astuple(r) for r in rules)]).encode()).hexdigest()[:16]


def _looks_random(value: Column) -> Column:
    """Capitals, small letters, three digits or more, and 20 different characters.

    Fewer than 1 in 50 random strings of 40 letters and digits fail this.
    """
    mixed = value.rlike("[A-Z]") & value.rlike("[a-z]") & value.rlike("[0-9].*[0-9].*[0-9]")
    return mixed & (F.size(F.array_distinct(F.split(value, ""))) >= 20)


def _matches(content: Column, rule: SecretRule, rank: int) -> Column:
    """Lengths of the rule's matches and of the text before each, or null if there is none."""
    found = F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(rule.value))

    def counts(v: Column) -> Column:
        long_enough = F.length(v) >= rule.at_least
        return long_enough & _looks_random(v) if rule.random else long_enough

    return F.when(
        content.rlike(rule.pattern),
        F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule.kind).alias("kind"),
            F.arrays_zip(
                F.transform(F.split(content, rule.pattern), F.length).alias("gap"),
                F.transform(found, F.length).alias("length"),
                F.transform(value, counts).alias("counts"),
            ).alias("matches"),
        ),
    )


def scan_contents(contents: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES) -> DataFrame:
    """Find secrets in the contents of (digest, content); one row per digest, with its spans.

    A digest may be given more than once and counts once.

    Spans are in code points, end exclusive, ordered by start and then by the
    order of the rules. Matches of one rule never overlap: the pattern is applied
    from left to right, and matches whose value is too short are dropped after.
    """
    kinds = F.array_compact(F.array(*[_matches(F.col("content"), r, i) for i, r in enumerate(rules)]))
    # Only lengths travel on: a running sum of gaps and matches gives the places.
    # Rows of one digest hold the same lengths, so any of them stands for all.
    once = contents.select("digest", kinds.alias("kinds")).groupBy("digest").agg(F.first("kinds").alias("kinds"))
    each = (
        once.select("digest", F.explode_outer("kinds").alias("k"))
        .select("digest", "k.rank", "k.kind", F.posexplode_outer("k.matches").alias("at", "m"))
        .select("digest", "rank", "kind", "at", "m.*")
    )
    before = Window.partitionBy("digest", "rank").orderBy("at")
    stop = F.sum(F.col("gap").cast("long") + F.coalesce("length", F.lit(0))).over(before)
    span = F.struct((F.col("stop") - F.col("length")).alias("start"), "rank", "kind", "stop")
    return (
        each.withColumn("stop", stop)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set(F.when(F.col("counts"), span))).alias("spans"))
    )


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_versions(versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = SECRET_RULES) -> DataFrame:
    """Scan the versions (path, content) not yet in the ledger and return the findings of all.

    Appends the newly scanned contents to the ledger at ``ledger_path`` and
    returns (path, digest, spans) for every input row, repeated rows included. A
    null content counts as empty; a null path is a path like any other. No
    versions give no rows.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    digest = F.sha2(F.coalesce("content", F.lit("")), 256)
    known = versions.select("path", digest.alias("digest"))
    seen = _ledger(spark, ledger_path).where(F.col("rules") == version)
    # One path stands for each new content. Its rows are small, so a content that a
    # third of all versions share is summed before it is shuffled.
    new = known.groupBy("digest").agg(F.min("path").alias("path")).join(seen.select("digest"), "digest", "left_anti")
    v = versions.select(F.col("path").alias("v_path"), F.coalesce("content", F.lit("")).alias("content"))
    unseen = v.join(new, F.col("v_path").eqNullSafe(F.col("path"))).where(F.sha2("content", 256) == F.col("digest"))
    found = scan_contents(unseen.select("digest", "content"), rules)
    found.select("digest", F.lit(version).alias("rules"), "spans").write.mode("append").parquet(ledger_path)
    seen = _ledger(spark, ledger_path).where(F.col("rules") == version)
    return known.join(seen.select("digest", "spans"), "digest", "left").select("path", "digest", "spans")
