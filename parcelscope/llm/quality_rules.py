"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule; a policy is a named set of rules, so trying another
policy, or asking what one rule costs, is a bitwise test on the stored ledger
and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import words, write_stage


@dataclass(frozen=True)
class Rule:
    """``fails`` gives the condition, over the measurements, under which a document breaks the rule."""

    name: str
    bit: int
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept if it breaks none of them."""

    version: str
    rules: tuple[str, ...]


RULES = (
    Rule("too_short", 0, lambda: F.col("n_words") < 50),
    Rule("repeats_itself", 1, lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule("symbol_heavy", 2, lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words")),
    Rule("mostly_capitals", 3, lambda: 10 * F.col("n_capitals") > 4 * F.col("n_letters")),
    Rule("repeated_lines", 4, lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    Rule("odd_word_length", 5, lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 25 * F.col("n_words"))),
    Rule("few_real_words", 6, lambda: 10 * F.col("n_lettered_words") < 7 * F.col("n_words")),
    Rule("mostly_bullets", 7, lambda: (F.col("n_lines") > 2) & (10 * F.col("n_bullet_lines") > 9 * F.col("n_lines"))),
    Rule("cut_off_lines", 8, lambda: (F.col("n_lines") > 2) & (10 * F.col("n_ellipsis_lines") > 3 * F.col("n_lines"))),
)

# Raised when a rule's condition or a measurement changes; stored with every ledger row.
RULES_VERSION = 2

BASE = Policy("base", ("too_short", "repeats_itself"))
FULL = Policy("full-2", tuple(r.name for r in RULES))


# Measurements that count the matches of a pattern.
COUNTED = {
    # From a word's first letter to its end, so once for each word that has a letter.
    "n_lettered_words": r"\p{L}[^\x20\x09-\x0D]*",
    "n_bullet_lines": r"(?:\A|\n)[\x20\t]*[-*\u2022\u2023\u25E6\u25CF\u25AA\u2013][\x20\t]+[^\x20\x09-\x0D]",
    "n_ellipsis_lines": r"(?:\.\.\.|\u2026)[\x20\t\r]*(?:\n|\z)",
}


def mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    """The bits of the policy's rules; an unknown rule name is a KeyError."""
    bits = {r.name: 1 << r.bit for r in rules}
    return sum(bits[name] for name in set(policy.rules))


def _measure(rows: DataFrame) -> DataFrame:
    """Replace column ``text`` of the rows by its measurements.

    Words in repeated three-word windows are counted inside the row: fingerprints
    of the windows are sorted with their places, equal neighbours are repeats,
    and each repeated window adds the words that the next one does not cover.
    That is n log n in the length of a text, however long it is.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in rows.columns if c != "text"]
    step = rows.select(
        *kept,
        words(F.col("text")).alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        *[F.regexp_count(text, F.lit(pattern)).cast("long").alias(name) for name, pattern in COUNTED.items()],
    )
    kept += ["n_symbols", "n_letters", "n_capitals", *COUNTED]

    w = F.col("_words")
    starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
    step = step.select(
        *kept,
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))).alias("_windows"),
    )
    kept += ["n_words", "word_chars", "n_lines", "n_dup_lines"]

    v = F.col("_windows")
    step = step.select(
        *kept,
        F.when(
            F.size(F.array_distinct(v)) < F.size(v),
            F.sort_array(F.transform(v, lambda h, i: F.struct(h.alias("window"), i.alias("start")))),
        ).alias("_sorted"),
    )

    s = F.col("_sorted")
    step = step.select(
        *kept,
        F.sort_array(
            F.transform(
                F.filter(
                    s,
                    lambda x, i: F.coalesce(x["window"] == F.get(s, i - 1)["window"], F.lit(False))
                    | F.coalesce(x["window"] == F.get(s, i + 1)["window"], F.lit(False)),
                ),
                lambda x: x["start"],
            )
        ).alias("_repeats"),
    )

    r = F.col("_repeats")
    new_words = F.transform(r, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(r, i + 1) - at, F.lit(3))))
    n_repeat = F.aggregate(new_words, F.lit(0), lambda total, n: total + n)
    return step.select(*kept, F.coalesce(n_repeat, F.lit(0)).cast("long").alias("n_repeat_words"))


def rule_ledger(docs: DataFrame, keep: Sequence[str] = ("doc_id",), rules: Sequence[Rule] = RULES) -> DataFrame:
    """Evaluate every rule once on ``docs`` (column ``text``) and store the outcome.

    Returns the written ledger: ``doc`` (a struct of the columns named in
    ``keep``, so that none can clash with a measurement), the measurements,
    ``failures``, with bit ``rule.bit`` set for each broken rule, and the
    ``rules_version`` that set them. One row per
    input row; repeated rows stay. A null or empty text has no words and is too
    short. No rows give an empty ledger.
    """
    measured = _measure(docs.select(F.struct(*keep).alias("doc"), "text"))
    failures = F.lit(0).cast("long")
    for rule in rules:
        failures = failures.bitwiseOR(F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long"))
    judged = measured.withColumn("failures", failures).withColumn("rules_version", F.lit(RULES_VERSION))
    return write_stage(judged, "rule-ledger")


def breaks(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row breaks any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy, rules)).cast("long")) != 0


def ablation(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each rule of the policy: documents that break it, and that it alone removes.

    The ledger is first summed to one row per pattern of failure bits, of which
    there are at most two to the number of rules, however many documents there are.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy, rules)).cast("long")).alias("broken")).count()
    used = [r for r in rules if r.name in policy.rules]
    each = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in used]))
    return (
        patterns.select("broken", "count", each.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("broken").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_broken"),
            F.sum(F.when(F.col("broken") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule"),
        )
    )
