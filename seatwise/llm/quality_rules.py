"""Quality rules as a bitmask ledger: measure once, judge as often as needed.

Every rule is evaluated once per document. The ledger keeps the measurements and one failure bit per rule, so a
new policy, an older version of one, or the effect of leaving a rule out is bit arithmetic on a narrow table
rather than another pass over the texts. All expressions are Spark's own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPLIT_SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

#: Rules in bit order; a document fails a rule where its condition holds. New rules are appended, so that the
#: bits of stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines",
}
BASE_RULES = ("few_words", "repeated_windows")


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules that documents must pass."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return rule_mask(self.rules)


BASE = Policy("base", 1, BASE_RULES)
STANDARD = Policy("standard", 1, tuple(RULES))


def rule_mask(names: tuple[str, ...]) -> int:
    """Bits of the named rules."""
    return sum(1 << list(RULES).index(n) for n in names)


def _measure(docs: DataFrame) -> DataFrame:
    """Add the measurements of ``text``; each step is a column of its own so that no array is built twice."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    steps = docs.select(F.col("doc_id"), text.alias("t"))
    steps = steps.select("doc_id", "t", F.filter(F.split("t", SPLIT_SPACES), lambda w: w != "").alias("words"),
                         F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    size = F.size("words")
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW_WORDS)])
    steps = steps.select(
        "doc_id", size.cast("long").alias("n_words"),
        F.length(F.translate("t", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("t") - F.length(F.translate("t", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(size >= WINDOW_WORDS, F.transform(F.sequence(F.lit(0), size - WINDOW_WORDS), window)).alias("windows"))
    measured = ["doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    # Only texts in which some window occurs twice pay for sorting (window, position) pairs.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    steps = steps.select(*measured, F.when(repeats, F.array_sort(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    twice = lambda x, j: (F.get("ordered", j + 1)["h"] == x["h"]) | (F.get("ordered", j - 1)["h"] == x["h"])
    steps = steps.select(*measured, F.sort_array(F.transform(
        F.filter("ordered", lambda x, j: F.coalesce(twice(x, j), F.get("ordered", j - 1)["h"] == x["h"], F.lit(False))),
        lambda x: x["i"])).alias("at"))
    # A repeated window covers its words up to the next repeated window.
    covered = F.transform("at", lambda p, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("at", k + 1) - p, F.lit(WINDOW_WORDS))))
    return steps.select(*measured, F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0))
                        .cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements, and ``failed``, a bit for each rule of ``RULES``.

    A null text is an empty one. Repeated rows get a row each; other columns are ignored. An empty table gives
    an empty ledger.
    """
    bits = sum((F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())),
               F.lit(0)).cast("long")
    return _measure(docs).withColumn("failed", bits)


def fails(policy: Policy) -> Column:
    """Whether a ledger row breaks any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(book: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and those that fail no other rule.

    Ledger rows are first counted by their failure bits, so at most one row per bit pattern is left to combine.
    """
    patterns = book.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("long").alias("bit"))
                                for r in policy.rules]))
    return (patterns.select("bits", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone")))
