"""URL filter: host and path rules first, then a ratio of two character language models.

URLs that a rule accepts and URLs that a rule rejects each train a variable-order Markov model of characters. A
URL without a rule is judged by the difference of its two log-likelihoods per character, against a threshold set on
accepted URLs that the models have not seen: a fifth of the distinct URL parts is held out for it and never counted.
Counting, smoothing and scoring are joins and aggregates of Spark.

The models see only the part of a URL that lies beyond the reach of all rules. Host endings and leading folders
decide which rule fits; models that saw them would learn the rules again and judge other hosts by their ending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
HELD_OUT = 5
FALSE_BLOCKS = 0.02
BEGIN, END = "\x02", "\x03"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host, path, verdict): a rule fits its host and all subdomains, and paths that start with its own.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def host_of(url: Column) -> Column:
    """Host between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(rules: Sequence[tuple[str, str, str]], value) -> Column:
    """``value(rule)`` of the longest rule that fits ``host`` and ``path``, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]), r)):
        fits = ((F.col("host") == rule[0]) | F.endswith("host", F.lit("." + rule[0]))) & F.startswith("path", F.lit(rule[1]))
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def beyond_rules(rules: Sequence[tuple[str, str, str]]) -> Column:
    """``host`` and ``path`` without the host labels and leading folders that any of the rules can look at."""
    labels = max((r[0].count(".") + 1 for r in rules), default=0)
    folders = max((r[1].count("/") - 1 for r in rules), default=0)
    ending = F.length(F.substring_index("host", ".", -labels)) if labels else F.lit(0)
    return F.concat(F.substring(F.col("host"), F.lit(1), F.length("host") - ending),
                    F.regexp_replace("path", rf"^(?:/[^/]*(?=/)){{0,{folders}}}", ""))


def _grams(urls: DataFrame) -> DataFrame:
    """A row for each character of each URL, with up to ``ORDER`` characters before it."""
    padded = F.concat(F.lit(BEGIN * ORDER), "url", F.lit(END))
    at = F.explode(F.sequence(F.lit(1), F.length("url") + 1))
    return urls.select("*", padded.alias("_p"), at.alias("_i")).withColumn(
        "gram", F.substring(F.col("_p"), F.col("_i"), F.lit(ORDER + 1))).drop("_p", "_i", "url")


def character_model(grams: DataFrame) -> DataFrame:
    """``ratio`` of each gram: log of its last character's probability among accepted over rejected URLs.

    ``grams`` has distinct ``gram`` with counts ``allow`` and ``block``. Each order is smoothed with the next
    shorter one (Witten-Bell): a context unseen in a class leaves the shorter context's estimate as it is.
    """
    out = grams.select("gram", F.lit(1 / 256).alias("p_allow"), F.lit(1 / 256).alias("p_block"))
    for k in range(ORDER + 1):
        tail = lambda c: F.substring(c, ORDER + 1 - k, k + 1)
        pairs = (grams.groupBy(tail("gram").alias("tail")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
        context = F.substring("tail", 1, k)
        seen = pairs.groupBy(context.alias("context")).agg(
            *[f(c).alias(f"{n}_{c}") for c in ("allow", "block") for n, f in (("n", F.sum), ("kinds", lambda x: F.count_if(F.col(x) > 0)))])
        table = pairs.withColumn("context", context).join(seen, "context").drop("context")
        out = out.withColumn("tail", tail("gram")).join(table, "tail")
        smooth = lambda c: F.when(F.col(f"n_{c}") > 0, (F.col(c) + F.col(f"kinds_{c}") * F.col(f"p_{c}"))
                                  / (F.col(f"n_{c}") + F.col(f"kinds_{c}"))).otherwise(F.col(f"p_{c}"))
        out = out.select("gram", smooth("allow").alias("p_allow"), smooth("block").alias("p_block"))
    return out.select("gram", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, false_blocks: float = FALSE_BLOCKS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (null under a rule) of every page.

    ``false_blocks`` is the share of unseen accepted URLs that the threshold may reject. Without accepted or
    rejected examples nothing is blocked beyond the rules. A null URL has an empty host and path, and is allowed, as is
    a URL that ends within the reach of the rules. Repeated pages get a row each; equal URL parts are scored once.
    """
    ruled = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
             .withColumn("rule", _first_rule(rules, lambda r: r[0] + r[1]))
             .withColumn("by_rule", _first_rule(rules, lambda r: r[2])).withColumn("url", beyond_rules(rules)))
    seen_as = lambda v: F.max(F.when(F.col("by_rule") == v, 1).otherwise(0)).alias(v)
    urls = (ruled.where("url != ''").groupBy("url").agg(seen_as("allow"), seen_as("block"))
            .withColumn("a", F.xxhash64("url")).withColumn("b", F.hash("url")))
    held_out = F.pmod("b", F.lit(HELD_OUT)) == 0
    grams = _grams(urls)
    learn = lambda v: F.sum(F.when(held_out, 0).otherwise(F.col(v))).alias(v)
    model = character_model(grams.groupBy("gram").agg(learn("allow"), learn("block")))
    scored = (grams.join(model.select("gram", "ratio"), "gram").groupBy("a", "b")
              .agg(F.round(F.avg("ratio"), 9).alias("score"), F.first("allow").alias("allow"), F.first("block").alias("block")))
    limit = scored.agg(F.when(F.sum("block") > 0, F.percentile_approx(
        F.when((F.col("allow") == 1) & held_out, F.col("score")), F.lit(false_blocks), F.lit(10_000))).alias("least"))
    judged = ruled.withColumn("a", F.xxhash64("url")).withColumn("b", F.hash("url"))
    judged = judged.join(scored.select("a", "b", "score"), ["a", "b"], "left").join(F.broadcast(limit))
    verdict = F.coalesce("by_rule", F.when(F.col("score") < F.col("least"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"),
                         F.when(F.col("rule").isNull(), F.col("score")).alias("score"))
