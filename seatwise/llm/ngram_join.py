"""Similarity join of documents on word shingles, with prefixes that grow with the candidates they would bring.

Two sets whose Jaccard similarity reaches the threshold must share a shingle among the first few of each, if all sets
are read in one fixed order. They must share two if both prefixes are one longer, and so on. Rare shingles come first in
the order. How many documents each shingle of a prefix stands in gives an estimate of the candidates to compare. Where it is
high, as for documents of common shingles, the prefix is made longer and more shared shingles are asked for.

Groups of near copies can be large, and only their connections matter: first each document is compared with a
few that it shares much with, then only documents that are not yet connected meet. No pair of different texts
that reaches the threshold is left out unless a path of links already joins it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.links import candidates, digests, labelled, parities, possible, shingle_sets, unconnected, verified
from seatwise.llm.words import text_chunks
from seatwise.operators.components import connected_components
from seatwise.operators.membership import with_candidates
from seatwise.session import map_texts, work_dir

SHINGLE_WORDS = 5
PERCENT = 80
COMMON_SHARE = 500  # a shingle is common if at least one in so many documents has it
LEVEL_STEP = 8
MOST_EXTRA = 16
COMPARISON_COST = 150  # of two whole sets, in pairs of equal shingles
FIRST_PARTNERS = 8


def common_shingles(docs: DataFrame, size: int, share: int = COMMON_SHARE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles estimated to stand in at least one of ``share`` documents, and in how many each does.

    At most ``share`` times the mean set size can qualify, at any corpus size. Shingles that are frequent within some
    chunk of a task are counted; a missed one costs time, not results.
    """
    def count(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                value, n = np.unique(np.concatenate(shingle_sets(rows, size)), return_counts=True)
                often = n >= max(3, rows.num_rows // share)
                yield pa.RecordBatch.from_arrays([pa.array(value[often].view(np.int64)), pa.array(n[often])], names=["shingle", "n"])

    least = docs.count() / share
    often = map_texts(docs.select("text"), count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = often.where(F.col("n") >= max(least, 10)).toArrow()
    shingle = found.column("shingle").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], found.column("n").to_numpy().astype(np.int64)[order]


def _spare(n: int, percent: int) -> int:
    """How many of ``n`` shingles a similar set may lack at most."""
    return n - -(-percent * n // 100)


def _least_level(n: int, percent: int) -> int:
    return 1 + _spare(n, percent) // LEVEL_STEP


def prefix(shingle_set: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, int, int]:
    """Prefix of a set in ascending frequency, its level, and a lower bound of the level of any similar set.

    At level k the prefix is k - 1 shingles longer than it must be, and k of them must be shared. A document that meets m
    others of its size, counted once per shingle, shares k with at most m / k of them. The level is the one that costs
    least by this estimate, each meeting and each comparison of whole sets counted; the size of the set gives the lowest one.
    """
    n, (known, counts) = len(shingle_set), common
    frequency = np.zeros(n, np.int64)
    if len(known):
        place = np.minimum(np.searchsorted(known, shingle_set), len(known) - 1)
        frequency = np.where(known[place] == shingle_set, counts[place], 0)
    order = np.argsort(frequency, kind="stable")
    spare, low = _spare(n, percent), _least_level(n, percent)
    levels = np.arange(low, max(low, min(low + MOST_EXTRA, n - spare)) + 1)
    early = n - -(-2 * percent * n // (100 + percent))  # at level 0, for a partner of the same size
    meets = np.cumsum(frequency[order])[np.minimum(early + levels, n) - 1] if n else np.zeros(1)
    level = int(levels[np.argmin(meets * (1 + COMPARISON_COST / levels))])
    return shingle_set[order[:spare + level]], level, _least_level(n - spare, percent)


def _describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Set size, 128-bit digest of the set, level, prefix and parities of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def describe(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                sets = shingle_sets(rows, size)
                prefixes = [prefix(s, shared.value, percent) for s in sets]
                sums = digests(sets)
                ends = np.concatenate([[0], np.cumsum([len(p) for p, _, _ in prefixes])]).astype(np.int32)
                tokens = np.concatenate([p for p, _, _ in prefixes]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                     pa.array([v for _, v, _ in prefixes], pa.int32()),
                     pa.array([v for _, _, v in prefixes], pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens)),
                     parities(sets)],
                    names=["doc_id", "n", "a", "b", "level", "least", "prefix", "parity"])

    return map_texts(docs, describe, "doc_id long, n long, a long, b long, level int, least int, prefix array<long>, parity array<long>")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (least ``doc_id`` reachable by links) of every document.

    Documents link when their sets of ``size``-word shingles (A-Z lower-cased, words apart by white space) have a
    Jaccard similarity of at least ``percent`` hundredths. A text of fewer words is one shingle. A text without words
    links with nothing. Rows that share a ``doc_id`` are one vertex; rows without one get no component and link nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    folder = work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = stored(_describe(docs, size, percent), "described")
    # Texts with equal sets are one class, so copies never meet each other.
    named = described.where("n > 0 and doc_id is not null")
    classes = stored(named.groupBy("a", "b").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"),
                                                 F.first("level").alias("level"), F.first("least").alias("least")), "classes")
    postings = (named.select("a", "b", F.col("doc_id").alias("id"), "prefix").join(classes.select("a", "b", "id"), ["a", "b", "id"])
                .select("id", F.posexplode("prefix").alias("at", "shingle")))
    met = postings.groupBy("shingle").agg(F.count("*").alias("lists")).where("lists > 1")
    postings = stored(postings.join(met, "shingle"), "met")
    # A document with fewer shared shingles than any partner would ask for has none.
    enough = (postings.groupBy("id").agg(F.count("*").alias("shared"), F.sum("lists").alias("meets"))
              .join(classes, "id").where("shared >= least").select("id", "n", "level", "meets"))
    postings = stored(postings.drop("lists").join(enough, "id"), "postings")

    # Each document against a few that it shares much with. For each shingle and size class these are the document that meets
    # most others, as the original of many altered copies does, and a random one. Similar sizes are at most a class apart.
    band = F.floor(F.log("n") / -np.log(percent / 100 - 1e-9) if percent < 100 else F.col("n"))
    banded = postings.withColumn("band", band)
    one = F.struct("id", "at", "n", "level")
    drawn = (banded.groupBy("shingle", "band").agg(F.max_by(one, F.struct("meets", "id")).alias("hub"),
                                                   F.min_by(one, F.xxhash64("id", "shingle")).alias("any"))
             .select("shingle", "band", F.inline(F.array_distinct(F.array("hub", "any")))))
    near = drawn.withColumn("band", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1)))
    rank = F.row_number().over(Window.partitionBy("x").orderBy(F.desc("shared"), F.xxhash64("x", "y")))
    similar_size = (F.col("s.band") == F.col("o.band")) & (F.col("s.id") != F.col("o.id"))
    nearest = (candidates(banded, near, similar_size, percent, F.col("s.id"), F.col("o.id"))
               .withColumn("rank", rank).where(F.col("rank") <= FIRST_PARTNERS))
    nearest = stored(nearest.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct(), "nearest")
    links = stored(verified(nearest, docs, size, percent), "links")
    # Then every pair that is not connected yet.
    pairs = unconnected(postings, connected_components(links, "x", "y"), percent)
    pairs = stored(possible(pairs, described, percent), "pairs")
    return labelled(described, classes, links.unionByName(verified(pairs, docs, size, percent)))


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of each group of near copies, with all columns of ``docs``: the one with the least ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so different texts under one ``doc_id``, as in merged corpora, all stay.
    Rows that repeat both are one document. Rows without a ``doc_id`` stay unless they repeat a text.
    """
    doc_id = F.col("doc_id").cast("long")
    keyed = docs.withColumn("_key", F.xxhash64(doc_id, F.col("text").cast("string")))
    named = keyed.where(doc_id.isNotNull())
    copies = (near_duplicates(named.select(F.col("_key").alias("doc_id"), "text"), size, percent)
              .where("component_id != doc_id").select(F.col("doc_id").alias("_key"), F.col("component_id").alias("part")).checkpoint())
    members = copies.unionByName(copies.select(F.col("part").alias("_key"), "part").distinct())
    first = (members.join(named.select("_key", doc_id.alias("id")), "_key").groupBy("part")
             .agg(F.min(F.struct("id", "_key")).alias("first")).select("first._key"))
    extra = members.join(first, "_key", "left_anti").select("_key").distinct()
    # Only rows that may be left out or repeated are shuffled with their texts.
    repeated = keyed.groupBy("_key").agg(F.count("*").alias("n")).where("n > 1").select("_key")
    split = with_candidates(keyed, F.col("_key"), extra.unionByName(repeated))
    unsure = split.where("_candidate").join(extra, "_key", "left_anti").dropDuplicates(["doc_id", "_key"])
    return split.where("not _candidate").select(docs.columns).unionByName(unsure.select(docs.columns))
