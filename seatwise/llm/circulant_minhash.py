"""Near-copy groups by MinHash signatures whose coordinates all come from two permutations.

The first permutation deals a document's shingles to places on a ring. The second gives every place a value. Shifted by k
places around the ring it serves as the permutation of coordinate k: the least value it gives to any shingle of the document.
The values that one shingle has in all coordinates therefore stand side by side, and a signature is the minimum of such rows.

Documents whose signatures agree in a whole band are candidates, and whole sets decide. The bands are many enough to miss a
pair at the threshold once in 20 million. In a large group of near copies only connections matter: each document is compared
with those of its bands that meet most others, and then only documents that are still apart meet. Where many of those share a
band, they must also share one of their rarest shingles, as every pair that reaches the threshold does.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.links import digests, labelled, shingle_sets, unconnected, verified
from seatwise.llm.words import mix, text_chunks
from seatwise.operators.components import connected_components
from seatwise.session import work_dir

SHINGLE_WORDS = 5
PERCENT = 85
BANDS = 64
BAND_ROWS = 9
RING_BITS = 22
SEED = 20
FIRST_PARTNERS = 8
CROWD = 16
_SHINGLES_AT_ONCE = 2048


@lru_cache(maxsize=1)
def _coordinates() -> np.ndarray:
    """Row p: the values of place p under every shift of the second permutation."""
    values = np.random.default_rng(SEED).permutation(1 << RING_BITS).astype(np.uint32)
    shifts = BANDS * BAND_ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[:shifts - 1]]), shifts)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The MinHash coordinates of a set of shingle hashes."""
    rows = _coordinates()
    places = (mix(shingle_set ^ np.uint64(SEED)) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    least = np.full(rows.shape[1], 0xFFFFFFFF, np.uint32)
    for at in range(0, len(places), _SHINGLES_AT_ONCE):
        np.minimum(least, rows[places[at:at + _SHINGLES_AT_ONCE]].min(axis=0), out=least)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash per signature and band."""
    rows = signatures.reshape(len(signatures), BANDS, BAND_ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return key.view(np.int64)


def _describe(docs: DataFrame, size: int) -> DataFrame:
    def describe(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                sets = shingle_sets(rows, size)
                sums, keys = digests(sets), band_keys(np.array([signature(s) for s in sets]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))],
                    names=["doc_id", "n", "a", "b", "bands"])

    return docs.mapInArrow(describe, "doc_id long, n long, a long, b long, bands array<long>")


def _rare_shingles(docs: DataFrame, ids: DataFrame, size: int, percent: int) -> DataFrame:
    """The rarest shingles of the given documents, as many as one must be shared of, as postings."""
    def explode(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                sets = shingle_sets(rows, size)
                n = np.array([len(s) for s in sets])
                which = np.repeat(np.arange(len(n)), n)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(which)), pa.array(n[which]),
                                                  pa.array(np.concatenate(sets).view(np.int64))], names=["id", "n", "shingle"])

    sets = docs.join(ids, "doc_id", "left_semi").mapInArrow(explode, "id long, n long, shingle long").distinct().checkpoint()
    counted = sets.join(sets.groupBy("shingle").agg(F.count("*").alias("lists")), "shingle")
    place = F.row_number().over(Window.partitionBy("id").orderBy("lists", "shingle")) - 1
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-9)
    return counted.withColumn("at", place).where((F.col("at") <= spare) & (F.col("lists") > 1)).select(
        "id", "n", F.lit(1).alias("level"), "shingle", "at")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (least ``doc_id`` reachable by links) of every document.

    Documents link when their sets of ``size``-word shingles (A-Z lower-cased, words apart by white space) have a
    Jaccard similarity of at least ``percent`` hundredths; the bands are laid out for 85 and above. A text of fewer words is
    one shingle. A null text or one without words links with nothing. Rows that share a ``doc_id`` are one vertex; rows
    without one get no component and link nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    folder = work_dir(spark, "minhash")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = stored(_describe(docs, size), "described")
    # Texts with equal sets are one class, so copies never meet each other.
    classes = stored(described.where("n > 0 and doc_id is not null").groupBy("a", "b")
                     .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "classes")
    listed = classes.select("id", F.explode("bands").alias("band"))
    met = listed.groupBy("band").agg(F.count("*").alias("lists")).where("lists > 1")
    listed = stored(listed.join(met, "band"), "listed")

    # Each document against the one of each band that meets most others, as the original of many altered copies does.
    ranked = listed.join(listed.groupBy("id").agg(F.sum("lists").alias("meets")), "id")
    hubs = ranked.groupBy("band").agg(F.max_by("id", F.struct("meets", "id")).alias("hub"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("shared"), F.xxhash64("id", "hub")))
    nearest = (listed.join(hubs, "band").where("id != hub").groupBy("id", "hub").agg(F.count("*").alias("shared"))
               .withColumn("rank", rank).where(F.col("rank") <= FIRST_PARTNERS)
               .select(F.least("id", "hub").alias("x"), F.greatest("id", "hub").alias("y")).distinct())
    nearest = stored(nearest, "nearest")
    links = stored(verified(nearest, docs, size, percent), "links")

    # Then every pair that is not connected yet: all of them in short lists, those that share a rare shingle in long ones.
    parts = connected_components(links, "x", "y")
    placed = stored(listed.join(parts, listed["id"] == parts["vertex"], "left")
                    .select("band", "lists", "id", F.coalesce("component", "id").alias("part")), "placed")
    split = placed.join(placed.groupBy("band").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p != q"), "band")
    short = split.where(F.col("lists") <= CROWD).select("band", "id", "part")
    few = (short.alias("s").join(short.alias("o"), "band").where("s.id < o.id and s.part != o.part")
           .select(F.col("s.id").alias("x"), F.col("o.id").alias("y")))
    crowd = stored(split.where(F.col("lists") > CROWD).select(F.col("id").alias("doc_id")).distinct(), "crowd")
    bands = lambda v: classes.select(F.col("id").alias(v), F.col("bands").alias(f"bands_{v}"))
    many = (unconnected(_rare_shingles(docs, crowd, size, percent), parts, percent).join(bands("x"), "x").join(bands("y"), "y")
            .where(F.arrays_overlap("bands_x", "bands_y")).select("x", "y"))
    pairs = stored(few.unionByName(many).distinct().join(nearest, ["x", "y"], "left_anti"), "pairs")
    return labelled(described, classes, links.unionByName(verified(pairs, docs, size, percent)))
