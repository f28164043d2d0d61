"""Links between similar sets of shingles: candidate pairs from shared early shingles, and the test on whole sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.words import mix, scan_words, shingles, text_chunks
from seatwise.operators.components import connected_components
from seatwise.operators.membership import with_candidates
from seatwise.session import map_texts


def shingle_sets(rows: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """Distinct ``size``-word shingles of each ``text`` as sorted hashes."""
    words = scan_words(rows.column("text"))
    return shingles(words.hashes, words.first, size)


def digests(sets: list[np.ndarray]) -> np.ndarray:
    """Two 64-bit sums per set; equal sets have equal ones."""
    return np.array([[mix(s).sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()] for s in sets], np.uint64).reshape(-1, 2).view(np.int64)


def parities(sets: list[np.ndarray]) -> pa.ListArray:
    """1,024 bits per set: whether an odd number of its shingles falls to each. See :func:`possible`."""
    odd = [np.bincount((s & np.uint64(1023)).astype(np.int64), minlength=1024) & 1 for s in sets]
    words = np.packbits(np.array(odd, np.uint8).reshape(-1, 1024), axis=1).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * 16), pa.array(words.ravel()))


def possible(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(x, y)`` whose parities do not rule them out.

    Each bit that differs takes a shingle that only one of the sets has. So no similar pair is lost, and most others need not have
    their whole sets brought together.
    """
    p, q = (described.select(F.col("doc_id").alias(v), F.col("n").alias(f"n{v}"), F.col("parity").alias(f"p{v}")) for v in ("x", "y"))
    total = F.col("nx") + F.col("ny")
    differing = F.aggregate(F.zip_with("px", "py", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    allowed = total - 2 * F.ceil(percent * total / (100 + percent) - 1e-9)
    return pairs.join(p, "x").join(q, "y").where(differing <= allowed).select("x", "y").distinct()


def candidates(left: DataFrame, right: DataFrame, distinct_pair: Column, percent: int, x: Column, y: Column) -> DataFrame:
    """Pairs of postings ``s`` and ``o`` with enough shared shingles that stand early enough in both prefixes.

    Postings have ``id``, ``n`` (set size), ``level``, ``shingle`` and its place ``at`` in the set's order. Similar sets share
    at least ``overlap`` shingles, so ``level`` of them leave room for the rest behind them. Shared shingles are counted per ``x`` and
    ``y``, which hold the two ids.
    """
    level = F.least("s.level", "o.level")
    overlap = F.ceil(percent * (F.col("s.n") + F.col("o.n")) / (100 + percent) - 1e-9)
    early = lambda side: F.col(f"{side}.at") < F.col(f"{side}.n") - overlap + level
    return (left.alias("s").join(right.alias("o"), (F.col("s.shingle") == F.col("o.shingle")) & distinct_pair & early("s") & early("o"))
            .groupBy(x.alias("x"), y.alias("y"))
            .agg(F.count("*").alias("shared"), F.first(level).alias("level")).where("shared >= level"))


def unconnected(postings: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``(x, y)`` of different components ``(vertex, component)``.

    In each shingle's list the largest component only meets the others.
    """
    placed = (postings.join(parts, postings["id"] == parts["vertex"], "left")
              .select(postings["*"], F.coalesce("component", "id").alias("part"))).checkpoint()
    largest = (placed.groupBy("shingle", "part").agg(F.count("*").alias("k"))
               .groupBy("shingle").agg(F.max_by("part", F.struct("k", "part")).alias("main"), F.count("*").alias("parts"))
               .where("parts > 1").select("shingle", "main"))
    split = placed.join(largest, "shingle")
    apart = (F.col("s.part") != F.col("o.part")) & ((F.col("o.part") == F.col("o.main")) | (F.col("s.id") < F.col("o.id")))
    # A pair may meet in either order, depending on the list, so its shared shingles are counted per unordered pair.
    return (candidates(split.where("part != main"), split, apart, percent, F.least("s.id", "o.id"), F.greatest("s.id", "o.id"))
            .select("x", "y"))


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Stored pairs ``(x, y)`` whose whole sets reach the threshold.

    Texts are read where they are stored. Only the sets of documents in a pair, and of a few others, are shuffled.
    """
    def full_sets(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                sets = [s.tobytes() for s in shingle_sets(rows, size)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    def compare(batches):
        for batch in batches:
            keep = []
            for p, q in zip(batch.column("p"), batch.column("q")):
                p, q = np.frombuffer(p.as_buffer(), np.uint64), np.frombuffer(q.as_buffer(), np.uint64)
                both = len(np.intersect1d(p, q, assume_unique=True))
                keep.append(100 * both >= percent * (len(p) + len(q) - both))
            yield batch.select(["x", "y"]).filter(pa.array(keep, pa.bool_()))

    paired = with_candidates(docs, F.col("doc_id"), pairs.select(F.explode(F.array("x", "y")))).where("_candidate")
    sets = map_texts(paired.select("doc_id", "text"), full_sets, "id long, shingles binary").checkpoint()
    p, q = (sets.select(F.col("id").alias(v), F.col("shingles").alias(s)) for v, s in (("x", "p"), ("y", "q")))
    return map_texts(pairs.select("x", "y").join(p, "x").join(q, "y").select("x", "y", "p", "q"), compare, "x long, y long")


def labelled(described: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every described document.

    ``classes`` names the least ``id`` of each set, by its digest ``a``, ``b``; ``links`` (``x``, ``y``) join different sets.
    """
    copies = (described.where("n > 0").join(classes.select("a", "b", "id"), ["a", "b"]).where("doc_id != id")
              .select(F.col("id").alias("x"), F.col("doc_id").alias("y")))
    parts = connected_components(links.unionByName(copies), "x", "y")
    return (described.join(parts, described["doc_id"] == parts["vertex"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))
