"""Packing documents into fixed training windows by non-negative least squares over lengths.

Documents longer than the window are cut into full windows; what is left of each document is one
piece shorter than the window. The counts of these lengths form a histogram of at most ``window`` bars,
whatever the corpus size. Shallow combinations of lengths that fill a window exactly are the columns of
a non-negative least squares problem against the histogram; its rounded solution says how often each
combination is used. The few pieces left over are packed greedily, longest first. Since the plan only speaks of
lengths, pieces find their places by number: the k-th piece of a length takes the k-th slot of that length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.token_ids import crc32, encoder, with_end
from seatwise.llm.words import text_chunks
from seatwise.session import map_texts, work_dir

WINDOW = 2048
MAX_REPEATS = 8
#: Bytes of text; the arrays of an encoding take about 25 times as much.
ENCODED_AT_ONCE = 1_000_000

PIECES = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long, task int, nth long"


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pieces of every document's ids (with the end id), numbered by length within each task.

    A null text counts as empty and gives one piece that holds the end id only.
    """
    def cut(batches):
        encode, task = encoder(tokenizer).encode, TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64)
        for batch in batches:
            for part in text_chunks(batch, "text", ENCODED_AT_ONCE):
                ids, first = with_end(*encode(part.column("text")))
                size = np.diff(first)
                count = -(-size // window)
                doc = np.repeat(np.arange(len(size)), count)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * window
                length = np.minimum(size[doc] - start, window)
                begin = first[doc] + start
                crc = [crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
                order = np.argsort(length, kind="stable")
                run = length[order]
                nth = np.empty(len(run), np.int64)
                nth[order] = np.arange(len(run)) - np.searchsorted(run, run) + seen[run]
                seen += np.bincount(length, minlength=window + 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length.astype(np.int32)),
                     pa.array(crc, pa.int64()), pa.array(size[doc]), pa.array(np.full(len(doc), task, np.int32)), pa.array(nth)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), cut, PIECES)


def combinations(lengths: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """Shallow combinations of given lengths that fill the window exactly, none longer than needed.

    Pairs; one length repeated up to ``MAX_REPEATS`` times with its complement; and triples with one
    member from a geometric ladder of lengths.
    """
    have = set(lengths.tolist())
    found = set()
    for a in have:
        for k in range(1, MAX_REPEATS + 1):
            rest = window - k * a
            if rest == 0 or rest in have:
                found.add(tuple(sorted([a] * k + [rest] * (rest > 0), reverse=True)))
    ladder = [a for a in sorted({int(1.3 ** e) for e in range(1, 40)}) if a in have]
    for c in ladder:
        for a in have:
            if a >= (b := window - c - a) and b in have:
                found.add(tuple(sorted((a, b, c), reverse=True)))
    return sorted(found, reverse=True)


def repeat_counts(columns: list[tuple[int, ...]], histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that lengths add up to the histogram.

    Accelerated projected gradient on the sparse length-by-combination matrix.
    """
    if not columns:
        return np.zeros(0)
    col = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
    row = np.fromiter((a for c in columns for a in c), np.int64)
    lengths_of = lambda x: np.bincount(row, weights=x[col], minlength=len(histogram))
    back = lambda r: np.bincount(col, weights=r[row], minlength=len(columns))
    # The largest row sum times the largest column sum bounds the curvature.
    step = 1.0 / (np.bincount(row).max() * max(map(len, columns)))
    x = y = np.zeros(len(columns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0.0, y - step * back(lengths_of(y) - histogram))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


def packing_plan(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)`` combinations that use up the histogram exactly; none exceeds the window."""
    left = np.zeros(window + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    columns = combinations(np.flatnonzero(left), window)
    solved = repeat_counts(columns, left.astype(float))
    for i in np.argsort(-solved, kind="stable"):
        wanted = int(round(solved[i]))
        if wanted == 0:
            break
        need = Counter(columns[i])
        times = min(wanted, *(int(left[a]) // k for a, k in need.items()))
        if times:
            plan.append((columns[i], times))
            for a, k in need.items():
                left[a] -= k * times
    while left.any():
        room, chosen, free = window, [], left.copy()
        while room and (fits := np.flatnonzero(free[:room + 1])).size:
            a = int(fits[-1])
            k = min(int(free[a]), room // a)
            chosen += [a] * k
            free[a] -= k
            room -= a * k
        need = Counter(chosen)
        times = min(int(left[a]) // k for a, k in need.items())
        plan.append((tuple(chosen), times))
        for a, k in need.items():
            left[a] -= k * times
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Places for numbered pieces: (length, first number, number after the last, first sequence, offset)."""
    used: Counter = Counter()
    out, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for a in lengths:
            out.append((a, used[a], used[a] + times, sequence, offset))
            used[a] += times
            offset += a
        sequence += times
    return out


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Place every id of every document in sequences of at most ``window`` ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per piece: ``doc_id``,
    ``start`` (ids of its document before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Documents that fit a window are never cut. Null or empty text is the end id alone;
    repeated rows are packed once each; an empty table gives no rows.

    Texts are read once. The piece table is stored in the shared work area; the plan and its slots depend on the
    window only, so they stay small enough to broadcast at any corpus size.
    """
    spark = docs.sparkSession
    stored = work_dir(spark, "pieces")
    token_pieces(docs, tokenizer, window).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(_slots(packing_plan(histogram, window)),
                                  "length int, low long, high long, sequence long, offset long")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    numbered = pieces.join(bases, ["length", "task"]).withColumn("number", F.col("base") + F.col("nth"))
    placed = numbered.join(F.broadcast(slots), (numbered["length"] == slots["length"])
                           & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high")))
    return placed.select("doc_id", "start", numbered["length"].cast("long").alias("length"), "ids_crc32", "doc_tokens",
                         (F.col("sequence") + F.col("number") - F.col("low")).alias("sequence_id"), "offset")
