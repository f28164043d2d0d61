"""Stretches of text that repeat one passage over and over, found with minimizers at several scales.

A run is a longest stretch of words in which every word equals the one ``period`` words before it, at least three
periods and 24 words long. For periods of some length, each window of consecutive word sequences is represented by its
least hash. Windows one period apart inside a run hold the same sequences, so their minimizers are equal and stand one
period apart. Such pairs are the seeds, and comparing words from there outwards gives the run. Sequences are as long as
the longest period of their scale, so none recurs within a period and a seed is always a pair of neighbours. Periods too
short to have a window are found by comparing the text with itself at each such distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.words import SPACED_AS_WRITTEN, mix, scan_words, text_chunks

LEAST_WORDS = 24
LEAST_TIMES = 3
SHORT_PERIODS = LEAST_WORDS // LEAST_TIMES
RUNS = "array<struct<start: long, length: long, period: long>>"


def _long_enough(length, period):
    return (length >= LEAST_WORDS) & (length >= LEAST_TIMES * period)


def _short_period_runs(words: np.ndarray, first: np.ndarray, period: int) -> np.ndarray:
    """``start, length, period`` of every run of this period; starts count from the first text."""
    same = np.zeros(len(words) + 1, bool)
    same[:-period - 1] = words[:-period] == words[period:]
    for back in range(1, period + 1):  # pairs that reach into the next text
        same[first[first >= back] - back] = False
    edges = np.flatnonzero(np.diff(same, prepend=False))
    start, length = edges[::2], edges[1::2] - edges[::2] + period
    found = _long_enough(length, period)
    return np.stack([start[found], length[found], np.full(found.sum(), period)], axis=1)


def _minimizers(values: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least value, the first of equal ones, of every window of consecutive values."""
    bits = np.uint64(len(values).bit_length())
    least = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = np.zeros(len(values), bool)
    chosen[(least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = True
    return np.flatnonzero(chosen)


def _agreement(x: np.ndarray, y: np.ndarray) -> int:
    """Length of the common beginning of two arrays of one length."""
    at, size = 0, 64
    while at < len(x):
        differ = np.flatnonzero(x[at:at + size] != y[at:at + size])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, 2 * size
    return len(x)


def _extended(words: np.ndarray, at: int, period: int, begin: int, end: int) -> tuple[int, int, int]:
    """The longest stretch of the text ``begin:end`` around ``at`` that keeps the period."""
    right = _agreement(words[at:end - period], words[at + period:end])
    left = _agreement(words[begin:at][::-1], words[begin + period:at + period][::-1])
    return at - left, left + right + period, period


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of consecutive texts, text ``i`` being ``words[first[i]:first[i + 1]]`` (a hash per word).

    Returns the text of each run and ``start, length, period`` counted from the text's first word, in the order of text,
    start and period.
    """
    found = [_short_period_runs(words, first, p) for p in range(1, min(SHORT_PERIODS, len(words) - 1) + 1)]
    counts = np.diff(first)
    # Texts too short for a scale leave; ``origin`` says where each remaining word stands.
    origin, part, grams, width = np.arange(len(words)), words, words, 1
    low = SHORT_PERIODS + 1
    while LEAST_TIMES * low <= counts.max(initial=0):
        keep = np.repeat(counts >= LEAST_TIMES * low, counts)
        origin, part, grams, counts = origin[keep], part[keep], grams[keep], counts[counts >= LEAST_TIMES * low]
        high = low + low // 2
        length, window = high - 1, 2 * low - high + 2
        while 2 * width <= length:
            grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + np.append(grams[width:], grams[:width]))
            width *= 2
        sequence = mix(grams * np.uint64(0xD6E8FEB86659FD93) + np.roll(grams, width - length))
        ends = np.cumsum(counts)
        text = np.repeat(np.arange(len(counts)), counts)
        whole = np.arange(len(part)) + length <= ends[text]
        at = _minimizers(np.where(whole, sequence, np.uint64(0xFFFFFFFFFFFFFFFF)), window)
        at = at[whole[at]]
        at = at[np.argsort(sequence[at], kind="stable")]
        a, b = at[:-1], at[1:]
        seed = (sequence[a] == sequence[b]) & (b - a >= low) & (b - a < high) & (text[a] == text[b])
        a, period = a[seed], (b - a)[seed]
        order = np.lexsort((a, period))
        a, period = a[order], period[order]
        # A seed covers the words of its sequence, so one that begins there belongs to the same run.
        new = np.ones(len(a), bool)
        new[1:] = (period[1:] != period[:-1]) | (a[1:] > a[:-1] + length)
        runs = np.array([_extended(part, i, p, int(ends[t] - counts[t]), int(ends[t]))
                         for i, p, t in zip(a[new].tolist(), period[new].tolist(), text[a[new]].tolist())], np.int64).reshape(-1, 3)
        runs = runs[_long_enough(runs[:, 1], runs[:, 2])]
        runs[:, 0] = origin[runs[:, 0]]
        found.append(runs)
        low = high
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a period gives the same stretch; the smallest one names it.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(first, runs[:, 0], "right") - 1
    runs[:, 0] -= first[text]
    return text, runs


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray, first: np.ndarray,
               text_ends: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by blanks; a blank follows every word in ``data``."""
    kept = np.flatnonzero(keep)
    text = np.searchsorted(first, kept, "right") - 1
    last = np.ones(len(kept), bool)
    last[:-1] = text[1:] != text[:-1]
    step = np.zeros(len(data) + 1, np.int8)
    step[starts[kept]] += 1
    step[ends[kept] + ~last] -= 1
    chosen = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(chosen)])[np.concatenate([[0], text_ends])].astype(np.int32)
    return pa.StringArray.from_buffers(len(text_ends), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[chosen].tobytes()))


def _collapse(texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Word count, runs and collapsed text of each text."""
    empty, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), empty, blank)
    words = scan_words(spaced, SPACED_AS_WRITTEN)
    text, runs = find_runs(words.hashes, words.first)
    repeats = np.zeros(len(words.hashes) + 1, np.int64)
    start = words.first[text] + runs[:, 0]
    np.add.at(repeats, start + runs[:, 2], 1)
    np.subtract.at(repeats, start + runs[:, 1], 1)
    text_ends = np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64))
    collapsed = _collapsed(words.data, words.starts, words.ends, np.cumsum(repeats[:-1]) == 0, words.first, text_ends)
    spans = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], names=["start", "length", "period"])
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return np.diff(words.first), pa.ListArray.from_arrays(pa.array(offsets), spans), collapsed


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and the text ``collapsed`` to one period of each run, for every document.

    Words stand apart by ASCII white space and count from 0; their case matters. ``runs`` come by start, then period, and
    may overlap. ``collapsed`` joins the words that no run holds after its first period by single blanks. A text that is null,
    empty or blank has no words, no runs and an empty ``collapsed``. Repeated rows get a row each.
    """
    def collapse(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                n, runs, collapsed = _collapse(rows.column("text"))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(n), runs, collapsed],
                                                 names=["doc_id", "n_words", "runs", "collapsed"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(collapse, f"doc_id long, n_words long, runs {RUNS}, collapsed string"))
