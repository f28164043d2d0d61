"""Benchmark decontamination with suffix arrays of the training texts.

Each shard of training text (the texts a task holds at a time) gets a suffix array over its words. Every suffix of
every benchmark item is binary-searched in it, as deep as a window of words reaches, which gives all verbatim
occurrences; overlapping occurrences of one item join to its longest matches. Where an item repeats a window, its first
place stands for all, so a monotonous text does not match every place. Suffixes that begin with words no item
has in that order cannot match and are left out of the array.

The benchmark is the query set. It is sent to the tasks in blocks of bounded size, so its size is free.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.words import ALPHANUMERIC, mix, scan_words, text_chunks
from seatwise.session import map_texts

WINDOW = 13
BLOCK_CHARACTERS = 50_000_000
LEAD = 4
MATCHES = "array<struct<item_id: string, start: long, item_start: long, length: long>>"


@dataclass
class Suffixes:
    """Distinct windows that open the suffixes of benchmark items, in suffix order, and where they stand."""

    vocabulary: np.ndarray
    leads: np.ndarray
    lead: int
    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    first: np.ndarray
    item: np.ndarray
    at: np.ndarray
    names: pa.Array


def _symbol_rows(symbols: np.ndarray, positions: np.ndarray, width: int, fill: int = 0) -> np.ndarray:
    """The ``width`` symbols from each position as byte strings that sort in word order."""
    rows = symbols[positions[:, None] + np.arange(width)]
    if fill:
        rows = np.where(np.cumsum(rows == 0, axis=1) > 0, fill, rows)
    else:
        rows = np.where(np.cumsum(rows == 0, axis=1) > 0, 0, rows)
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * width}")[:, 0]


def _lead_hash(symbols: np.ndarray, positions: np.ndarray, lead: int) -> np.ndarray:
    acc = np.zeros(len(positions), np.uint64)
    for k in range(lead):
        acc = mix(acc * np.uint64(0x9E3779B97F4A7C15) + symbols[positions + k].astype(np.uint64))
    return acc


def item_suffixes(items: pa.Table, window: int = WINDOW) -> Suffixes | None:
    """Index the suffixes of ``item_id``, ``text`` rows; an item shorter than the window is one window."""
    words = scan_words(items.column("text").combine_chunks(), ALPHANUMERIC)
    counts = np.diff(words.first)
    if not counts.sum():
        return None
    vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
    # Items are laid out with a gap, so that no window runs into the next item.
    item = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(item)) - words.first[item]
    spaced = np.zeros(len(item) + window * (len(counts) + 1), np.int64)
    place = np.arange(len(item)) + window * item
    spaced[place] = symbols + 1
    opens = at <= np.maximum(counts[item] - window, 0)
    item, at, place = item[opens], at[opens], place[opens]
    low = _symbol_rows(spaced, place, window)
    low, one, code = np.unique(low, return_index=True, return_inverse=True)
    size = np.minimum(counts[item[one]], window)
    lead = int(min(LEAD, size.min()))
    entry, first = np.unique(code * len(counts) + item, return_index=True)
    return Suffixes(vocabulary, np.unique(_lead_hash(spaced, place, lead)), lead, low,
                    _symbol_rows(spaced, place[one], window, 0xFFFFFFFF), size,
                    np.searchsorted(entry // len(counts), np.arange(len(low) + 1)), item[first], at[first],
                    items.column("item_id").combine_chunks().cast(pa.string()))


def _matches(texts: pa.Array, index: Suffixes | None, window: int) -> tuple[np.ndarray, pa.Array]:
    """Word count and longest verbatim matches of each text of one shard."""
    words = scan_words(texts, ALPHANUMERIC)
    counts = np.diff(words.first)
    doc = item = start = item_start = length = np.zeros(0, np.int64)
    names = pa.array([], pa.string())
    if index is not None and len(words.hashes):
        names = index.names
        found = np.minimum(np.searchsorted(index.vocabulary, words.hashes), len(index.vocabulary) - 1)
        symbols = np.where(index.vocabulary[found] == words.hashes, found + 1, 0)
        can_open = symbols > 0
        left = np.repeat(words.first[1:], counts) - np.arange(len(symbols))
        for k in range(1, index.lead):
            can_open[:-k] &= symbols[k:] > 0
        can_open &= left >= index.lead
        spots = np.flatnonzero(can_open)
        symbols = np.concatenate([symbols, np.zeros(window, np.int64)])
        lead = _lead_hash(symbols, spots, index.lead)
        near = np.minimum(np.searchsorted(index.leads, lead), len(index.leads) - 1)
        spots = spots[index.leads[near] == lead]
        rows = symbols[spots[:, None] + np.arange(window)]
        rows[np.arange(window) >= left[spots][:, None]] = 0
        suffixes = _symbol_rows(rows.ravel(), np.arange(len(spots)) * window, window)
        order = np.argsort(suffixes, kind="stable")
        suffixes, spots = suffixes[order], spots[order]
        low, high = np.searchsorted(suffixes, index.low, "left"), np.searchsorted(suffixes, index.high, "right")
        n = high - low
        which = np.repeat(np.arange(len(n)), n)
        spot = spots[np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + low[which]]
        # Each occurrence counts for every item that has this window.
        places = index.first[which + 1] - index.first[which]
        entry = np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places) + np.repeat(index.first[which], places)
        spot, size = np.repeat(spot, places), np.repeat(index.size[which], places)
        item, at = index.item[entry], index.at[entry]
        order = np.lexsort((spot, spot - at, item))
        spot, size, item, at = spot[order], size[order], item[order], at[order]
        doc = np.searchsorted(words.first, spot, "right") - 1
        new = np.ones(len(spot), bool)
        new[1:] = (item[1:] != item[:-1]) | (spot[1:] != spot[:-1] + 1) | (at[1:] != at[:-1] + 1) | (doc[1:] != doc[:-1])
        runs = np.flatnonzero(new)
        length = np.diff(np.append(runs, len(spot))) - 1 + size[runs]
        doc, item, item_start, start = doc[runs], item[runs], at[runs], spot[runs] - words.first[doc[runs]]
        order = np.lexsort((start, doc))
        doc, item, start, item_start, length = (x[order] for x in (doc, item, start, item_start, length))
    spans = pa.StructArray.from_arrays([names.take(pa.array(item)), pa.array(start), pa.array(item_start), pa.array(length)],
                                       names=["item_id", "start", "item_start", "length"])
    offsets = np.searchsorted(doc, np.arange(len(counts) + 1)).astype(np.int32)
    return counts, pa.ListArray.from_arrays(pa.array(offsets), spans)


def _searched(docs: DataFrame, benchmark: DataFrame, window: int, block_characters: int) -> DataFrame:
    """``row`` (the columns of ``docs`` but ``text``), ``text``, ``n_words`` and ``matches`` of every document.

    The texts pass by the blocks of the benchmark one after the other and are never shuffled.
    """
    items = benchmark.select("item_id", F.col("text").cast("string")).where("item_id is not null and text is not null")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // block_characters
    found = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("string"),
                        F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches"))
    for b in range(blocks):
        index = item_suffixes(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow(), window)
        found = map_texts(found, _search(docs.sparkSession.sparkContext.broadcast(index), window), found.schema)
    return found


def _search(index, window: int):
    """Arrow batch function that adds the matches with one block of the benchmark."""
    def search(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                counts, spans = _matches(rows.column("text"), index.value, window)
                yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("text"), pa.array(counts), _joined(rows.column("matches"), spans)],
                                                 names=["row", "text", "n_words", "matches"])
    return search


def _joined(a: pa.ListArray, b: pa.ListArray) -> pa.ListArray:
    """The lists of ``a``, each followed by that of ``b``."""
    if not len(a.flatten()):
        return b
    row = pa.concat_arrays([pa.array(np.repeat(np.arange(len(x)), x.value_lengths().to_numpy())) for x in (a, b)]).to_numpy()
    order = np.argsort(row, kind="stable")
    values = pa.concat_arrays([a.flatten().cast(b.type.value_type), b.flatten()]).take(pa.array(order))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[order], np.arange(len(a) + 1)).astype(np.int32)), values)


def _with_hits(found: DataFrame) -> DataFrame:
    """Add ``n_hit``, the number of words inside any match."""
    covered = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1)))
    return found.withColumn("n_hit", F.size(F.array_distinct(covered)).cast("long"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Verbatim benchmark passages in every document: ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``matches``.

    A match starts at word ``start`` of the document and ``item_start`` of the item and is ``length`` words long.
    ``n_hit`` counts document words inside any match; ``items`` are the distinct item ids as sorted strings. Null or empty
    texts have no words and no matches; items without an id or without words are ignored; repeated documents get a
    row each, repeated items count once.
    """
    found = _with_hits(_searched(docs.select(F.col("doc_id").cast("long"), "text"), benchmark, window, block_characters))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("row.doc_id", "n_words", "n_hit", items.alias("items"), "matches")


def is_contaminated(percent: int = 5):
    """Whether at least ``percent`` of a document's words, and at least one, stand in benchmark passages."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are not contaminated. ``text`` must be a string column."""
    found = _with_hits(_searched(docs, benchmark, WINDOW, BLOCK_CHARACTERS)).where(~is_contaminated(percent))
    return found.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
