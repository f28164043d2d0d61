"""Ranked search of documents by the words they share with each query, without scoring most of them.

Each task indexes the texts it holds at a time: a posting list per query term with the term's impact on each document's
score, and over it a sparse table that gives the greatest impact in any range of documents at once. The sum of these
maxima over a query's terms bounds the score of every document in the range. For each query the ranges with the highest
bounds come first: the document of the greatest impact is scored, and the ranges before and behind it get bounds of their own.
Ranges that cannot beat the query's best documents so far are left out unread.

The queries are sent to the tasks in blocks of bounded size, so their number is free.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.words import ALPHANUMERIC, scan_words, text_chunks

TOP = 20
BLOCK_CHARACTERS = 20_000_000
INDEX_BYTES = 16_000_000
RANGES_AT_ONCE = 32
LENGTH_PERCENT = 25  # how much of a term's weight depends on the length of the document
_PLACE_BITS = 28


@dataclass
class Queries:
    """Terms of the queries as sorted word hashes; query ``i`` has ``term[first[i]:first[i + 1]]``, each ``times`` times."""

    ids: pa.Array
    vocabulary: np.ndarray
    first: np.ndarray
    term: np.ndarray
    times: np.ndarray


@dataclass
class Corpus:
    documents: int
    words: int
    weight: np.ndarray  # by term


def parse_queries(items: pa.Table) -> Queries:
    """Terms of ``item_id``, ``text`` rows."""
    words = scan_words(items.column("text").combine_chunks(), ALPHANUMERIC)
    vocabulary, term = np.unique(words.hashes, return_inverse=True)
    item = np.repeat(np.arange(items.num_rows), np.diff(words.first))
    code, times = np.unique(item * max(len(vocabulary), 1) + term, return_counts=True)
    item, term = np.divmod(code, max(len(vocabulary), 1))
    return Queries(items.column("item_id").combine_chunks(), vocabulary, np.searchsorted(item, np.arange(items.num_rows + 1)), term, times)


def _term_counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text, and the text, the term and the count of every term in it."""
    words = scan_words(texts, ALPHANUMERIC)
    counts = np.diff(words.first)
    place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = vocabulary[place] == words.hashes
    text = np.repeat(np.arange(len(texts)), counts)[known]
    code, times = np.unique(place[known] * len(texts) + text, return_counts=True)
    term, text = np.divmod(code, max(len(texts), 1))
    return counts, text, term, times


def corpus_statistics(docs: DataFrame, queries: Queries) -> Corpus:
    """Documents with words, their words, and a weight for each query term, over all ``text`` rows."""
    size = len(queries.vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches):
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                counts, _, term, _ = _term_counts(rows.column("text"), shared.value)
                totals += np.append(np.bincount(term, minlength=size), [(counts > 0).sum(), counts.sum()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(totals)], names=["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size + 2, np.int64)
    totals[found.column("term").to_numpy()] = found.column("n").to_numpy()
    documents = int(totals[-2])
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in totals[:-2].tolist()]
    return Corpus(documents, int(totals[-1]), np.array(weight, np.int64))


class ImpactIndex:
    """Posting lists of some texts, one after the other, with a sparse table of their greatest impacts.

    Texts are numbered by their total impact, so that neighbours resemble each other and bounds are close.
    """

    def __init__(self, texts: pa.Array, queries: Queries, corpus: Corpus):
        counts, text, term, times = _term_counts(texts, queries.vocabulary)
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * counts * corpus.documents // max(corpus.words, 1)
        impact = corpus.weight[term] * (1_000_000_000 * times // (1000 * times + 12 * length[text]))
        self.size = len(texts)
        self.original = np.argsort(np.bincount(text, weights=impact, minlength=self.size), kind="stable")
        number = np.empty(self.size, np.int64)
        number[self.original] = np.arange(self.size)
        key = term * self.size + number[text]
        order = np.argsort(key, kind="stable")
        self.key, self.queries = key[order], queries
        self.table = [(impact[order] << _PLACE_BITS) | np.arange(len(key))]
        while 2 << len(self.table) <= 2 * min(self.size, len(key)):
            below, half = self.table[-1], 1 << (len(self.table) - 1)
            self.table.append(np.maximum(below[:-half], below[half:]))
        self.level_start = np.cumsum([0, *map(len, self.table)])
        self.flat = np.concatenate(self.table)

    def bounds(self, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bound of the score of texts ``low:high`` for each query, and the text of the greatest impact there.

        The bound of a single text is its score.
        """
        q = self.queries
        sizes = q.first[query + 1] - q.first[query]
        row = np.repeat(np.arange(len(query)), sizes)
        entry = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes - q.first[query], sizes)
        base = q.term[entry] * self.size
        left, right = np.searchsorted(self.key, base + low[row]), np.searchsorted(self.key, base + high[row])
        some = right > left
        row, entry, left, right = row[some], entry[some], left[some], right[some]
        level = np.frexp(right - left)[1] - 1
        at = self.level_start[level]
        most = np.maximum(self.flat[at + left], self.flat[at + right - (1 << level)])
        bound, split = np.zeros(len(query), np.int64), np.zeros(len(query), np.int64)
        if len(row):
            heads = np.flatnonzero(np.diff(row, prepend=-1))
            bound[row[heads]] = np.add.reduceat((most >> _PLACE_BITS) * q.times[entry], heads)
            place = np.maximum.reduceat(most, heads) & ((1 << _PLACE_BITS) - 1)
            split[row[heads]] = self.key[place] % self.size
        return bound, split


class Best:
    """The highest-scoring documents of each query so far, equal scores by ascending id."""

    def __init__(self, queries: int, top: int):
        self.top, self.rows = top, np.zeros((3, 0), np.int64)  # query, score, document
        self.least = np.ones(queries, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, document: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([query, score, document])], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, rank < self.top]
        full = rows[:, rank == self.top - 1]
        self.least[full[0]] = full[1]


def _search(texts: pa.Array, documents: pa.Array, queries: Queries, corpus: Corpus, best: Best) -> None:
    """Add the documents of one index that belong to the best of any query."""
    coded = texts.dictionary_encode()  # equal texts are scored once
    known = documents.is_valid().to_numpy(zero_copy_only=False)
    copy, ids = coded.indices.to_numpy()[known], documents.filter(pa.array(known)).to_numpy()
    order = np.lexsort((ids, copy))
    copy, ids = copy[order], ids[order]
    index = ImpactIndex(coded.dictionary, queries, corpus)
    query = np.arange(len(queries.ids))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), index.size)
    bound, split = index.bounds(query, low, high)
    while True:
        open_ = bound >= best.least[query]
        query, low, high, bound, split = query[open_], low[open_], high[open_], bound[open_], split[open_]
        if not len(query):
            return
        order = np.lexsort((-bound, query))
        query, low, high, bound, split = query[order], low[order], high[order], bound[order], split[order]
        now = np.arange(len(query)) - np.searchsorted(query, query) < RANGES_AT_ONCE
        q, a, b, at = query[now], low[now], high[now], split[now]
        score, _ = index.bounds(q, at, at + 1)
        good = score >= best.least[q]
        text = index.original[at[good]]
        begin = np.searchsorted(copy, text)
        n = np.minimum(np.searchsorted(copy, text, "right") - begin, best.top)
        which = np.repeat(np.arange(len(n)), n)
        best.add(q[good][which], score[good][which], ids[np.arange(len(which)) - np.repeat(np.cumsum(n) - n - begin, n)])
        q, a, b = np.tile(q, 2), np.concatenate([a, at + 1]), np.concatenate([at, b])
        q, a, b = q[a < b], a[a < b], b[a < b]
        more, middle = index.bounds(q, a, b)
        query, low, high, bound, split = (np.concatenate([old[~now], new]) for old, new in
                                          ((query, q), (low, a), (high, b), (bound, more), (split, middle)))


def _search_block(docs: DataFrame, items: pa.Table, top: int, index_bytes: int) -> DataFrame | None:
    queries = parse_queries(items)
    if not len(queries.vocabulary):
        return None
    shared = docs.sparkSession.sparkContext.broadcast((queries, corpus_statistics(docs, queries)))

    def search(batches):
        queries, corpus = shared.value
        best = Best(len(queries.ids), top)
        for batch in batches:
            for rows in text_chunks(batch, "text", index_bytes):
                _search(rows.column("text").fill_null(""), rows.column("doc_id"), queries, corpus, best)
        query, score, document = best.rows
        yield pa.RecordBatch.from_arrays([queries.ids.take(pa.array(query)), pa.array(query), pa.array(document), pa.array(score)],
                                         names=["item_id", "query", "doc_id", "score"])

    found = docs.mapInArrow(search, "item_id string, query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The ``top`` documents of each item by score: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Rare terms weigh more, and a
    term counts less the longer a document is and the more often it has been counted. Equal scores rank by ``doc_id``.
    Documents that share no weighty term with an item are not listed for it, so an item without terms has no rows. Null
    texts have no terms. Repeated documents rank side by side; rows without a ``doc_id`` count in the statistics but do not
    rank. Items without an id are ignored, repeated ones count once. An index covers about ``index_bytes`` of text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = (items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
             .where("item_id is not null and text is not null").distinct())
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // BLOCK_CHARACTERS
    found = docs.sparkSession.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    for b in range(blocks):
        part = _search_block(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow(), top, index_bytes)
        found = found if part is None else part if blocks == 1 else found.unionByName(part)
    return found
