"""Toxicity as graded severity: cumulative-link ordinal regression on sparse word features.

One weight vector is shared by all grades; ordered thresholds split its score into grades. The probability
of being at grade j or above falls with j, and their sum is the expected severity. Words are the features: the model
keeps those whose presence differs most between toxic and clean examples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.words import LETTERS, scan_words, text_chunks
from seatwise.session import map_texts

SAMPLE_PER_CLASS = 5000
MAX_FEATURES = 2000
GRADES = 3
L2 = 1e-4
TELLING = 3.0


@dataclass
class SeverityModel:
    """``features`` are sorted word hashes; ``thresholds`` ascend, one for each grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _present(texts: pa.Array, features: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, word) pairs; only known words, as their places in ``features``, if these are given."""
    words = scan_words(texts, LETTERS)
    text, value = np.repeat(np.arange(len(texts)), np.diff(words.first)), words.hashes
    if features is not None:
        place = np.minimum(np.searchsorted(features, value), max(len(features) - 1, 0))
        known = features[place] == value if len(features) else np.zeros(len(value), bool)
        text, value = text[known], place[known]
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def sample_examples(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Up to ``per_class`` toxic and as many clean labelled documents, chosen by a hash of their id."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = [known.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for v in (0, 1)]
    chosen = some[0].unionByName(some[1]).hint("broadcast")  # two times per_class ids at most
    return docs.select("doc_id", F.col("text").cast("string")).where("text is not null").join(chosen, "doc_id").select("text", "toxic")


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, grades: int = GRADES) -> SeverityModel:
    """Learn from a bounded sample of labelled documents (``doc_id``, ``toxic`` 0 or 1).

    Labels only say toxic or not. A toxic example's grade is one more than its place among ``grades`` equal
    shares of the toxic examples, ordered by how many telling words it has.
    """
    def words(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                text, value = _present(rows.column("text"))
                first = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.ListArray.from_arrays(pa.array(first), pa.array(value.view(np.int64)))],
                                                 names=["toxic", "words"])

    examples = map_texts(sample_examples(docs, labels, per_class).select("text", F.col("toxic").cast("int")),
                         words, "toxic int, words array<long>").toArrow().combine_chunks()
    toxic = examples.column("toxic").to_numpy() > 0
    lists = examples.column("words").combine_chunks()
    if not toxic.any() or toxic.all():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(grades, np.inf))
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    vocabulary, column = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
    with_word = np.stack([np.bincount(column[toxic[row] == t], minlength=len(vocabulary)) for t in (False, True)]).astype(float)
    share = (with_word + 0.5) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 1)
    pooled = with_word.sum(axis=0) / len(toxic)
    # Difference of the two shares in standard errors; words of one or two examples never stand out.
    telling = (share[1] - share[0]) / np.sqrt(pooled * (1 - pooled) * (1 / toxic.sum() + 1 / (~toxic).sum()) + 1e-6)
    best = np.argsort(-np.abs(telling), kind="stable")[:MAX_FEATURES]
    best = np.sort(best[np.abs(telling[best]) > TELLING])
    place = np.full(len(vocabulary), -1)
    place[best] = np.arange(len(best))
    keep = place[column] >= 0
    row, column = row[keep], place[column[keep]]
    marks = np.bincount(row, weights=(telling[best] > TELLING)[column], minlength=len(toxic))
    grade = np.zeros(len(toxic), np.int64)
    rank = np.argsort(np.argsort(marks[toxic], kind="stable"), kind="stable")
    grade[toxic] = 1 + rank * grades // toxic.sum()
    weights, thresholds = cumulative_link(row, column, len(best), grade, grades)
    return SeverityModel(vocabulary[best], weights, thresholds)


def _above(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of each grade or a higher one."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))


def cumulative_link(row: np.ndarray, column: np.ndarray, features: int, grade: np.ndarray, grades: int,
                    steps: int = 600, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of the proportional-odds model, by Adam on its binary splits.

    Each threshold asks "this grade or above?"; all splits share the weights. Grade 0 and the grades above it weigh
    the same in total, however many examples each has.
    """
    weight = np.where(grade > 0, 0.5 / (grade > 0).sum(), 0.5 / (grade == 0).sum())[:, None]
    reached = grade[:, None] >= np.arange(1, grades + 1)
    x = np.concatenate([np.zeros(features), np.linspace(1, 2, grades)])
    m, v = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, steps + 1):
        score = np.bincount(row, weights=x[column], minlength=len(grade))
        error = weight * (_above(score, x[features:]) - reached)
        g = np.concatenate([np.bincount(column, weights=error.sum(axis=1)[row], minlength=features) + L2 * x[:features],
                            -error.sum(axis=0)])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-9)
        x[features:] = np.maximum.accumulate(x[features:])
    return x[:features], x[features:]


def _severity(texts: pa.Array, model: SeverityModel) -> np.ndarray:
    text, feature = _present(texts, model.features)
    return _above(np.bincount(text, weights=model.weights[feature], minlength=len(texts)), model.thresholds)


def grade(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, expected ``severity`` (0 to the top grade), most likely ``grade`` and ``toxic`` of every document.

    ``toxic`` means that grade 1 or more is likelier than 0. Null and empty texts have no words and are judged by
    the thresholds alone; a model without toxic or clean examples finds nothing. Repeated rows get a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                above = _severity(rows.column("text"), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(above.sum(axis=1)), pa.array((above >= 0.5).sum(axis=1).astype(np.int32)),
                     pa.array(above[:, 0] >= 0.5)], names=["doc_id", "severity", "grade", "toxic"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(judge, "doc_id long, severity double, grade int, toxic boolean"))


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Rows of ``docs``, with all their columns, whose text the model does not find toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                yield rows.filter(pa.array(_severity(rows.column("text"), shared.value)[:, 0] < 0.5))

    return map_texts(docs, keep, docs.schema)
