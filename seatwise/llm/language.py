"""Language spans of mixed-language text: script ranges, per-word scores and a Viterbi path.

The script of a word leaves only the languages that use it. A word's score in a language is the log-probability of
its letter triples. The best path through the words pays a penalty for each change of language, so a
borrowed word does not break a sentence, while a real change of language does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.words import LETTERS, TEXT_CHUNK, Words, scan_words, text_chunks

BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
SEGMENT_WORDS = 256
SCRIPT_SHARE = 0.001
UNKNOWN = "und"
SPANS = "array<struct<start: long, end: long, lang: string>>"

#: First UTF-8 byte of the letters of each script range; ASCII letters are Latin.
SCRIPT_RANGES = {"latin": (0x41, 0xC9), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "hebrew": (0xD6, 0xD7),
                 "arabic": (0xD8, 0xDD), "indic": (0xE0, 0xE0), "extended": (0xE1, 0xE2), "kana": (0xE3, 0xE3),
                 "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED)}
SCRIPTS = np.zeros(256, np.int64)
for _n, (_a, _b) in enumerate(SCRIPT_RANGES.values(), 1):
    SCRIPTS[_a:_b + 1] = _n


@dataclass
class LanguageModel:
    languages: list[str]
    triples: np.ndarray  # languages x BUCKETS log-probabilities
    uses: np.ndarray  # scripts x languages


def _scan(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of letters, the bucket of the letter triple around each byte, and each word's script."""
    spaced = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), pa.scalar("", pa.large_string()),
                                         pa.scalar(" ", pa.large_string()))
    words = scan_words(spaced, LETTERS)
    b = np.concatenate([[32], words.data, [32]]).astype(np.uint32)
    code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    return words, (code * np.uint32(2654435761)) >> np.uint32(16), SCRIPTS[words.data[words.starts]]


def train(docs: DataFrame) -> LanguageModel:
    """Count letter triples and scripts per ``lang`` over all rows whose ``text`` and ``lang`` are not null.

    Tasks add up dense counts, so what is shuffled and collected is bounded by languages times buckets.
    """
    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                words, bucket, script = _scan(rows.column("text"))
                inside = words.data != 32
                per_doc = np.searchsorted(np.flatnonzero(inside), words.starts)
                bucket = bucket[inside]
                ends = np.append(per_doc, len(bucket))[words.first]
                for i, lang in enumerate(rows.column("lang").to_pylist()):
                    if lang not in sums:
                        sums[lang] = np.zeros(BUCKETS + len(SCRIPT_RANGES) + 1, np.int64)
                    np.add.at(sums[lang], bucket[ends[i]:ends[i + 1]], 1)
                    np.add.at(sums[lang], BUCKETS + script[words.first[i]:words.first[i + 1]], 1)
        for lang, n in sums.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen])],
                                             names=["lang", "bucket", "n"])

    labelled = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    table = (labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket")
             .agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_RANGES) + 1))
    row = np.searchsorted(languages, table.column("lang").to_pylist()) if languages else []
    counts[row, table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    triples, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, np.log(triples / triples.sum(axis=1, keepdims=True)), uses.T)


def _steps(scores: np.ndarray, begin: np.ndarray, size: np.ndarray, best: np.ndarray, penalty: float) -> Iterator[np.ndarray]:
    """Take the best scores per label of all segments, longest first, one word further at a time.

    ``best`` ends in the labels of the current word and is updated in place. Yields the label each one came from.
    """
    own = np.arange(scores.shape[1])
    for t in range(1, size[0]):
        m = np.searchsorted(-size, -t, "left")
        top = best[:m].argmax(axis=-1)[..., None]
        change = np.take_along_axis(best[:m], top, -1) - penalty
        came = np.where(best[:m] >= change, own, top)
        now = scores[begin[:m] + t].reshape(m, *[1] * (best.ndim - 2), -1)
        best[:m] = np.maximum(best[:m], change) + now
        yield came


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of every text's words at once; ``scores`` is words x labels.

    Texts are cut into segments that are solved side by side, in as many steps as a segment has words. For texts of several
    segments, the score of each segment for every label before it comes first; joining them in order gives the label that
    precedes each segment on the exact best path. Memory follows words times labels.
    """
    k = scores.shape[1]
    labels = np.zeros(len(scores), np.int32)
    counts = np.diff(first)
    segments = -(-counts // SEGMENT_WORDS)
    text = np.repeat(np.arange(len(counts)), segments)
    if not len(text):
        return labels
    heads = np.cumsum(segments) - segments
    nth = np.arange(len(text)) - heads[text]
    begin = first[text] + nth * SEGMENT_WORDS
    size = np.minimum(first[text + 1] - begin, SEGMENT_WORDS)
    before = np.full(len(text), -1)  # the label that precedes each segment
    cut = np.flatnonzero(segments[text] > 1)
    if len(cut):
        cut = cut[np.argsort(-size[cut], kind="stable")]
        best = -penalty * (1 - np.eye(k)) + scores[begin[cut]][:, None, :]  # segment x label before it x label
        for _ in _steps(scores, begin[cut], size[cut], best, penalty):
            pass
        place = np.zeros(len(text), np.int64)
        place[cut] = np.arange(len(cut))
        total, came = np.zeros((len(counts), k)), np.zeros((len(text), k), np.int32)
        for s in range(int(segments.max())):
            texts = np.flatnonzero((segments > 1) & (segments > s))
            joined = total[texts][:, :, None] + best[place[heads[texts] + s]]
            came[heads[texts] + s], total[texts] = joined.argmax(axis=1), joined.max(axis=1)
        last = total.argmax(axis=1)
        for s in range(int(segments.max()) - 1, 0, -1):
            texts = np.flatnonzero(segments > s)
            before[heads[texts] + s] = last[texts] = came[heads[texts] + s, last[texts]]
    order = np.argsort(-size, kind="stable")
    begin, size, before, text, nth = begin[order], size[order], before[order], text[order], nth[order]
    best = scores[begin] - penalty * ((before[:, None] >= 0) & (before[:, None] != np.arange(k)))
    back = [came.astype(np.int16) for came in _steps(scores, begin, size, best, penalty)]
    # A segment ends with the label that precedes the next one.
    leave = best.argmax(axis=1)
    following = np.full(len(labels) + 1, -1)
    following[begin] = before
    inner = nth < segments[text] - 1
    leave[inner] = following[begin[inner] + size[inner]]
    for t in range(size[0] - 1, -1, -1):
        m = np.searchsorted(-size, -t, "left")
        labels[begin[:m] + t] = leave[:m]
        if t:
            leave[:m] = back[t - 1][np.arange(m), leave[:m]]
    return labels


def _label(texts: pa.Array, model: LanguageModel, penalty: float) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Main language, its share of the letters, and the language spans of each text."""
    words, bucket, script = _scan(texts)
    scores = np.empty((len(words.starts), len(model.languages)))
    for i, triples in enumerate(model.triples):
        sums = np.concatenate([[0.0], np.cumsum(triples[bucket])])
        scores[:, i] = sums[words.ends] - sums[words.starts]
    # A script that no language uses leaves all of them.
    possible = model.uses[script] | ~model.uses[script].any(axis=1, keepdims=True)
    labels = best_path(np.where(possible, scores, scores - 1e6), words.first, penalty)
    size = words.ends - words.starts
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    letters = np.bincount(doc * len(model.languages) + labels, weights=size,
                          minlength=len(texts) * len(model.languages)).reshape(len(texts), -1)
    some = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    main = np.where(some, letters.argmax(axis=1), len(model.languages))
    share = np.where(some, letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1), 0.0)
    names = pa.array([*model.languages, UNKNOWN])
    new = np.ones(len(labels), bool)
    new[1:] = (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1])
    new &= some[doc]
    runs = np.flatnonzero(new)
    stop = np.minimum(np.append(runs[1:], len(labels))[:len(runs)], words.first[doc[runs] + 1]) - 1
    # Code points before each byte of the joined texts.
    character = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    begin, end = character[words.starts[runs]], character[words.ends[stop]]
    base = character[_text_starts(texts)][doc[runs]]
    spans = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - base), names.take(pa.array(labels[runs]))],
                                       names=["start", "end", "lang"])
    offsets = np.searchsorted(doc[runs], np.arange(len(texts) + 1)).astype(np.int32)
    return names.take(pa.array(main)), share, pa.ListArray.from_arrays(pa.array(offsets), spans)


def _text_starts(texts: pa.Array) -> np.ndarray:
    """First byte of each text among the blank-separated texts."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64) + 1
    return np.cumsum(sizes) - sizes


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and language ``spans`` (in code points) of every document, by its text alone.

    ``score`` is the share of letters in spans of the main language. A text that is null or has no letter is
    ``und`` with score 0 and no spans; so is every text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    at_once = TEXT_CHUNK * 8 // max(8, len(model.languages))

    def label(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text", at_once):
                lang, share, spans = _label(rows.column("text"), shared.value, penalty)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lang, pa.array(share), spans],
                                                 names=["doc_id", "lang_pred", "score", "spans"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast(SPANS).alias("spans"))
    return docs.mapInArrow(label, f"doc_id long, lang_pred string, score double, spans {SPANS}")
