"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from seatwise.llm import lexical_search

DOCS, ITEMS = "doc_id int, text string, score string, query string", "item_id string, text string, doc_id string, rank string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")))


def brute_force(docs, items, top):
    counted = [(i, terms(t)) for i, t in docs]
    lengths = [sum(c.values()) for _, c in counted]
    documents, words = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(w for _, c in counted for w in c)
    found = []
    for item, text in items:
        scores = []
        for (i, c), n in zip(counted, lengths):
            m = 75 + 25 * n * documents // words
            score = sum(k * math.floor(1000 * math.log((2 * documents + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                        for w, k in terms(text).items() if c[w])
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("index_bytes", [300, 16_000_000])
def test_best_documents_match_brute_force(spark, index_bytes):
    r = random.Random(11)
    word = lambda: f"{r.choice('abcdeÉé')}{int(r.paretovariate(0.8)) % 60}"
    texts = [" ".join(word() for _ in range(int(r.paretovariate(0.7)) % 300)) for _ in range(300)]
    docs = [(i, t) for i, t in enumerate(texts + texts[:40] + [texts[5]] * 60)]
    docs += [(900, None), (901, ""), (902, "-- \n"), (None, texts[5]), (3, texts[3]), (3, "A1, a1; B2")]
    items = [(f"q{i}", " ".join(word() for _ in range(r.randint(1, 40)))) for i in range(30)] + [("long", texts[5]), ("e", ""), ("u", "zzz")]
    rows = [(i, t, "s", "q") for i, t in docs], [(i, t, "d", "r") for i, t in items + items[:1] + [(None, "a1"), ("n", None)]]
    found = lexical_search.search(spark.createDataFrame(rows[0], DOCS).repartition(5), spark.createDataFrame(rows[1], ITEMS), 7, index_bytes)
    assert sorted(tuple(x) for x in found.collect()) == brute_force(docs, items, 7)


def test_no_documents_or_no_items(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", "")], DOCS), spark.createDataFrame([("i", "a b", "", "")], ITEMS)
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
