"""Periodic runs against a comparison of all pairs of words. All texts are made up for the tests."""

import random

from seatwise.llm.periodic_runs import collapse_runs

SCHEMA = "doc_id int, text string, runs string, n_words string"


def brute_force(words):
    """Every stretch of at least 24 words and three periods that no neighbour extends, with its smallest period."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(24, 3 * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(seed):
    r = random.Random(seed)
    words = []
    while len(words) < r.choice([0, 10, 60, 400]):
        part = [str(r.randint(0, r.choice([1, 2, 5, 900]))) for _ in range(r.randint(1, r.choice([4, 12, 40, 130])))]
        if r.random() < 0.4:  # a square inside the period
            part = part * 2 + ["x"]
        words += (part * 6)[:int(len(part) * r.choice([1, 2.9, 3, 3.4, 5]))]
    return words


def test_runs_and_collapsed_texts_match_brute_force(spark):
    texts = [repetitive(seed) for seed in range(250)]
    rows = [(i, r"  " + " \t".join(w) + "\n", "a", "b") for i, w in enumerate(texts)]
    got = {r["doc_id"]: r for r in collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(len(r["runs"]) for r in got.values()) > 100
    for i, words in enumerate(texts):
        want = brute_force(words)
        assert [tuple(r) for r in got[i]["runs"]] == want
        assert got[i]["n_words"] == len(words) and got[i]["collapsed"] == collapsed(words, want)


def test_one_very_long_period_and_odd_rows(spark):
    passage = [f"w{i}" for i in range(20_000)]
    rows = [(1, " ".join(passage * 4), "", ""), (2, None, "", ""), (3, "", "", ""), (4, " \n", "", ""), (5, "A a " * 30, "", ""),
            (5, "A a " * 30, "", ""), (None, "é " * 24, "", ""), (6, "é " * 23, "", "")]
    got = sorted((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in
                 collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, [(0, 24, 1)], "é"), (1, [(0, 80_000, 20_000)], " ".join(passage)), (2, [], ""), (3, [], ""), (4, [], ""),
                   (5, [(0, 60, 2)], "A a"), (5, [(0, 60, 2)], "A a"), (6, [], " ".join(["é"] * 23))]
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
