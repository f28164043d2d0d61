"""Both near-copy searches against comparing all pairs. All texts are made up for the tests."""

import random

import pytest

from seatwise.llm import circulant_minhash, links, ngram_join

SCHEMA = "doc_id int, text string, id string, bands string, n string"
ODD = [(-1, None), (-2, ""), (-3, " \t\n"), (-4, "one"), (-4, "one"), (None, "no id here"), (-6, "x" * 9000), (-7, "One"), (-8, "a b")]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "i", "b", "n") for i, t in rows], SCHEMA)


def altered(words, changes, r):
    words = list(words)
    for at in r.sample(range(len(words)), changes):
        words[at] = f"new{r.random()}"
    return " ".join(words)


def shingles(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows if i is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


@pytest.mark.parametrize("search,size,percent", [(circulant_minhash.near_duplicates, 5, 85), (ngram_join.near_duplicates, 3, 90),
                                                 (ngram_join.near_duplicates, 5, 80)])
def test_groups_match_all_pairs(spark, search, size, percent):
    r = random.Random(size + percent)
    rows, passage = list(ODD), " ".join(f"p{i}" for i in range(60))
    for _ in range(12):
        words = [f"w{r.randint(0, 4000)}" for _ in range(r.choice([6, 30, 120, 400]))]
        rows += [(len(rows), altered(words, r.randint(0, min(4, len(words))), r)) for _ in range(r.choice([1, 2, 6, 30]))]
    # A chain: each text differs from the next by a few words, the ends by many.
    chain = [f"c{i}" for i in range(200)]
    for _ in range(15):
        rows.append((len(rows), " ".join(chain)))
        chain = altered(chain, 2, r).split()
    rows += [(len(rows) + i, f"{passage} {i} {' '.join(str(r.random()) for _ in range(r.randint(5, 60)))}") for i in range(60)]
    r.shuffle(rows)
    found = search(table(spark, rows), size, percent).collect()
    assert len(found) == len(rows)
    want = components(rows, size, percent)
    assert {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in found if x["doc_id"] is not None} == want


@pytest.mark.parametrize("module,size,percent", [(circulant_minhash, 5, 85), (ngram_join, 3, 90)])
def test_compared_pairs_grow_with_the_group(spark, monkeypatch, module, size, percent):
    r = random.Random(4)
    words, pairs = [f"w{i}" for i in range(150)], []
    copies = [(i, altered(words, r.randint(1, 5), r)) for i in range(800)]

    def counted(found, *rest):
        pairs[-1] += found.count()
        return links.verified(found, *rest)

    monkeypatch.setattr(module, "verified", counted)
    for n in (400, 800):
        pairs.append(0)
        module.near_duplicates(table(spark, [*copies[:n], (n, " ".join(words))]), size, percent).collect()
    assert pairs[1] < 2.8 * pairs[0]


def test_empty_tables(spark):
    for module in (circulant_minhash, ngram_join):
        assert module.near_duplicates(table(spark, [])).count() == 0


def test_rows_without_copies_stay_in_place(spark):
    rows = [(i, f"text {i} has its own words {i * i}") for i in range(300)]
    random.Random(1).shuffle(rows)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to broadcast
    try:
        kept = [r.doc_id for r in ngram_join.keep_one_of_each(table(spark, [*rows, *rows[:3], (300, rows[5][1])])).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(kept) == list(range(300))
    copied = {i for i, _ in (*rows[:3], rows[5])}
    assert [i for i in kept if i not in copied] == [i for i, _ in rows if i not in copied]
