"""Corpus operators against brute force, round trips and held-out labels. All texts are made up for the tests."""

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm import (decontamination, language, ngram_join, packing, pii, quality_rules, sharding, token_files, token_ids,
                          toxicity, url_filter)
from seatwise.llm.queries import tokenizer_path

SCHEMA = "doc_id long, text string, n string, spans string, shard string"
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (None, "no id here"), (6, "x" * 9000), (7, "a b c d e f g " * 900)]


def table(spark, rows, schema=SCHEMA):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "n", "s", "h") for i, t in rows], schema)


def prose(seed, n, words="ab bc cd de ef fg gh hi ij jk kl lm mn".split()):
    r = random.Random(seed)
    return " ".join(r.choice(words) + r.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_path()


def test_pieces_encode_like_whole_texts(tokenizer):
    import pyarrow as pa

    encoder = token_ids.Encoder(tokenizer)
    for text in ["it's I'LL !'s ''", "áb !́ 1́ “Hi”", "x y　z", "<|endoftext|> hi", "12 5.6,7-ab!é è!é", "İ ΣΑΣ ß a×b", "日本 text!", ""]:
        assert encoder.encode(pa.array([text]))[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_id_once(spark, tokenizer):
    rows = ODD + [(100 + i, prose(i, 20 + 37 * i)) for i in range(60)]
    got = packing.pack(table(spark, rows), tokenizer, window=512).toPandas()
    ids = token_ids.Encoder(tokenizer).tokenizer
    want = sum(len(ids.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    assert got["length"].sum() == want
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == (s["length"].cumsum() - s["length"]).tolist() and s["length"].sum() <= 512
    assert got["sequence_id"].nunique() * 512 < 1.15 * want
    assert packing.pack(table(spark, []), tokenizer).count() == 0


def test_packing_plan_uses_up_the_histogram():
    histogram = dict(Counter(random.Random(3).randint(1, 100) for _ in range(5000)))
    plan = packing.packing_plan(histogram, 100)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 100
        for a in lengths:
            used[a] += times
    assert used == histogram


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    rows = ODD + [(i, prose(i, i)) for i in range(10, 60)]
    token_files.write_token_files(table(spark, rows), str(tmp_path / "t"), tokenizer)
    got = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    ids = token_ids.Encoder(tokenizer).tokenizer
    total = 0
    for r in got:
        assert r["start"] == total
        total += r["n_tokens"]
    expected = sorted((i or -1, zlib.crc32(np.array(ids.encode(t or "", add_special_tokens=False).ids + [1], "<u4"))) for i, t in rows)
    assert sorted((r["doc_id"] or -1, zlib.crc32(r["ids"])) for r in got) == expected
    assert [r["doc_id"] for r in token_files.read_documents(spark, str(tmp_path / "t"), [20]).collect()] == [20]


def test_near_duplicates_match_all_pairs(spark):
    rows = ODD[:5] + ODD[6:]
    for g in range(12):
        words = prose(g, 60).split()
        for k in range(6):
            changed = list(words)
            for j in random.Random(g * 10 + k).sample(range(60), k):
                changed[j] = f"w{g}x{k}y{j}"
            rows.append((100 + 10 * g + k, " ".join(changed)))
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(table(spark, rows), 3, 80).collect()}
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j:j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert got == label
    assert ngram_join.near_duplicates(table(spark, [])).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = prose(1, 40)
    kept = ngram_join.keep_one_of_each(table(spark, [(5, text), (3, text), (3, text), (9, prose(2, 40)), (None, "alone")]))
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 3, 9] and len(kept.columns) == 5


def test_different_texts_under_one_id_all_stay(spark):
    copied, other, third = prose(1, 40), prose(2, 40), prose(3, 40)
    rows = [(1, copied), (7, copied), (7, other), (7, third), (7, third), (8, third)]
    kept = ngram_join.keep_one_of_each(table(spark, rows)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([(1, copied), (7, other), (7, third)])


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_the_best_path(monkeypatch, seed):
    monkeypatch.setattr(language, "SEGMENT_WORDS", 3)
    first = np.array([0, 0, 9, 10, 13, 19])
    scores = np.random.default_rng(seed).normal(size=(19, 2)) * 2
    labels = language.best_path(scores, first, 1.0)
    for a, b in zip(first[:-1], first[1:]):
        value = lambda p: scores[np.arange(a, b), p].sum() - (np.diff(p) != 0).sum()
        paths = [np.array([(i >> k) & 1 for k in range(b - a)], int) for i in range(1 << (b - a))]
        assert value(labels[a:b]) == pytest.approx(max(map(value, paths)))


def test_paths_through_many_languages_take_little_memory():
    import tracemalloc

    scores = np.random.default_rng(1).normal(size=(60_000, 150))
    tracemalloc.start()
    labels = language.best_path(scores, np.array([0, 50_000, 60_000]), 0.5)
    assert labels.max() > 128 and tracemalloc.get_traced_memory()[1] < 8 * scores.nbytes
    tracemalloc.stop()


def test_languages_of_mixed_and_odd_texts(spark):
    learned = [(f"the cat and the dog {i}", "en") for i in range(20)] + [(f"кот и собака {i}", "ru") for i in range(20)]
    model = language.train(spark.createDataFrame(learned + [(None, "en"), ("x", None)], "text string, lang string"))
    got = language.identify(table(spark, ODD + [(50, "the dog and the cat кот и собака"), (51, "123 !")]), model).collect()
    by_id = {r["doc_id"]: r for r in got}
    assert len(got) == len(ODD) + 2 and by_id[1]["lang_pred"] == by_id[51]["lang_pred"] == "und"
    assert [(s["start"], s["end"], s["lang"]) for s in by_id[50]["spans"]] == [(0, 19, "en"), (20, 32, "ru")]


def test_contamination_matches_a_window_search(spark):
    items = [(1, prose(1, 30)), (2, "short Item here."), (3, None), (4, ""), (1, prose(1, 30))]
    rows = ODD + [(20, f"{prose(5, 40)} {prose(1, 30).upper()} end"), (21, "a short item, here"), (22, " ".join(prose(1, 30).split()[:12]))]
    keyed = table(spark, rows).withColumn("_key", F.lit("k"))
    left = decontamination.remove_contaminated(keyed, spark.createDataFrame(items, "item_id long, text string"))
    assert left.columns == keyed.columns and {r["_key"] for r in left.collect()} == {"k"}
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == sorted((i or 0) for i, _ in rows if i not in (20, 21))
    for block in (10, 10**7):  # several blocks of items give the same as one
        found = decontamination.contamination(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"), block_characters=block)
        got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
        assert got[20] == (71, 30, ["1"]) and got[21] == (4, 3, ["2"]) and got[22] == (12, 0, []) and got[1] == (0, 0, [])
        assert found.count() == len(rows)


@pytest.mark.parametrize("id_type", ["int", "long"])
def test_contamination_matches_brute_force(spark, id_type):
    r = random.Random(7)
    text = lambda n, words="abc": " ".join(r.choice(words) for _ in range(n))  # few words, so that windows repeat
    items = [(f"i{k}", text(r.choice([3, 13, 20, 60]), r.choice(["a", "ab", "abcdefgh"]))) for k in range(25)]
    rows = [(k, f"{text(r.randint(0, 80), 'abcdefgh')} {r.choice(items)[1][:r.choice([30, 200])]} {text(30, r.choice(['a', 'xyz']))}") for k in range(150)]
    want = {}
    for k, t in rows:
        words, hit, found = t.split(), set(), set()
        for name, item in items:
            item = item.split()
            size = min(13, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)}
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(name)
        want[k] = (len(words), len(hit), sorted(found))
    docs = spark.createDataFrame([(k, t, "m") for k, t in rows], f"doc_id {id_type}, text string, matches string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (100, 10**7):
        got = decontamination.contamination(docs, benchmark, block_characters=block).collect()
        assert {x["doc_id"]: (x["n_words"], x["n_hit"], x["items"]) for x in got} == want
    left = decontamination.remove_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(x["doc_id"] for x in left.collect()) == [k for k, (n, hit, _) in want.items() if not (hit and 20 * hit >= n)]


def test_monotonous_texts_match_in_little_memory(spark):
    docs, items = table(spark, [(1, "a " * 20_000)]), spark.createDataFrame([("i", "a " * 8000)], "item_id string, text string")
    started = time.time()
    assert decontamination.contamination(docs, items).first()["n_hit"] == 20_000
    assert time.time() - started < 30


def test_toxic_documents_are_told_apart_on_unseen_rows(spark):
    insults = ["zorg", "blarg", "fnord", "gleeb"]  # made-up insults
    rows = [(i, prose(i, 30) + (" " + " ".join(random.Random(i).choices(insults, k=1 + i % 5)) if i % 4 == 0 else "")) for i in range(10, 800)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(10, 500)], "doc_id long, toxic int")
    docs = table(spark, ODD + rows)
    model = toxicity.fit(docs, labels)
    assert (np.diff(model.thresholds) >= 0).all()
    got = {r["doc_id"]: r["toxic"] for r in toxicity.grade(docs, model).collect() if r["doc_id"] and r["doc_id"] >= 500}
    assert np.mean([got[i] == (i % 4 == 0) for i in got]) > 0.97
    assert toxicity.without_toxic(docs, toxicity.fit(docs, labels.limit(0))).count() == len(rows) + len(ODD)


def test_quality_measures_match_a_plain_count(spark):
    rows = ODD + [(30, "a b c d e f a b c d e x"), (31, "l1 x\nl1 x\n\n l1 x\n#&"), (32, "a a a a a a a")]
    got = sorted(map(tuple, quality_rules.ledger(table(spark, rows)).select("doc_id", "n_words", "n_dup_lines", "n_repeat_words").collect()), key=str)
    want = []
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        grams = [tuple(w[j:j + 5]) for j in range(len(w) - 4)]
        seen = Counter(grams)
        full = [x for x in (t or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        want.append((i, len(w), len(full) - len(set(full)), len({j + k for j, g in enumerate(grams) if seen[g] > 1 for k in range(5)})))
    assert got == sorted(want, key=str)
    costs = {r["rule"]: r["failed"] for r in quality_rules.ablation(quality_rules.ledger(table(spark, rows))).collect()}
    assert costs["few_words"] == sum(w[1] < 10 for w in want)


def test_adding_a_shard_moves_few_slots():
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.slot_owners(names, 5003), sharding.slot_owners([*names, "s20"], 5003)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert np.mean([a != b for a, b in zip(before, after)]) < 0.12


def test_rows_are_placed_by_key(spark):
    got = sharding.place(table(spark, ODD), "doc_id", ["a", "b"]).collect()
    assert len(got) == len(ODD) and len({r["shard"] for r in got if r["doc_id"] == 4}) == 1


def test_url_rules_and_model(spark):
    urls = [f"http://good{i}.example.net/en/{i}" for i in range(60)] + [f"https://bad{i}.shop.net/buy/{i}" for i in range(60)]
    odd = [None, "no scheme", "http://EXAMPLE.com/de/x?q#f", "http://org/fr/", "http://xorg/fr/", "ftp://a.net", "http://bad7.site.io/buy/7",
           "http://good7.shop.com/buy/7"]
    pages = spark.createDataFrame(list(enumerate(odd + odd[:1] + urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge(pages).collect()}
    assert len(got) == len(odd) + 1 + len(urls)
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(6)] == [
        ("", "", None), ("", "", None), ("example.com", "/de/x", "example.com/de/"), ("org", "/fr/", "org/fr/"),
        ("xorg", "/fr/", None), ("a.net", "", None)]
    assert got[0]["verdict"] == "allow" and got[6]["verdict"] == "block" and got[8]["verdict"] == "allow"
    assert got[7]["verdict"] == "allow"  # judged by its own part, not by an ending that resembles rejected hosts


def test_personal_data_plain_and_disguised(spark):
    # Made-up addresses and numbers.
    text = "é jo@mail.example.com, ann [at] example dot com, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 +1 (555) 010-9999"
    rows = table(spark, ODD + [(40, text)])
    spans = {r["doc_id"]: r["spans"] for r in pii.find_personal_data(rows).collect()}[40]
    assert [(s["kind"], text[s["start"]:s["end"]], s["plain"]) for s in spans] == [
        ("email", "jo@mail.example.com", True), ("email", "ann [at] example dot com", False), ("ip", "10.0.0.25", True),
        ("card", "4111 1111 1111 1111", True), ("phone", "+1 (555) 010-9999", True)]
    clean = pii.redact(rows).where(F.col("doc_id") == 40).first()
    assert clean["text"] == "é [EMAIL], [EMAIL], 10.0.0.256 [IP], [CARD] [PHONE]" and clean["shard"] == "h"


@pytest.mark.parametrize("address", ["j\u043ehn.smith@example.com", "john.smith@mail.example.c\u043em"])
def test_partly_disguised_addresses_are_found_whole(spark, address):
    text = f"Write to {address} today"  # made-up addresses with a Cyrillic letter
    rows = table(spark, [(1, text)])
    spans = [(text[s["start"]:s["end"]], s["plain"]) for s in pii.find_personal_data(rows).first()["spans"]]
    assert (address, False) in spans and any(plain for _, plain in spans)
    assert pii.redact(rows).first()["text"] == "Write to [EMAIL] today"


@pytest.mark.parametrize(("kind", "identifier"), [  # all made up
    ("ip", "one nine two dot one six eight dot one dot one"), ("ip", "192.168.one.one"), ("phone", "+49 170 five five five"),
    ("phone", "plus one 555 010 9999"), ("card", "4111 1111 1111 111 one"), ("email", "jo at mail.example dot com")])
def test_partly_spelled_identifiers_are_found(spark, kind, identifier):
    text = f"Note {identifier} today"
    rows = table(spark, [(1, text)])
    spans = [(s["kind"], text[s["start"]:s["end"]], s["plain"]) for s in pii.find_personal_data(rows).first()["spans"]]
    assert spans == [(kind, identifier, False)]
    assert pii.redact(rows).first()["text"] == f"Note [{kind.upper()}] today"


def test_a_digit_word_after_a_complete_number_is_prose():
    text = "Call +1 555 010 9999 one day. ４１１１ １１１１ １１１１ １１１１ one of many"  # made-up numbers
    found = pii.disguised(text, pii.identifiers(text))
    assert [text[a:b] for _, a, b in found] == ["４１１１ １１１１ １１１１ １１１１"]


@pytest.mark.parametrize("filler", [" " * 300_000, "a.b@" * 50_000, "1." * 100_000, "one " * 80_000, "[ " * 100_000, "one 1. " * 40_000, "1 " * 100_000 + "one ",
                                    " at a.a" * 40_000])
def test_personal_data_in_long_monotonous_texts_takes_linear_time(filler):
    text = filler + " ann [at] example dot com"  # made-up address
    begun = time.monotonic()
    found = pii.disguised(text, pii.identifiers(text))
    assert [text[a:b] for kind, a, b in found if kind == 0] == ["ann [at] example dot com"]
    assert time.monotonic() - begun < 10
