"""The corpus pipeline on a small snapshot whose texts, labels and addresses are made up for the test."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seatwise.llm import token_ids
from seatwise.llm.queries import tokenizer_path
from seatwise.session import TEXT_BATCH, map_texts


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice("ab bc cd de ef fg gh hi ij jk kl lm mn".split()) + r.choice("aeiou") + str(r.randint(0, 9)) for _ in range(n))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    insults = ["zorg", "blarg", "fnord", "gleeb"]  # made-up insults
    toxic = {i for i in range(400) if i % 4 == 0}
    texts = {i: prose(i, 60) + (" " + " ".join(insults) if i in toxic else "") for i in range(400)}
    passage = prose("passage", 40)
    texts |= {1000: prose(1, 60), 1001: prose(1, 59) + " changed", 1002: f"{prose(1002, 30)} {passage}", 1003: None,
              1004: f"{prose(1004, 30)} write to jo@example.com"}
    docs = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()] + [(3, texts[3], "en", "s", 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, stage_docs = [], spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, stage_docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        stage_docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert stage_docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r["doc_id"] for r in stage_docs.select("doc_id").collect()))
    clean = sorted(set(texts) - toxic)
    assert kept[0] == sorted([*clean, 3])
    assert kept[1] == [i for i in clean if i not in (1000, 1001)]  # copies of document 1
    assert kept[2] == kept[3] == [i for i in kept[1] if i != 1002]
    redacted = {r["doc_id"]: r["text"] for r in stage_docs.collect()}
    assert "example.com" not in redacted[1004] and redacted[5] == texts[5]

    packed = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length").collect()
    encode = token_ids.Encoder(tokenizer_path()).tokenizer.encode
    assert {r[0]: r[1] for r in packed} == {i: len(encode(t or "", add_special_tokens=False).ids) + 1 for i, t in redacted.items()}


def test_long_texts_come_to_python_in_small_batches(spark):
    # Made-up texts of 10,000 characters: 3,000 of them are fewer rows, but more bytes, than a batch may have.
    docs = spark.range(3000).coalesce(1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    sizes = [r.n for r in map_texts(docs, lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long").collect()]
    assert sum(sizes) >= 30_000_000 and max(sizes) <= TEXT_BATCH + 20_000
