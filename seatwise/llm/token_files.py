"""Token-id files: every document compressed on its own against one shared zstandard dictionary.

A stored row is a block of consecutive documents: how many ids its part holds before it, the documents' ids, the number of
tokens of each, the end of each compressed frame in the payload, and the hash of the dictionary that opens the frames. A
short document is read by slicing its frame out of one block. The dictionary is trained on the id arrays of a bounded
sample and lies beside the blocks. Spark writes both, so the files can be in any store Spark reaches, and a lost
executor only repeats its own blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm.token_ids import encoder, with_end
from seatwise.llm.words import text_chunks

SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARACTERS = 8192
DICTIONARY_BYTES = 112_640
LEVEL = 3

BLOCKS = ("part int, before long, first_doc long, last_doc long, n_ids long, doc_ids array<long>, n_tokens array<int>, "
          "frame_ends array<long>, dictionary string, frames binary")


def train_dictionary(docs: DataFrame, tokenizer: str, documents: int = SAMPLE_DOCUMENTS) -> bytes:
    """Dictionary from the ids of up to ``documents`` texts of at most ``SAMPLE_CHARACTERS`` characters.

    It only affects how well frames compress. Too few samples for training give an empty dictionary.
    """
    import zstandard

    some = docs.where(F.length("text").between(1, SAMPLE_CHARACTERS)).select("text").limit(documents).toArrow()
    texts = some.column("text").combine_chunks()
    ids, first = with_end(*encoder(tokenizer).encode(texts))
    samples = [ids[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _compressor(raw: bytes):
    import zstandard

    shared = zstandard.ZstdCompressionDict(raw) if raw else None
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode ``text`` of every row, add the end id, and store the ids under ``path`` in ascending ``doc_id`` order.

    Rows without a ``doc_id`` come first; rows that share one follow each other; a null text is empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    raw = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(raw).hexdigest()
    spark.createDataFrame([(digest, bytearray(raw))], "dictionary string, content binary").write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(raw)

    def blocks(batches):
        encode, (press, _) = encoder(tokenizer).encode, _compressor(shared.value)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                ids, first = with_end(*encode(rows.column("text")))
                frames = [press.compress(ids[a:b].tobytes()) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                names = rows.column("doc_id").to_pylist()
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "before": before, "first_doc": names[0], "last_doc": names[-1], "n_ids": len(ids),
                    "doc_ids": names, "n_tokens": np.diff(first), "frame_ends": np.cumsum([len(f) for f in frames]),
                    "dictionary": digest, "frames": b"".join(frames)}], schema=layout)
                before += len(ids)

    layout = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
                        ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())),
                        ("frame_ends", pa.list_(pa.int64())), ("dictionary", pa.string()), ("frames", pa.binary())])
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The second key spreads rows that share a doc_id; equal rows are interchangeable.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.repartitionByRange(slices, *order).sortWithinPartitions(*order)
     .mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))


def _open_frames(spark: SparkSession, path: str, blocks: DataFrame, only: Sequence[int] | None = None) -> DataFrame:
    """Documents of the given blocks: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian)."""
    found = spark.read.parquet(f"{path}/dictionary").first()
    shared, digest = spark.sparkContext.broadcast(bytes(found["content"])), found["dictionary"]
    wanted = None if only is None else set(only)

    def documents(batches):
        _, unpress = _compressor(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != digest:
                    raise ValueError("a block was written with another dictionary")
                ends = np.array(row["frame_ends"])
                sizes = np.array(row["n_tokens"], np.int64)
                starts = row["start"] + np.cumsum(sizes) - sizes
                keep = [i for i, d in enumerate(row["doc_ids"]) if wanted is None or d in wanted]
                for at in range(0, len(keep), 1000):
                    some = keep[at:at + 1000]
                    ids = [unpress.decompress(row["frames"][ends[i - 1] if i else 0:ends[i]]) for i in some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["doc_ids"][i] for i in some], pa.int64()), pa.array(starts[some]),
                         pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return (blocks.select("start", "dictionary", "doc_ids", "n_tokens", "frame_ends", "frames")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with ``start``, the number of ids in all earlier blocks.

    A block knows the ids before it in its part, so only a table of one row per part is joined and no frame is shuffled.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return blocks.join(F.broadcast(base), "part").withColumn("start", F.col("base") + F.col("before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document with its ids and the number of ids of all documents before it."""
    return _open_frames(spark, path, _placed_blocks(spark, path))


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """Only the given documents: blocks are pruned by their id range and other frames stay closed."""
    if not doc_ids:
        return read_token_files(spark, path).limit(0)
    blocks = _placed_blocks(spark, path).where((F.col("first_doc") <= max(doc_ids)) | F.col("first_doc").isNull())
    return _open_frames(spark, path, blocks.where(F.col("last_doc") >= min(doc_ids)), doc_ids)
