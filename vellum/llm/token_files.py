"""Token ids on disk: each document compressed by itself with one shared dictionary.

Short documents compress badly alone.  A zstandard dictionary trained on the id
arrays of a bounded sample mends that and still lets a reader unpack a single
document.  A file is a Parquet table, which Spark can write to any store and
commits only when a task has ended well.  Its rows are blocks:

``first_id, last_id``  smallest and largest doc_id, for finding a document's block
``dictionary``         SHA-256 of the dictionary that the block needs
``doc_ids, ends, n_tokens``  for each document its id, the end of its frame in ``frames`` and its ids
``frames``             one zstandard frame for each document, of little-endian 32-bit ids

The dictionary lies beside the blocks, in the folder ``dictionary``.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.llm.common import slices, table
from vellum.llm.word_encoding import encoder
from vellum.session import scratch_path

END_ID = 1
#: The dictionary is trained on at most so many documents, the first 4,096 ids of each.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 2_000, 4_096
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 4 << 20
BLOCK = "first_id long, last_id long, dictionary string, doc_ids array<long>, ends array<long>, n_tokens array<long>, frames binary"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary, or an empty one where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _shared(dictionary: bytes) -> dict[str, zstandard.ZstdCompressionDict]:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _blocks(batches: Iterator[pa.RecordBatch], path: str, end_id: int, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1, **_shared(dictionary)).compress
    encode, end, name = encoder(path).encode, end_id.to_bytes(4, "little"), hashlib.sha256(dictionary).hexdigest()
    docs, ends, counts, frames, size = [], [], [], [], 0

    def block() -> pa.RecordBatch:
        known = [d for d in docs if d is not None]
        row = {"first_id": min(known, default=None), "last_id": max(known, default=None), "dictionary": name, "doc_ids": docs, "ends": ends, "n_tokens": counts, "frames": b"".join(frames)}
        return pa.RecordBatch.from_pylist([row], schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema({"first_id": pa.int64(), "last_id": pa.int64(), "dictionary": pa.string(), "doc_ids": longs, "ends": longs, "n_tokens": longs, "frames": pa.binary()})
    for batch in slices(batches, "text"):
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = encode(text or "") + end
            frames.append(pack(ids))
            size += len(frames[-1])
            docs.append(doc)
            ends.append(size)
            counts.append(len(ids) // 4)
            if size >= BLOCK_BYTES or len(docs) >= 50_000:
                yield block()
                docs, ends, counts, frames, size = [], [], [], [], 0
    if docs:
        yield block()


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every row of ``documents(doc_id, text)`` and write it to ``folder`` in ascending doc_id order.

    File ``part`` holds the blocks of one range of ids; a later file holds larger
    ids.  A null or empty text is the end id alone.  Documents without an id come
    first; repeated ids are all kept, in the order of their texts.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Picked by a hash, so that the sample has documents from all over the table.
    sample = (texts.select("doc_id", F.substring("text", 1, 4 * SAMPLE_IDS).alias("text")).where("length(text) > 0")
              .orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS).select("text"))
    encode = encoder(tokenizer).encode
    dictionary = train_dictionary([encode(text)[:4 * SAMPLE_IDS] for (text,) in sample.toLocalIterator()])
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), dictionary)], "name string, content binary").write.parquet(os.path.join(folder, "dictionary"))
    sent = spark.sparkContext.broadcast(dictionary)
    (texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
     .mapInArrow(lambda batches: _blocks(batches, tokenizer, end_id, sent.value), BLOCK)
     .withColumn("part", F.spark_partition_id()).withColumn("block", F.monotonically_increasing_id())
     .write.option("compression", "none").parquet(os.path.join(folder, "blocks")))


def _documents(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            name, frames = batch.column("dictionary")[k].as_py(), memoryview(batch.column("frames")[k].as_buffer())
            ends, counts = batch.column("ends")[k].as_py(), batch.column("n_tokens")[k].as_py()
            unpack = zstandard.ZstdDecompressor(**_shared(dictionaries[name])).decompress
            ids = [unpack(frames[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
            if [len(x) // 4 for x in ids] != counts:
                raise ValueError("a block's documents differ from its index")
            before, starts = 0, []
            for n in counts:
                starts.append(before)
                before += n
            block = batch.column("block")[k].as_py()
            yield pa.record_batch({"block": pa.array([block] * len(ids), pa.int64()), "doc_id": batch.column("doc_ids")[k].values, "before": pa.array(starts, pa.int64()),
                                   "n_tokens": pa.array(counts, pa.int64()), "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())})


def read_token_files(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """``block, doc_id, before, n_tokens, ids_crc32, ids`` of all documents, or of one.

    ``before`` counts the ids of the block's earlier documents.  For one document,
    only blocks whose range of ids holds it are read.
    """
    blocks = spark.read.parquet(os.path.join(folder, "blocks"))
    if doc_id is not None:
        blocks = blocks.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    dictionaries = {r["name"]: bytes(r["content"]) for r in spark.read.parquet(os.path.join(folder, "dictionary")).collect()}
    rows = (blocks.select("block", "dictionary", "doc_ids", "ends", "n_tokens", "frames")
            .mapInArrow(lambda batches: _documents(batches, dictionaries), "block long, doc_id long, before long, n_tokens long, ids_crc32 long, ids binary"))
    return rows if doc_id is None else rows.where(F.col("doc_id") == doc_id)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files; ``start`` counts the ids of all documents before it."""
    blocks = spark.read.parquet(os.path.join(folder, "blocks")).select("part", "block", F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)").alias("n"))
    # Sums by file first: the window over all files has one row for each.
    files = blocks.groupBy("part").agg(F.sum("n").alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("of_file"))
    own = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    starts = blocks.withColumn("in_file", own).join(files, "part").select("block", (F.col("of_file") + F.col("in_file")).alias("of_block"))
    return (read_token_files(spark, folder).drop("ids").join(starts, "block")
            .select("doc_id", (F.col("of_block") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def token_files_of_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token files of the folder's documents and return the index that is read back from them."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    to = scratch_path(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), to, path)
    return token_index(spark, to)
