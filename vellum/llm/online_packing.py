"""Pack tokenized documents into training sequences in one pass, with few open windows.

Each task keeps a fixed number of windows open.  A document goes whole into the window
that it fills best.  If it fits into none, the fullest window takes its beginning and is
emitted full, and the rest of the document goes on.  So a document is cut only where no
window has room, and memory doesn't depend on the corpus.

Windows that are still open when a task ends are merged: laid end to end over all tasks
and cut into full sequences.  What is left at the very end, less than one sequence, is cut
at powers of two, as sequences of such lengths need no padding.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.common import slices, stored, table
from vellum.llm.word_encoding import encoder

CAPACITY = 4096
END_ID = 2
OPEN_WINDOWS = 32
#: A task numbers its sequences from its own number times this.
TASK_SEQUENCES = 1 << 40
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, place long"

Piece = tuple[int, int, bytes, int]


class OpenWindows:
    """Up to ``most`` open windows of ``capacity`` tokens, found by the room they have left."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.rooms: list[tuple[int, int]] = []
        self.held: dict[int, list[Piece]] = {}
        self.opened = 0

    def add(self, doc: int, ids: bytes) -> Iterator[list[Piece]]:
        """Place a document; yields the windows that it fills."""
        size, start = len(ids) // 4, 0
        while start < size:
            left = size - start
            at = bisect_left(self.rooms, (left, -1))
            if left >= self.capacity:
                # A whole window of its own.
                yield [(doc, start, ids[4 * start:4 * (start + self.capacity)], size)]
                start += self.capacity
                continue
            if at < len(self.rooms):
                room, window = self.rooms.pop(at)
            elif len(self.rooms) < self.most:
                room, window = self.capacity, self.opened
                self.held[window] = []
                self.opened += 1
            else:
                room, window = self.rooms.pop(0)
            taken = min(left, room)
            self.held[window].append((doc, start, ids[4 * start:4 * (start + taken)], size))
            start += taken
            if taken == room:
                yield self.held.pop(window)
            else:
                insort(self.rooms, (room - taken, window))


def _place(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int, most: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(path).encode, end_id.to_bytes(4, "little")
    windows, sequence = OpenWindows(capacity, most), TaskContext.get().partitionId() * TASK_SEQUENCES

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.binary() if k == 2 else pa.int64() for k in range(7)]
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                               ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "place"])

    for batch in slices(batches, "text"):
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            for full in windows.add(doc, encode(text or "") + end):
                offset = 0
                for piece in full:
                    rows.append((*piece, sequence, offset, None))
                    offset += len(piece[2]) // 4
                sequence += 1
        if rows:
            yield batch_of(rows)
    # Pieces of windows that aren't full, by their place in the task's rest.
    rows, place = [], 0
    for piece in (piece for pieces in windows.held.values() for piece in pieces):
        rows.append((*piece, sequence, None, place))
        place += len(piece[2]) // 4
    if rows:
        yield batch_of(rows)


def merge_open(pieces: DataFrame, capacity: int) -> DataFrame:
    """Lay the ``pieces`` of open windows end to end and cut them into sequences, numbered from -1 downwards."""
    size = F.expr("length(ids) div 4")
    part = F.floor(F.col("sequence_id") / TASK_SEQUENCES)
    sizes = pieces.groupBy(part.alias("part")).agg(F.sum(size).alias("size")).toPandas().sort_values("part")  # one row for each task
    total = int(sizes["size"].sum())
    before = pieces.sparkSession.createDataFrame(list(zip(sizes["part"].tolist(), (sizes["size"].cumsum() - sizes["size"]).tolist(), strict=True)), "part long, before long")
    # The last tokens, less than a sequence, are cut into the powers of two that they add up to.
    rest = total % capacity
    cuts, at = [], total - rest
    for power in reversed(range(rest.bit_length())):
        if rest >> power & 1:
            cuts.append(at)
            at += 1 << power
    tail = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<long>")
    laid = pieces.withColumn("part", part).join(F.broadcast(before), "part").withColumn("low", F.col("before") + F.col("place")).withColumn("high", F.col("low") + size)
    borders = F.array_sort(F.array_distinct(F.concat(
        F.array("low"), F.filter(F.transform(F.sequence(F.expr(f"low div {capacity}"), F.expr(f"high div {capacity}")), lambda k: k * capacity), lambda x: (x > F.col("low")) & (x < F.col("high"))),
        F.filter(tail, lambda x: (x > F.col("low")) & (x < F.col("high"))))))
    cut = laid.withColumn("borders", borders).select("*", F.posexplode("borders").alias("k", "from")).withColumn("to", F.coalesce(F.get("borders", F.col("k") + 1), "high"))
    in_tail = F.filter(tail, lambda x: x <= F.col("from"))
    begin = F.when(F.size(in_tail) > 0, F.array_max(in_tail)).otherwise(F.expr(f"`from` div {capacity}") * capacity)
    number = F.expr(f"`from` div {capacity}") + F.greatest(F.size(in_tail) - 1, F.lit(0))
    return cut.select("doc_id", (F.col("start") + F.col("from") - F.col("low")).alias("start"),
                      F.substring("ids", (4 * (F.col("from") - F.col("low")) + 1).cast("int"), (4 * (F.col("to") - F.col("from"))).cast("int")).alias("ids"),
                      "doc_tokens", (-1 - number).cast("long").alias("sequence_id"), (F.col("from") - begin).cast("long").alias("offset"))


def pack_online(documents: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY, windows: int = OPEN_WINDOWS) -> DataFrame:
    """Tokenize and pack every row of ``documents(doc_id, text)``; ``capacity`` is a power of two.

    Returns one row for each piece of a document: ``doc_id``; ``start``, its tokens before
    the piece; ``ids`` as little-endian 32-bit integers; ``doc_tokens``, all its tokens with
    the end id; and the piece's place, ``sequence_id`` and ``offset``.  A null or empty text
    is the end id alone.  Repeated rows and a null doc_id are packed like others; other
    columns are ignored.
    """
    placed = stored(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                    .mapInArrow(lambda batches: _place(batches, tokenizer, end_id, capacity, windows), PIECES), "placed")
    return placed.where("place IS NULL").drop("place").unionByName(merge_open(placed.where("place IS NOT NULL"), capacity))


def online_packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Training sequences of the folder's documents; the ids are given by their length and CRC-32.

    ``tokenizers`` defaults to TOKENIZER_DIR.
    """
    pieces = pack_online(table(spark, folder, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", F.expr("length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
