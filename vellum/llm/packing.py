"""Pack tokenized documents into fixed-length training sequences: dominance reduction, then best fit.

Only the length of a piece matters for the packing, so the instance is the count
of pieces of each length: a table of at most ``capacity`` rows, however large the
corpus is.  The packing is worked out on these counts and gives patterns (the
lengths that fill one sequence) with their numbers of uses; every piece then
finds its place by its number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.llm.common import slices, stored, table
from vellum.llm.word_encoding import encoder

CAPACITY = 1024
END_ID = 2


def _pieces(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(path).encode, end_id.to_bytes(4, "little")
    for batch in slices(batches, "text"):
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = encode(text or "") + end
            n = len(ids) // 4
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
            rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
        yield pa.record_batch([pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(zip(*rows, strict=True))],
                              ["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(documents: DataFrame, path: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: documents longer than ``capacity`` are cut, the first piece being the short one."""
    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(lambda batches: _pieces(batches, path, end_id, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long"))


class _Stock:
    """Pieces left, by length."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {size: n for size, n in counts.items() if n}
        self.sizes = sorted(self.counts)

    def take(self, pattern: tuple[int, ...], times: int) -> None:
        for size, each in Counter(pattern).items():
            self.counts[size] -= each * times
            if not self.counts[size]:
                self.sizes.remove(size)

    def fits(self, pattern: tuple[int, ...]) -> int:
        """How often the pieces of ``pattern`` are left."""
        return min(self.counts.get(size, 0) // each for size, each in Counter(pattern).items())

    def largest(self, room: int, beside: tuple[int, ...] = ()) -> int:
        """The largest length up to ``room`` that is left besides those taken, or 0."""
        at = bisect_right(self.sizes, room) - 1
        while at >= 0 and self.counts[self.sizes[at]] <= beside.count(self.sizes[at]):
            at -= 1
        return self.sizes[at] if at >= 0 else 0

    def smallest(self, n: int, beside: int) -> int:
        """The sum of the ``n`` smallest pieces besides one of length ``beside``."""
        found: list[int] = []
        for size in self.sizes:
            found += [size] * min(n, self.counts[size] - (size == beside))
            if len(found) >= n:
                return sum(found[:n])
        return 1 << 62

    def lesser_of_pair(self, room: int, beside: int) -> int:
        """The largest piece that fits into ``room`` together with one at least as large."""
        above = 1 << 62
        for size in reversed(self.sizes):
            n = self.counts[size] - (size == beside)
            if n and size + (size if n > 1 else above) <= room:
                return size
            above = size if n else above
        return 0


def reduce_by_dominance(stock: _Stock, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix sequences that some optimal packing has, and take their pieces out of ``stock``.

    A set of pieces dominates another if each piece of the other can be put where
    one of the first was.  A piece is fixed with a set that dominates all others
    that hold it:

    * alone, if nothing fits beside it;
    * with its largest partner, if that fills the sequence or no two fit;
    * with its largest partner and the largest piece beside both, if no three fit
      and no pair has a larger second piece.

    This stays true while pieces are taken out, so a pattern is fixed as often as
    its pieces are left.
    """
    fixed = []
    for size in reversed(list(stock.sizes)):
        while stock.counts[size]:
            room = capacity - size
            partner = stock.largest(room, (size,))
            if not partner:
                pattern: tuple[int, ...] = (size,)
            elif partner == room or stock.smallest(2, size) > room:
                pattern = (size, partner)
            elif (third := stock.largest(room - partner, (size, partner))) and stock.smallest(3, size) > room and stock.lesser_of_pair(room, size) <= third:
                pattern = (size, partner, third)
            else:
                break
            times = stock.fits(pattern)
            stock.take(pattern, times)
            fixed.append((pattern, times))
    return fixed


def best_fit(stock: _Stock, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit by decreasing length on counts: the largest piece opens a sequence, and
    each next piece is the largest that still fits."""
    packed = []
    while stock.sizes:
        pattern: tuple[int, ...] = (stock.sizes[-1],)
        while partner := stock.largest(capacity - sum(pattern), pattern):
            pattern += (partner,)
        times = stock.fits(pattern)
        stock.take(pattern, times)
        packed.append((pattern, times))
    return packed


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths of one sequence, number of such sequences)`` that use up ``counts``."""
    stock = _Stock(counts)
    return reduce_by_dominance(stock, capacity) + best_fit(stock, capacity)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(length, ...)``, each length from 1 to ``capacity``.

    Pieces of one length are interchangeable.  They are numbered by partition
    offsets, so a length that a third of all pieces have needs no task of its own.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn("spread", F.monotonically_increasing_id()).withColumn("part", F.shiftright("spread", 33)), "pieces")
    counted = pieces.groupBy("length").count().toPandas()  # at most one row per length
    plan = plan_packing(dict(zip(counted["length"].tolist(), counted["count"].tolist(), strict=True)), capacity)
    # A slot: from `rank` on, pieces of this length go to sequences `first`, `first` + 1, ...
    slots, used, sequence = [], Counter(), 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            slots.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    by_length = spark.createDataFrame(slots or [(0, 0, 0, 0, 0)], "length long, low long, high long, first long, offset long")
    by_length = by_length.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("low", "high", "first", "offset"))).alias("slots"))
    before = (pieces.groupBy("length", "part").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).drop("count"))
    ranked = (pieces.withColumn("own", F.row_number().over(Window.partitionBy("length", "part").orderBy("spread")) - 1)
              .join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("own")))
    placed = ranked.join(F.broadcast(by_length), "length").withColumn("slot", F.expr("filter(slots, s -> s.low <= rank AND rank < s.high)[0]"))
    return (placed.withColumn("sequence_id", F.expr("slot.first + rank - slot.low")).withColumn("offset", F.col("slot.offset"))
            .drop("spread", "part", "own", "before", "rank", "slots", "slot"))


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack every row of ``documents(doc_id, text)``.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  A
    null or empty text is the end id alone.  Repeated rows and a null doc_id are
    packed like others; other columns are ignored.
    """
    packed = pack(token_pieces(documents, tokenizer, end_id, capacity), capacity)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Training sequences of the folder's documents; ``tokenizers`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, folder, "documents"), path)
