"""Remove lines that repeat across documents, also with small changes.

Lines are compared by their sets of character n-grams.  Short lines take 4 characters, so
that a line of 40 stays alike when one of them changes.  Long lines take 7, as those of
one language have many short n-grams in common anyway; with 7, a line of 128 characters
stays alike when a word changes.  Signatures of minimum
hashes put alike lines under common keys, the exact Jaccard similarity decides, and of each
connected group of lines only the first one stays: the one in the document with the
smallest id, and there the first.  Lines that are only half alike meet often, so sketches of
their sets rule out most such pairs first, and never a pair that is alike.  Spaces, tabs and carriage returns around a line don't
count, and blank lines always stay.

A signature takes one hash of each shingle: the hash picks a slot and competes for
its minimum.  Slots that stay empty borrow from the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.common import LOWER, discard, mix, powers, slices, stored, table, text_bytes
from vellum.llm.components import linked_components

#: Characters in a shingle of two lines; the longer ones count if both lines have at least LONG characters.
WIDTH, LONG_WIDTH, LONG = 4, 7, 128
#: Lines link from this similarity (in percent) on.  Bands find nine of ten pairs near the
#: threshold with 20 to 40 characters, 97 of 100 with 40 to 80, and 99 of 100 longer ones.
PERCENT = 80
BANDS, BAND_SLOTS = 9, 5
SLICE = 1 << 18
FILTER_BITS = 1 << 23
#: A sketch of a line's shingles has two to the power of so many words of 64 bits.
SKETCH_BITS = 3


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]]:
    """Characters of each line, and a function that hashes the shingles of some of them.

    It takes rows and the width of their shingles, and returns for each shingle the
    place of its row among those and a hash.  A line shorter than a shingle is one shingle.
    """
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LOWER[data] * up[:len(data)], out=total[1:])
    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    ends = np.searchsorted(chars, offsets)
    size = np.diff(ends)

    def hashed(row: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = np.maximum(size[row] - width + 1, 1)
        line = np.repeat(np.arange(len(row)), count)
        first = np.arange(len(line)) + np.repeat(ends[:-1][row] - np.cumsum(count) + count, count)
        a, b = chars[first], chars[np.minimum(first + np.repeat(width, count), np.repeat(ends[1:][row], count))]
        return line, mix((total[b] - total[a]) * down[a])

    return size, hashed


def _kinds(size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and widths: a line that may meet shorter and longer ones takes shingles of each kind."""
    short, long = np.flatnonzero(size * percent < 100 * (LONG + WIDTH)), np.flatnonzero(size >= LONG)
    return np.concatenate([short, long]), np.repeat([WIDTH, LONG_WIDTH], [len(short), len(long)])


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.diff(values, prepend=~values[:1])) if len(values) else np.zeros(0, np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], percent: int = PERCENT) -> Iterator[pa.RecordBatch]:
    slots = BANDS * BAND_SLOTS
    once = (batch.take(pa.array(np.unique(batch.column("node").to_numpy(), return_index=True)[1])) for batch in batches)
    for batch in slices(once, "line", SLICE):
        size, hashed = _shingles(*text_bytes(batch.column("line")))
        row, width = _kinds(size, percent)
        line, hashes = hashed(row, width)
        low = np.uint64(32)
        order = (line.astype(np.uint64) << np.uint64(38)) | ((hashes >> low) * np.uint64(slots) >> low << low) | (hashes & np.uint64(0xFFFFFFFF))
        order.sort()
        slot = order >> low
        least = _starts(slot)
        values = np.zeros((len(row), slots), np.uint64)
        values[(slot[least] >> np.uint64(6)).astype(np.int64), (slot[least] & np.uint64(63)).astype(np.int64)] = (order[least] & np.uint64(0xFFFFFFFF)) + np.uint64(1)
        while len(gaps := np.flatnonzero((values == 0).any(1))):
            part = values[gaps]
            following = np.roll(part, -1, axis=1)
            values[gaps] = np.where((part == 0) & (following > 0), following + np.uint64(1 << 33), part)
        keys = width[:, None].astype(np.uint64) * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)
        # The slots of a band lie apart, so that a borrowed value doesn't count twice in it.
        for k in range(BAND_SLOTS):
            keys = mix(keys * np.uint64(31) + values[:, k * BANDS:(k + 1) * BANDS])
        # The last bit of a key tells the kind of its shingles.
        keys = keys >> np.uint64(1) << np.uint64(1) | (width == LONG_WIDTH).astype(np.uint64)[:, None]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(row)), lists], ["node", "keys"])


def _sketches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """For each line and kind of shingles their number and a sketch: each different shingle flips one bit.

    Two sketches differ in at most as many bits as the two sets have shingles of their own.
    """
    for batch in slices(batches, "line", SLICE):
        size, hashed = _shingles(*text_bytes(batch.column("line")))
        row, width = _kinds(size, percent)
        line, hashes = hashed(row, width)
        order = (line.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))
        order.sort()
        order = order[_starts(order)]
        n = np.bincount((order >> np.uint64(40)).astype(np.int64), minlength=len(row))
        # The upper bits of a hash choose the word, the last ones the bit in it.
        word = order >> np.uint64(40 - SKETCH_BITS)
        words, at = np.zeros(len(row) << SKETCH_BITS, np.uint64), _starts(word)
        words[word[at].astype(np.int64)] = np.bitwise_xor.reduceat(np.uint64(1) << (order & np.uint64(63)), at)
        # Two long lines are compared by long shingles.  If those are alike, then the short ones differ in
        # no more places than them and six at the ends.
        both = (width == WIDTH) & (size[row] >= LONG)
        room = np.where(both, size[row] + 3 * (100 + percent) // max(100 - percent, 1), n)
        yield pa.record_batch({"node": batch.column("node").take(pa.array(row)), "kind": pa.array((width == LONG_WIDTH).astype(np.int64)),
                               "n": pa.array(n, pa.int32()), "room": pa.array(room, pa.int32()),
                               **{f"bits{k}": pa.array(words[k::1 << SKETCH_BITS].view(np.int64)) for k in range(1 << SKETCH_BITS)}})


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "x", SLICE):
        (x_size, x), (y_size, y) = (_shingles(*text_bytes(batch.column(c))) for c in ("x", "y"))
        width = np.where(np.minimum(x_size, y_size) < LONG, WIDTH, LONG_WIDTH)
        row = np.arange(batch.num_rows)
        free = np.uint64(64 - batch.num_rows.bit_length())
        sets = []
        for hashed in (x, y):
            pair, hashes = hashed(row, width)
            own = (pair.astype(np.uint64) << free) | (hashes >> (np.uint64(64) - free))
            own.sort()
            sets.append(own[_starts(own)])
        every = np.concatenate(sets)
        every.sort(kind="stable")
        both = np.bincount((every[1:][every[1:] == every[:-1]] >> free).astype(np.int64), minlength=batch.num_rows)
        kept = pa.array(100 * both >= percent * (np.bincount((every >> free).astype(np.int64), minlength=batch.num_rows) - both))
        yield pa.record_batch({"a": batch.column("a").filter(kept), "b": batch.column("b").filter(kept)})


def _of_nodes(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose node is in ``nodes``, and few others.

    A bitmap of fixed size holds the nodes, so that other lines don't travel.
    """
    bit = F.pmod("node", F.lit(FILTER_BITS))
    words = (nodes.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("bits")))
    return (lines.select("node", "line").withColumn("bit", bit).withColumn("word", F.shiftright("bit", 6)).join(F.broadcast(words), "word")
            .where(F.expr("(shiftrightunsigned(bits, CAST(bit & 63 AS INT)) & 1) = 1")).select("node", "line"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist(), strict=True):
            if gone:
                gone = set(gone)
                text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
            texts.append(text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["gone"])


def remove_repeated_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``documents`` with the lines that repeat removed from ``text``, and ``n_lines`` and ``n_removed``.

    All rows stay, those without lines of their own with an empty text.  A null
    text stays null.  Rows with the same doc_id and text count as one document,
    so a repeated row keeps what the first one keeps; a null doc_id comes last.
    """
    own = F.xxhash64("doc_id", "text")
    split = (documents.select(own.alias("own"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), F.split("text", "\n").alias("lines"))
             .select("own", "doc_id", F.posexplode("lines").alias("line_no", "line")).withColumn("line", F.trim("line")))
    # Trimming other characters than spaces is slow, and few lines need it.
    other = F.col("line").startswith("\t") | F.col("line").startswith("\r") | F.col("line").endswith("\t") | F.col("line").endswith("\r")
    lines = (split.withColumn("line", F.when(other, F.trim("line", F.lit(" \t\r"))).otherwise(F.col("line"))).where("line <> ''")
             .withColumn("node", F.xxhash64(F.lower("line"))))
    places = stored(lines.select("own", "doc_id", "line_no", "node"), "lines")
    first = F.min(F.struct("doc_id", "own", "line_no")).alias("first")
    different = stored(places.groupBy("node").agg(first, F.count("*").alias("copies")), "different-lines")
    signatures = stored(lines.select("node", "line").mapInArrow(lambda batches: _signatures(batches, percent), "node long, keys array<long>"), "signatures")
    # Dealt by key once, for both the grouping and the join.
    keys = signatures.select("node", F.explode("keys").alias("key")).repartition("key")
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high").select("key")
    under = stored(keys.join(shared.hint("shuffle_hash"), "key", "left_semi").distinct(), "shared-keys")
    discard(signatures)
    texts = stored(_of_nodes(lines, under).groupBy("node").agg(F.min(F.lower("line")).alias("line")), "line-texts")
    sketches = texts.mapInArrow(lambda batches: _sketches(batches, percent), ", ".join(["node long, kind long, n int, room int", *(f"bits{k} long" for k in range(1 << SKETCH_BITS))]))
    postings = stored(under.withColumn("kind", F.expr("key & 1")).join(sketches, ["node", "kind"]).drop("kind").withColumn("weight", F.lit(1).cast("long")), "line-keys")
    discard(under)

    def verify(pairs: DataFrame) -> DataFrame:
        own = _of_nodes(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")))
        return (pairs.join(own.toDF("a", "x"), "a").join(own.toDF("b", "y"), "b").select("a", "b", "x", "y")
                .mapInArrow(lambda batches: _alike(batches, percent), "a long, b long"))

    # Alike sets differ in few shingles, and so in their sizes and in the bits of their sketches.
    unlike = " + ".join(f"bit_count(bits{k} ^ bits{k}2)" for k in range(1 << SKETCH_BITS))
    may_link = f"100 * least(n, n2) + 100 >= {percent} * greatest(n, n2) AND {100 + percent} * ({unlike}) <= {100 - percent} * (room + room2)"
    groups = linked_components(postings, may_link, verify)
    discard(texts)
    discard(postings)
    named = different.join(groups, "node", "left").withColumn("line_group", F.coalesce("component", "node"))
    keepers = named.where("component IS NOT NULL").groupBy("line_group").agg(F.min("first").alias("keeper"))
    repeated = (named.where("component IS NOT NULL OR copies > 1").join(keepers, "line_group", "left")
                .select("node", F.coalesce("keeper", "first").alias("keeper")))
    gone = (places.select("node", "own", "doc_id", "line_no").join(repeated, "node").where(F.struct("doc_id", "own", "line_no") != F.col("keeper"))
            .groupBy("own").agg(F.collect_set("line_no").alias("gone")))
    kept = [c for c in documents.columns if c not in ("own", "gone", "n_lines", "n_removed")]
    marked = (documents.select(*kept, own.alias("own")).withColumn("text", F.col("text").cast("string")).join(gone.hint("shuffle_hash"), "own", "left").drop("own")
              .withColumn("n_lines", F.coalesce(F.size(F.split("text", "\n")), F.lit(0))).withColumn("n_removed", F.coalesce(F.size("gone"), F.lit(0))))
    marked = marked.withColumn("n_lines", F.greatest("n_lines", F.lit(0))).withColumn("n_removed", F.greatest("n_removed", F.lit(0)))
    return marked.mapInArrow(_without, marked.drop("gone").schema)


def lines_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder without the lines that stand elsewhere before."""
    return remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
