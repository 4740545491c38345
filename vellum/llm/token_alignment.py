"""Align two tokenizers over a corpus, and count which of their tokens meet.

Both tokenizers cut the same bytes.  Where tokens of both end at one byte, a group
ends; tokens of one group are linked.  How many documents link a pair of ids says how
well the two ids translate into each other.

The counts live in dense vectors without stored keys.  A minimal perfect hash function
of the different pairs gives each pair its own place in a vector; tasks fill vectors,
which are summed in a tree.  An unknown pair would get some place too, so each place
keeps its pair for comparison.  A second pass aligns the documents again and looks
their pairs up.

A single space between two other characters is a border for both tokenizers, so texts
fall apart into words, and each Python worker aligns a word once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.common import mix, slices, stored, table
from vellum.llm.word_encoding import BYTE_CHARS, VISIBLE

BORDER = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level models cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words kept by each Python worker; beyond that it starts anew.
MOST_WORDS = 400_000
#: Pairs of one hash function, and of all functions that a task holds at a time.
SHARD_PAIRS, BLOCK_PAIRS = 1 << 16, 1 << 22
#: So many tasks, and then so many vectors, are summed into one vector.
BRANCHES = 32
#: Pairs that a task counts before it merges equal ones.
OPEN_PAIRS = 1 << 22
#: A pair is one number: the first id times this, plus the second id.
STRIDE = 1 << 20


class ByteModel:
    """A byte-level BPE file: ids of many words at once, and the bytes of each id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        values = {chr(b): b for b in VISIBLE} | {chr(c): b for b, c in BYTE_CHARS.items()}
        spelled = {token: bytes(values[c] for c in token) for token in model["vocab"] if all(c in values for c in token)}
        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        order = [token for token in spelled if len(token) == 1] + merged
        self.ids = np.array([model["vocab"][token] for token in order])
        self.sizes = np.array([len(spelled[token]) for token in order])
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks={spelled[t]: k for k, t in enumerate(order)}, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.int64)


class PieceModel:
    """A SentencePiece file: ids of many words at once, and the bytes of each id."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spelled = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]
        self.sizes = np.array([len(b) for b in self.spelled])


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each span, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - starts, counts)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, each with the sum of its numbers."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


class PairFunction:
    """A minimal perfect hash function: each of ``size`` known pairs has its own place below ``size``.

    On each level the open pairs are hashed into a row of bits.  A pair that meets no other
    sets its bit and is placed; the others try the next level.
    """

    def __init__(self, size: int, levels: list[bytes]):
        self.levels, self.first = [], [0]
        for packed in levels:
            self.levels.append(np.unpackbits(np.frombuffer(packed, np.uint8), count=2 * (size - self.first[-1])).astype(bool))
            self.first.append(self.first[-1] + int(self.levels[-1].sum()))
        self.before = [np.cumsum(bits, dtype=np.int32) - 1 for bits in self.levels]

    @staticmethod
    def hashed(pairs: np.ndarray, level: int, width: int) -> np.ndarray:
        return (mix(pairs.astype(np.uint64) + np.uint64(level << 48)) % np.uint64(width)).astype(np.int64)

    @classmethod
    def levels_of(cls, pairs: np.ndarray) -> list[bytes]:
        """The rows of bits for different ``pairs``."""
        levels = []
        while len(pairs):
            at = cls.hashed(pairs, len(levels), 2 * len(pairs))
            alone = np.bincount(at, minlength=2 * len(pairs)) == 1
            levels.append(np.packbits(alone).tobytes())
            pairs = pairs[~alone[at]]
        return levels

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The place of each pair; one that isn't known has any place, or -1."""
        out, left = np.full(len(pairs), -1), np.arange(len(pairs))
        for k, bits in enumerate(self.levels):
            at = self.hashed(pairs[left], k, len(bits))
            hit = bits[at]
            out[left[hit]] = self.first[k] + self.before[k][at[hit]]
            left = left[~hit]
        return out


class PairCounts:
    """Counts of a block of pairs: the functions of some shards with their vectors."""

    def __init__(self, shards: int, block: list[tuple[int, list[bytes], bytes, bytes]], highest: np.ndarray):
        self.shards, self.highest = shards, highest
        self.tables = {}
        for shard, levels, pairs, n in block:
            own = np.frombuffer(pairs, np.int64)
            self.tables[shard] = PairFunction(len(own), levels), own, np.frombuffer(n, np.int64)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair, and whether it's the highest one of its first id (0 for pairs of other blocks)."""
        n = np.zeros(len(pairs), np.int64)
        order = np.argsort(pairs % self.shards, kind="stable")
        shard, first = np.unique((pairs % self.shards)[order], return_index=True)
        for k, rows in zip(shard.tolist(), np.split(order, first[1:]), strict=True) if len(pairs) else ():
            if k in self.tables:
                function, known, counts = self.tables[k]
                at = function.find(pairs[rows])
                n[rows] = np.where((at >= 0) & (known[at] == pairs[rows]), counts[at], 0)
        return n, (n > 0) & (n == self.highest[pairs // STRIDE])


class Words:
    """The alignments of words.  Word ``k`` has row ``k`` of ``totals`` and ``pairs[starts[k]:starts[k + 1]]``."""

    def __init__(self, first: str, second: str, counts: PairCounts | None = None):
        self.first, self.second, self.counts = ByteModel(first), PieceModel(second), counts
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.texts: list[str] = []
        #: For each word: tokens of both kinds, groups, links, links with the highest count, sum of counts; -1 first where it can't be aligned.
        self.totals = np.zeros((0, 6), np.int64)
        self.pairs, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def find(self, words: list[str]) -> np.ndarray:
        """The row of each word; new words are aligned first."""
        new = [w for w in dict.fromkeys(words) if w not in self.rows]
        if new:
            ids = self.second.model.encode(new, num_threads=1)
            spelled = self.second.spelled
            good = [b"".join([spelled[k] for k in own]) == b" " + w.encode() for w, own in zip(new, ids, strict=True)]
            # White space at the end of a word would join the next word's.
            inner = [g and w == w.strip() for w, g in zip(new, good, strict=True)]
            self._align([w for w, i in zip(new, inner, strict=True) if i], [own for own, i in zip(ids, inner, strict=True) if i])
            for w, own, g, i in zip(new, ids, good, inner, strict=True):
                if g and not i:
                    self._align([w], [own])
                elif not g:
                    self._add([w], [""], np.full((1, 6), -1), np.zeros(0, np.int64), np.zeros(1, np.int64))
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def _align(self, words: list[str], ids: list[list[int]]) -> None:
        if not words:
            return
        a = self.first.encode(" " + " ".join(words))
        b = np.fromiter(chain.from_iterable(ids), np.int64)
        word_end = np.cumsum([len(w.encode()) + 1 for w in words])
        a_end, b_end = np.cumsum(self.first.sizes[a]), np.cumsum(self.second.sizes[b])
        a = self.first.ids[a]
        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group, owner = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end), np.searchsorted(word_end, ends)
        # Equal ids of one group count together, so that a long repetition makes few pairs.
        a_key, a_n = _summed(a_group * STRIDE + a, np.ones(len(a), np.int64))
        b_key, b_n = _summed(b_group * STRIDE + b, np.ones(len(b), np.int64))
        group = a_key // STRIDE
        partners = np.bincount(b_key // STRIDE, minlength=len(ends))
        other = _spans((np.cumsum(partners) - partners)[group], partners[group])
        links = np.repeat(a_n, partners[group]) * b_n[other]
        pairs = np.repeat(a_key % STRIDE, partners[group]) * STRIDE + b_key[other] % STRIDE
        word = np.repeat(owner[group], partners[group])
        order = np.lexsort((pairs, word))
        word, pairs = word[order], pairs[order]
        new = np.flatnonzero((np.diff(word, prepend=-1) != 0) | (np.diff(pairs, prepend=-1) != 0))
        links, word, pairs = np.add.reduceat(links[order], new), word[new], pairs[new]
        totals = np.zeros((len(words), 6), np.int64)
        totals[:, 0] = np.bincount(owner[a_group], minlength=len(words))
        totals[:, 1] = np.bincount(owner[b_group], minlength=len(words))
        totals[:, 2] = np.bincount(owner, minlength=len(words))
        np.add.at(totals[:, 3], word, links)
        texts = []
        if self.counts:
            n, highest = self.counts.find(pairs)
            np.add.at(totals[:, 4], word, links * highest)
            np.add.at(totals[:, 5], word, links * n)
            # The ids in the order of their groups, each with the mark that follows it.
            place = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
            mark = np.concatenate([np.append(np.diff(a_group) != 0, True) * 1,
                                   np.append(np.diff(b_group) != 0, True) * (2 + np.isin(ends[b_group], word_end))])
            texts = "".join([f"{k}{',|;/'[m]}" for k, m in zip(np.concatenate([a, b])[place].tolist(), mark[place].tolist(), strict=True)]).split("/")[:-1]
        self._add(words, texts, totals, pairs, np.bincount(word, minlength=len(words)))

    def _add(self, words: list[str], texts: list[str], totals: np.ndarray, pairs: np.ndarray, counts: np.ndarray) -> None:
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words)), strict=True))
        self.texts += texts
        self.totals = np.concatenate([self.totals, totals])
        self.pairs = np.concatenate([self.pairs, pairs])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def of_texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(text, word)`` by number, for all words of all texts that can be aligned."""
        if len(self.rows) > MOST_WORDS:
            self.clear()
        split = [BORDER.split(text) if text else [] for text in column.to_pylist()]
        text = np.repeat(np.arange(len(split)), list(map(len, split)))
        word = self.find(list(chain.from_iterable(split)))
        good = np.bincount(text, self.totals[word, 0] < 0, len(split)) == 0
        return text[good[text]], word[good[text]]


@lru_cache(maxsize=1)
def _words(first: str, second: str) -> Words:
    return Words(first, second)


def _count_pairs(batches: Iterator[pa.RecordBatch], first: str, second: str) -> Iterator[pa.RecordBatch]:
    """In how many of the task's documents each pair is linked."""
    words, part = _words(first, second), TaskContext.get().partitionId()
    pairs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rows() -> Iterator[pa.RecordBatch]:
        for at in range(0, len(pairs), 1 << 18):
            own = pa.array(pairs[at:at + (1 << 18)])
            yield pa.record_batch({"part": pa.array(np.full(len(own), part)), "pair": own, "n": pa.array(n[at:at + (1 << 18)])})

    for batch in slices(batches, "text"):
        text, word = words.of_texts(batch.column("text"))
        once = np.unique(text << 32 | word)
        text, word = once >> 32, once & 0xFFFFFFFF
        size = words.starts[word + 1] - words.starts[word]
        found, text = words.pairs[_spans(words.starts[word], size)], np.repeat(text, size)
        order = np.lexsort((text, found))
        found, text = found[order], text[order]
        found = found[(np.diff(found, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)]
        pairs, n = _summed(np.concatenate([pairs, found]), np.concatenate([n, np.ones(len(found), np.int64)]))
        if len(pairs) > OPEN_PAIRS:
            yield from rows()
            pairs, n = pairs[:0], n[:0]
    yield from rows()


def _make_function(group: pa.Table) -> pa.Table:
    """A shard's hash function, and its pairs in the order of their places."""
    pairs = group.column("pair").to_numpy()
    levels = PairFunction.levels_of(pairs)
    ordered = np.empty_like(pairs)
    ordered[PairFunction(len(pairs), levels).find(pairs)] = pairs
    return pa.table({"shard": group.column("shard")[:1], "levels": pa.array([levels], pa.list_(pa.binary())), "pairs": pa.array([ordered.tobytes()], pa.binary())})


def _fill(counted: pa.Table, function: pa.Table) -> pa.Table:
    """A vector with the counts of some tasks for one shard."""
    size = len(function.column("pairs")[0].as_py()) // 8
    vector = np.zeros(size, np.int64)
    if counted.num_rows:
        np.add.at(vector, PairFunction(size, function.column("levels")[0].as_py()).find(counted.column("pair").to_numpy()), counted.column("n").to_numpy())
    return pa.table({"shard": function.column("shard"), "branch": function.column("branch"), "n": pa.array([vector.tobytes()], pa.binary())})


def _add_vectors(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v.as_py(), np.int64) for v in group.column("n"))
    return pa.table({"shard": group.column("shard")[:1], "branch": group.column("branch")[:1], "n": pa.array([total.tobytes()], pa.binary())})


def _highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pairs, n in zip(batch.column("pairs"), batch.column("n"), strict=True):
            first, n = np.frombuffer(pairs.as_py(), np.int64) // STRIDE, np.frombuffer(n.as_py(), np.int64)
            top = np.zeros(first.max() + 1, np.int64)
            np.maximum.at(top, first, n)
            own = np.flatnonzero(top)
            yield pa.record_batch({"id": pa.array(own), "n": pa.array(top[own])})


def count_pairs(documents: DataFrame, first: str, second: str) -> tuple[int, DataFrame]:
    """In how many of ``documents(text)`` each pair of ids is linked.

    Returns the number of shards and ``shard, levels, pairs, n``: the hash function of each
    shard with its pairs and their counts as vectors of 64-bit integers.
    """
    counted = stored(documents.select(F.col("text").cast("string")).mapInArrow(lambda batches: _count_pairs(batches, first, second), "part long, pair long, n long"), "token-pairs")
    size = counted.agg(F.approx_count_distinct("pair").alias("pairs"), F.max("part").alias("part")).first()
    shards = size["pairs"] // SHARD_PAIRS | 1
    branches = (size["part"] or 0) // BRANCHES + 1
    counted = counted.withColumn("shard", F.col("pair") % shards).withColumn("branch", F.col("part") % branches)
    functions = stored(counted.select("shard", "pair").distinct().groupBy("shard").applyInArrow(_make_function, "shard long, levels array<binary>, pairs binary"), "pair-functions")
    vectors = (counted.groupBy("shard", "branch").cogroup(functions.withColumn("branch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(branches - 1).cast("long")))).groupBy("shard", "branch"))
               .applyInArrow(_fill, "shard long, branch long, n binary"))
    while branches > 1:
        branches = (branches - 1) // BRANCHES + 1
        vectors = vectors.withColumn("branch", F.col("branch") % branches).groupBy("shard", "branch").applyInArrow(_add_vectors, "shard long, branch long, n binary")
    return shards, stored(functions.join(vectors.drop("branch"), "shard"), "pair-counts")


def _look_up(batches: Iterator[pa.RecordBatch], first: str, second: str, counts: PairCounts, again: bool) -> Iterator[pa.RecordBatch]:
    words = Words(first, second, counts)
    for batch in slices(batches, "text"):
        text, word = words.of_texts(batch.column("text"))
        totals = np.zeros((batch.num_rows, 6), np.int64)
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        if len(starts):
            totals[text[starts]] = np.add.reduceat(words.totals[word], starts)
        if again:
            for k, name in ((4, "n_best"), (5, "count_sum")):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(batch.column(name).to_numpy() + totals[:, k]))
            yield batch
            continue
        groups = [""] * batch.num_rows
        for at, own in zip(text[starts].tolist(), np.split(word, starts[1:]), strict=True) if len(starts) else ():
            groups[at] = ";".join([words.texts[k] for k in own.tolist()])
        named = {name: pa.array(totals[:, k]) for k, name in enumerate(TOTALS)}
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": batch.column("text"), **named, "groups": pa.array(groups, pa.string())})


TOTALS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def align_documents(documents: DataFrame, first: str, second: str) -> DataFrame:
    """Align the tokens of ``first``, a byte-level BPE file, and ``second``, a SentencePiece file, in ``documents(doc_id, text)``.

    Returns for each row ``doc_id``; the number of tokens of both, ``n_a`` and ``n_b``; of
    ``n_groups`` and ``n_links``; of links whose pair has the highest count of its first id,
    ``n_best``; the sum of all links' counts, ``count_sum``; and ``groups``, the ids of each
    group like ``a1,a2|b1;a3|b2,b3``.  A text that is null, empty or not written by its pieces
    in full has no tokens: zeros and ''.  Each row counts as a document, also if repeated.
    Other columns are ignored.

    The counts are looked up in blocks of bounded size, mostly one.  Further blocks align
    the documents again and add to the sums.
    """
    spark = documents.sparkSession
    shards, counts = count_pairs(documents, first, second)
    top = counts.mapInArrow(_highest, "id long, n long").groupBy("id").agg(F.max("n").alias("n")).collect()  # at most the first vocabulary
    highest = np.zeros(max((r["id"] for r in top), default=0) + 1, np.int64)
    for r in top:
        highest[r["id"]] = r["n"]
    step = max(1, BLOCK_PAIRS // SHARD_PAIRS)
    out = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = f"doc_id long, text string, {', '.join(f'{name} long' for name in TOTALS)}, groups string"
    for at in range(0, shards, step):
        block = [tuple(r) for r in counts.where(F.col("shard").between(at, at + step - 1)).select("shard", "levels", "pairs", "n").collect()]
        known = spark.sparkContext.broadcast((shards, block, highest))
        if at:
            out = stored(out, "aligned")
        out = out.mapInArrow(lambda batches, known=known, again=at > 0: _look_up(batches, first, second, PairCounts(*known.value), again), schema)
    return out.drop("text")


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies meet in the folder's documents; ``tokenizers`` defaults to TOKENIZER_DIR.

    The groups are given by their SHA-256.
    """
    path = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_documents(table(spark, folder, "documents"), os.path.join(path, "byte_bpe_50k.json"), os.path.join(path, "piece_bpe_32k.model"))
    return aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
