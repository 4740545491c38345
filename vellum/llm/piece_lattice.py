"""SentencePiece encoding with the n best segmentations, and decoding.

The pieces that fit a text form a lattice.  A forward Viterbi pass finds the best
score from the start to every place.  A backward A* search from the end then uses
these scores as its heuristic; as they are exact, paths come out best first.

Where two neighbouring characters stand together in no piece, every path has a cut.
So the lattice falls apart into short words, which repeat: each is solved once, and
the best segmentations of a text are the best sums of those of its words.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.common import slices, table

SPACE = "▁"
BEST = 3
#: Words kept by each Python worker; beyond that it starts anew.
MOST_WORDS = 400_000
SPACED = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: How much worse than any piece a character is that only its bytes can write.
BYTES_COST = 10.0


class Path(NamedTuple):
    score: float
    ids: bytes


def best_sums(parts: Sequence[list[Path]], best: int) -> list[Path]:
    """The ``best`` combinations of one path from each part, best first."""
    base = [own[0] for own in parts]
    top = math.fsum([own.score for own in base])
    # A combination that changes a part beyond the best - 1 cheapest ones to change has that many better ones.
    cheap = heapq.nsmallest(best - 1, [(own[0].score - own[1].score, k) for k, own in enumerate(parts) if len(own) > 1])
    found, heap, seen = [], [(0.0, (0,) * len(cheap))], set()
    while heap and len(found) < best:
        cost, picks = heapq.heappop(heap)
        ids = [own.ids for own in base]
        for (_, k), pick in zip(cheap, picks, strict=True):
            ids[k] = parts[k][pick].ids
        found.append(Path(top - cost, b"".join(ids)))
        for j, (_, k) in enumerate(cheap):
            if picks[j] + 1 < len(parts[k]):
                more = (*picks[:j], picks[j] + 1, *picks[j + 1:])
                if more not in seen:
                    seen.add(more)
                    heapq.heappush(heap, (cost + parts[k][picks[j]].score - parts[k][picks[j] + 1].score, more))
    return found


class PieceLattice(dict):
    """The model's pieces with their scores; the mapping itself holds the words solved so far.

    A BPE vocabulary has ranks instead of probabilities.  Zipf's law gives them: the
    piece of rank r has a share of 1 / (r + 2.7).
    """

    def __init__(self, path: str, best: int = BEST):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        self.best = best
        self.bytes = {int(model.id_to_piece(k)[3:-1], 16): k for k in ids if model.is_byte(k)}
        names = {model.id_to_piece(k): k for k in ids if not model.is_byte(k)}
        order = sorted(names, key=lambda name: (-model.get_score(names[name]), names[name]))
        scale = math.log(math.fsum(1 / (r + 2.7) for r in range(len(order))))
        self.pieces = {name: (-math.log(r + 2.7) - scale, array("I", [names[name]]).tobytes()) for r, name in enumerate(order)}
        # Every start of a piece, with what the piece is if it ends there.
        self.starts = {name[:k]: self.pieces.get(name[:k]) for name in names for k in range(1, len(name) + 1)}
        self.pairs = {name[k:k + 2] for name in names for k in range(len(name) - 1)}
        self.worst = min(score for score, _ in self.pieces.values()) - BYTES_COST
        self.written = {k: name.encode() for name, k in names.items()} | {k: bytes([b]) for b, k in self.bytes.items()}
        self.solved: dict[str, list[Path]] = {}

    def solve(self, text: str) -> list[Path]:
        """The best paths through the lattice of a short text."""
        n, starts, push, pop = len(text), self.starts, heapq.heappush, heapq.heappop
        forward: list[float] = [0.0] + [-math.inf] * n
        into: list[list[tuple[int, float, bytes]]] = [[] for _ in range(n + 1)]
        for a in range(n):
            here = forward[a]
            for b in range(a + 1, n + 1):
                piece = starts.get(text[a:b], self)
                if piece is self:  # no piece starts like this
                    break
                if piece:
                    score, ids = piece
                    into[b].append((a, score, ids))
                    if here + score > forward[b]:
                        forward[b] = here + score
            if text[a] not in self.pieces:
                into[a + 1].append((a, self.worst, array("I", [self.bytes[x] for x in text[a].encode()]).tobytes()))
                forward[a + 1] = max(forward[a + 1], here + self.worst)
        found: list[Path] = []
        # Of equal paths, the one that is nearest to the start goes first.  The ways from a place to
        # the end come best first, so no more than `best` of them can matter.
        heap, tick, left = [(-forward[n], n, 0, 0.0, None)], 0, [self.best] * (n + 1)
        while heap:
            total, at, _, behind, way = pop(heap)
            if not at:
                ids = []
                while way:
                    own, way = way
                    ids.append(own)
                found.append(Path(-total, b"".join(ids)))
                if len(found) == self.best:
                    break
                continue
            if not left[at]:
                continue
            left[at] -= 1
            for a, score, own in into[at]:
                tick += 1
                score += behind
                push(heap, (-forward[a] - score, a, tick, score, (own, way)))
        return found

    def __missing__(self, word: str) -> list[Path]:
        parts, at = [], 0
        for k in range(1, len(word) + 1):
            if k == len(word) or word[k - 1:k + 1] not in self.pairs:
                part = word[at:k]
                if part not in self.solved:
                    if len(self.solved) >= MOST_WORDS:
                        self.solved.clear()
                    self.solved[part] = self.solve(part)
                parts.append(self.solved[part])
                at = k
        if len(self) >= MOST_WORDS:
            self.clear()
        open_parts = [k for k, own in enumerate(parts) if len(own) > 1]
        if len(open_parts) > 1:
            found = best_sums(parts, self.best)
        else:  # such as a word and its comma
            k = open_parts[0] if open_parts else 0
            head, tail = b"".join([own[0].ids for own in parts[:k]]), b"".join([own[0].ids for own in parts[k + 1:]])
            rest = sum([own[0].score for own in parts]) - parts[k][0].score
            found = [Path(score + rest, head + ids + tail) for score, ids in parts[k]]
        self[word] = found
        return found

    def encode(self, text: str) -> list[Path]:
        """The best segmentations of a text; an empty one has a single path without ids."""
        if not text:
            return [Path(0.0, b"")]
        words = SPACED.findall(SPACE + text.replace(" ", SPACE))
        return best_sums(list(map(self.__getitem__, words)), self.best)

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids, without the space that encoding puts first."""
        text = b"".join(map(self.written.__getitem__, array("I", ids))).decode(errors="replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def lattice(path: str, best: int = BEST) -> PieceLattice:
    """One lattice for each model and Python worker."""
    return PieceLattice(path, best)


def best_segmentations(documents: DataFrame, model: str, best: int = BEST) -> DataFrame:
    """``doc_id, rank, score, ids``: up to ``best`` segmentations of every row of ``documents(doc_id, text)``.

    ``ids`` are little-endian 32-bit integers.  A null or empty text has one, without ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [(doc, k + 1, path.score, path.ids) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                    for k, path in enumerate(lattice(model, best).encode(text or ""))]
            kinds = (pa.int64(), pa.int32(), pa.float64(), pa.binary())
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "rank", "score", "ids"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(encode, "doc_id long, rank int, score double, ids binary"))


def decode_ids(tokens: DataFrame, model: str) -> DataFrame:
    """``tokens`` with ``ids`` replaced by their ``text``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            texts = [None if ids is None else lattice(model).decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["ids"]).columns, pa.array(texts, pa.string())], [*(c for c in batch.schema.names if c != "ids"), "text"])

    rest = tokens.select(*[c for c in tokens.columns if c not in ("ids", "text")], "ids")
    return rest.mapInArrow(decode, rest.drop("ids").withColumn("text", F.lit("").cast("string")).schema)


def segmentations_of_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_crc32, scores, round_trip`` for every document of the folder.

    The first two describe the best segmentation, ``scores`` has one for each of the
    best, and ``round_trip`` tells whether all of them decode to the text.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice(path)
        for batch in slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found = [model.encode(text) for text in texts]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array([len(own[0].ids) // 4 for own in found], pa.int64()), "ids_crc32": pa.array([zlib.crc32(own[0].ids) for own in found], pa.int64()),
                "scores": pa.array([[x.score for x in own] for own in found], pa.list_(pa.float64())), "round_trip": pa.array([all(model.decode(x.ids) == text for x in own) for own, text in zip(found, texts, strict=True)])})

    documents = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return documents.mapInArrow(describe, "doc_id long, n_tokens long, ids_crc32 long, scores array<double>, round_trip boolean")
