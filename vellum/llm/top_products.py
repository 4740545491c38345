"""Exact top-k search by inner product on a bit-sliced index.

Components are quantised to whole numbers.  Slice b of an attribute is a bitmap with
bit b of every row's value.  A query's weighted sum is built for all rows at once by
adding slices with bitwise operations: three bitmaps of one weight become a sum and a
carry.  The largest sums are then picked from the most significant slice downward.
Rows that are still equal after the last slice have the same score; ids decide.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.common import table
from vellum.llm.vector_blocks import search

EVERY, BEST, SCALE = 20, 20, 64
ROW_BLOCK, QUERY_BLOCK = 16_384, 512


def _bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack flags along the last axis into 64-bit words."""
    spare = -flags.shape[-1] % 64
    packed = np.packbits(np.concatenate([flags, np.zeros((*flags.shape[:-1], spare), bool)], -1), axis=-1, bitorder="little")
    return packed.view(np.uint64)


def _rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


class BitSlicedIndex:
    """Slices of the attributes of a block of rows of whole numbers."""

    def __init__(self, values: np.ndarray):
        self.least = values.min(0)
        above = values - self.least
        self.bits = max(1, int(above.max()).bit_length())
        self.slices = _bitmaps(np.stack([(above >> b & 1).astype(bool).T for b in range(self.bits)], 1))  # attribute, bit, words
        self.inverse = ~self.slices
        self.all = _bitmaps(np.ones((1, len(values)), bool))[0]

    def sums(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of every row's weighted sum, up to a constant, least significant first.

        A negative weight counts the inverse of the attribute's slices.
        """
        size = np.abs(weights)
        waiting: list[list[np.ndarray]] = [[] for _ in range(self.bits + int(size.max()).bit_length() + len(weights).bit_length() + 1)]
        for j in range(int(size.max()).bit_length()):
            more, less = np.flatnonzero((size >> j & 1) & (weights > 0)), np.flatnonzero((size >> j & 1) & (weights < 0))
            for b in range(self.bits):
                waiting[j + b] += [self.slices[more, b], self.inverse[less, b]]
        out = []
        for k, parts in enumerate(waiting):
            own = np.concatenate(parts) if parts else np.zeros((0, len(self.all)), np.uint64)
            while len(own) > 1:
                if len(own) == 2:
                    x, y = own
                    waiting[k + 1].append((x & y)[None])
                    own = (x ^ y)[None]
                    break
                n = len(own) // 3
                x, y, z = own[:n], own[n:2 * n], own[2 * n:3 * n]
                half = x ^ y
                waiting[k + 1].append((x & y) | (half & z))
                own = np.concatenate([half ^ z, own[3 * n:]])
            out.append(own[0] if len(own) else np.zeros_like(self.all))
        return out

    def top(self, weights: np.ndarray, best: int, without: int = -1) -> np.ndarray:
        """The rows with the ``best`` largest sums; among equal ones, those that come first."""
        chosen, level = np.zeros_like(self.all), self.all.copy()
        if without >= 0:
            level[without // 64] &= ~np.uint64(1 << without % 64)
        if weights.any():
            for bitmap in reversed(self.sums(weights)):
                high = level & bitmap
                n = int(np.bitwise_count(chosen | high).sum())
                if n > best:
                    level = high
                else:
                    chosen |= high
                    level &= ~bitmap
                if n == best:
                    return _rows_of(chosen)
        sure = _rows_of(chosen)
        return np.concatenate([sure, _rows_of(level)[:best - len(sure)]])


def _highest(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, best: int, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values, weights = np.floor(rows * scale).astype(np.int64), np.floor(queries * scale).astype(np.int64)
    index, out = BitSlicedIndex(values), []
    for q, weight in enumerate(weights):
        top = index.top(weight, best, int(own[q]))
        out.append((np.full(len(top), q), top, values[top] @ weight))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def top_products(vectors: DataFrame, every: int = EVERY, best: int = BEST, scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``best`` largest inner products of ``floor(scale * x)`` for each query.

    Components are expected below 2**20 in size, so that sums are exact; see
    ``search`` for vectors that take no part.
    """
    found = search(vectors, every, best, lambda *x: _highest(*x, best, scale), True, ROW_BLOCK, QUERY_BLOCK)
    return found.withColumn("score", F.col("score").cast("long"))


def top_products_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The highest inner products of one embedding in twenty with all others of the folder."""
    return top_products(table(spark, folder, "embeddings").select("vec_id", "embedding"))
