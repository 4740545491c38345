"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash function projects a vector on a random direction and cuts the line into
equal cells; a bucket is a combination of cells.  Near vectors often lie in the same
bucket or, if not, just across a cell's border.  So besides its own bucket a query
visits those with one or more cells changed, the likeliest first: the order is that
of the expected squared distances to the borders.  All tables' candidates are merged
and ranked by their exact distances.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from vellum.llm.common import mix, table
from vellum.llm.vector_blocks import search

EVERY, BEST = 100, 10
#: Tables, hash functions of each, width of a cell (in lengths of a typical vector), buckets visited in each table.
TABLES, FUNCTIONS, CELL, PROBES = 14, 8, 1.5, 300
ROW_BLOCK, QUERY_BLOCK, SEED = 16_384, 1_024, 11


@lru_cache(maxsize=4)
def probe_order(functions: int, probes: int) -> np.ndarray:
    """The sets of border crossings to try, as rows of flags over borders sorted by distance.

    Of the ``2 * functions`` borders, number j and number ``2 * functions - 1 - j``
    belong to one cell, so a set has only one of them.  Sets grow from ``{0}`` by
    moving the last border on or by adding the next one, always from the set with
    the smallest expected cost.
    """
    m = functions
    cost = [(j + 1) * (j + 2) / (4 * (m + 1) * (m + 2)) for j in range(m)]
    cost += [1 - (2 * m - j) / (m + 1) + (2 * m - j) * (2 * m + 1 - j) / (4 * (m + 1) * (m + 2)) for j in range(m, 2 * m)]
    out, heap = [np.zeros(2 * m, bool)], [(cost[0], (0,))]
    while heap and len(out) < probes:
        total, own = heapq.heappop(heap)
        if len({min(j, 2 * m - 1 - j) for j in own}) == len(own):
            out.append(np.isin(np.arange(2 * m), own))
        if own[-1] + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[own[-1]] + cost[own[-1] + 1], (*own[:-1], own[-1] + 1)))
            heapq.heappush(heap, (total + cost[own[-1] + 1], (*own, own[-1] + 1)))
    return np.array(out)


def _buckets(cells: np.ndarray) -> np.ndarray:
    out = np.zeros(cells.shape[:-1], np.uint64)
    for k in range(cells.shape[-1]):
        out = mix(out * np.uint64(31) + cells[..., k].astype(np.int64).view(np.uint64))
    return out


def candidates(rows: np.ndarray, queries: np.ndarray, tables: int = TABLES, functions: int = FUNCTIONS, cell: float = CELL, probes: int = PROBES) -> np.ndarray:
    """Which rows share a visited bucket with each query: one row of flags for each query."""
    dice, found = np.random.default_rng(SEED), np.zeros((len(queries), len(rows)), bool)
    width = cell * max(float(np.sqrt((rows * rows).sum(1)).mean()), 1e-300)
    sets = probe_order(functions, probes)
    for _ in range(tables):
        lines, shift = dice.normal(size=(rows.shape[1], functions)), dice.random(functions)
        keys = _buckets(np.floor(rows @ lines / width + shift))
        order = np.argsort(keys)
        keys = keys[order]
        at = queries @ lines / width + shift
        cells, part = np.floor(at), at - np.floor(at)
        # Borders below and above each cell, by distance.
        by = np.argsort(np.concatenate([part, 1 - part], 1), axis=1)
        step = np.where(by < functions, -1, 1)
        moved = np.repeat(cells[:, None, :], len(sets), 1)
        for j in range(2 * functions):
            which = np.flatnonzero(sets[:, j])
            moved[np.arange(len(queries))[:, None], which[None, :], (by[:, j] % functions)[:, None]] += step[:, j][:, None]
        visited = _buckets(moved)
        low, high = np.searchsorted(keys, visited), np.searchsorted(keys, visited, side="right")
        edge = np.zeros((len(queries), len(rows) + 1), np.int16)
        query = np.repeat(np.arange(len(queries)), len(sets))
        np.add.at(edge, (query, low.ravel()), 1)
        np.add.at(edge, (query, high.ravel()), -1)
        found[:, order] |= np.cumsum(edge, axis=1, dtype=np.int16)[:, :-1] > 0
    return found


def _nearest(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    live = np.flatnonzero(rows.any(1))  # a zero vector takes no part
    asked = np.flatnonzero(queries.any(1))
    near = candidates(rows[live], queries[asked]) if len(live) and len(asked) else np.zeros((0, 0), bool)
    out = []
    for q, flags in zip(asked.tolist(), near, strict=False):
        found = live[flags]
        found = found[found != own[q]]
        if len(found) < best:  # too few in the visited buckets: all rows are candidates
            found = live[live != own[q]]
        away = np.sqrt(((rows[found] - queries[q]) ** 2).sum(1))
        # Rows come in the order of their ids, which a stable sort keeps among ties.
        top = np.argsort(away, kind="stable")[:best]
        out.append((np.full(len(top), q), found[top], away[top]))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def nearest_neighbours(vectors: DataFrame, every: int = EVERY, best: int = BEST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``best`` nearest found for each query, by Euclidean distance.

    Zero vectors take no part; see ``search`` for what else doesn't.
    """
    return search(vectors, every, best, lambda *x: _nearest(*x, best), False, ROW_BLOCK, QUERY_BLOCK)


def neighbours_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of one embedding in a hundred, among all of the folder."""
    return nearest_neighbours(table(spark, folder, "embeddings").select("vec_id", "embedding"))
