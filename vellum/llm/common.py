"""Helpers shared by the operators: stored tables, Arrow columns, text hashes."""

from __future__ import annotations

import os
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vellum.session import scratch_path


#: Folders of the tables that ``stored`` wrote.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and return it read back.

    This cuts the lineage: later steps survive lost executors without running
    the plan again, and a plan with several readers runs once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[back] = path
    return back


def discard(*tables: DataFrame | None) -> None:
    """Delete tables that ``stored`` returned, once no frame still to be run reads them."""
    for own in tables:
        if own is not None and (folder := _folders.pop(own, None)):
            path = own.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(own.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most`` bytes in each.

    Small slices keep numpy's temporary arrays in the processor's cache and
    bound the memory of a task; a longer text is a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offsets of its rows (null: empty)."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


# Polynomial hashes modulo 2**64.  The base is odd and so has an inverse, which
# lets one running sum serve every span: hash(s, e) = (H[e] - H[s]) * BASE**-s.
BASE = 0x9E3779B97F4A7C15
WINDOW = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < n, kept for the life of the worker."""
    if len(_tables.get("up", ())) < n:
        n = max(n, WINDOW + 1)
        _tables["up"], _tables["down"] = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
    return _tables["up"], _tables["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


#: Separators of words: the space and the control characters from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
#: Values of the bytes of a word, with A-Z as a-z.
LOWER = np.arange(1, 257, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)


def word_hashes(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts that lie one after another in ``data``.

    Returns the hashes in order and, for each text, the index of its first word
    (and the count of all words at the end).
    """
    gap = separator[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    # A word starts after a separator or where a text starts, and ends likewise.
    first = ~gap
    first[1:] &= gap[:-1] | begins[1:-1]
    last = ~gap
    last[:-1] &= gap[1:] | begins[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = int(start[at])
        to = max(at + 1, int(np.searchsorted(end, low + WINDOW, side="right")))
        high = int(end[to - 1])
        up, down = powers(high - low + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(LOWER[data[low:high]] * up[:high - low], out=total[1:])
        s = start[at:to] - low
        out[at:to] = (total[end[at:to] - low] - total[s]) * down[s]
        at = to
    return mix(out), np.searchsorted(start, offsets)
