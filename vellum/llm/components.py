"""Connected components of a large graph, and links found from shared keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.common import discard, stored


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one task's edges: each node with its smallest known partner."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    for at in range(0, len(nodes), 100_000):
        part = nodes[at:at + 100_000]
        yield pa.record_batch({"a": pa.array(part, pa.int64()), "b": pa.array([parent[x] for x in part], pa.int64())})


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Each task first merges its own edges with union-find, which leaves at most
    one edge per node and task.  Then every node hands its smallest neighbour
    to its larger ones, and next to its smaller ones, until all nodes of a
    component point at one root: a logarithmic number of passes, each made of
    grouped minima and joins, so that a node with very many edges is split.
    Self-edges and repeated edges have no effect.
    """
    links = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
                   .mapInArrow(_forest, "a long, b long"), "edges")
    seen, known = None, links
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if not state["n"] or state == seen:
            break
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        before, links = known, stored(links.join(least, "a")
                       .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                       .select("e.*").where("a <> b").distinct(), "edges")
        known = links
        discard(before)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    named = stored(links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots), "components")
    discard(links)
    return named


def linked_components(postings: DataFrame, may_link: str, verify: Callable[[DataFrame], DataFrame], central: str = "held") -> DataFrame:
    """``(node, component)`` of all nodes that verified links join.

    ``postings(key, node, weight, ...)`` lists the nodes under each key with any
    columns that describe a node there.  Two nodes are a candidate pair if ``may_link``,
    an SQL condition on these columns (``n`` of the one node is ``n2`` of the other),
    holds under a key of both.  ``verify(pairs(a, b))`` returns the pairs that are links.

    No link between different components is lost, yet a large group of alike
    nodes isn't expanded into all its pairs, because nodes that are connected
    already need no further check.  Connecting passes join such groups: each node is
    checked against the one node that comes first in most of its keys.  In the first
    pass that is the most ``central`` one, an SQL expression of ``held``, the number
    of a node's keys: a text shares more keys than its changed copies do.  Each further
    pass takes another order, until a pass joins few nodes or few pairs are left.  The
    last pass checks every pair that still shares keys across components.
    """
    component = done = links = None
    about = [c for c in postings.columns if c not in ("key", "node", "weight")]
    renamed = [F.col(f"y.{c}").alias(f"{c}2") for c in about]
    held = postings.groupBy("node").agg(F.count("*").alias("held"))
    current = postings.withColumn("c", F.col("node"))
    order, last = f"-({central})", False
    for step in count():
        if last:
            others = current.select("key", F.struct("node", *about, "c").alias("y"))
        else:
            ranked = current if step else current.join(held, "node")
            others = ranked.groupBy("key").agg(F.min_by(F.struct("node", *about, "c"), F.struct(F.expr(order), "node")).alias("y"))
        met = (current.join(others.select("key", F.col("y.node").alias("other"), *renamed, F.col("y.c").alias("d")), "key")
               .where("c <> d").where(may_link))
        if last:
            pairs = met.where("node < other").select(F.col("node").alias("a"), F.col("other").alias("b")).distinct()
        else:
            pairs = (met.groupBy("node", "other").agg(F.sum("weight").alias("shared")).groupBy("node").agg(F.max_by("other", "shared").alias("other"))
                     .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
        if done is not None:
            pairs = pairs.join(done, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        done = pairs if done is None else done.unionByName(pairs)
        joined = 0
        if not pairs.isEmpty():
            found = stored(verify(pairs), "links")
            joined = found.count()
        if joined:
            links = found if links is None else links.unionByName(found)
            before, component = component, components(links)
            discard(before)
        if last:
            break
        # Keys whose nodes are all connected are finished.
        named = postings if component is None else postings.join(component, "node", "left")
        named = named.withColumn("c", F.coalesce("component", "node") if component is not None else F.col("node")).select(*postings.columns, "c")
        open_keys = named.groupBy("key").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low <> high").select("key")
        before, current = current, stored(named.join(open_keys, "key", "left_semi"), "open-keys")
        discard(before)
        size = current.groupBy("key").count().agg(F.sum("count").alias("rows"), F.sum(F.expr("double(count) * (count - 1) / 2")).alias("pairs")).first()
        if not size["rows"]:
            break
        last = size["pairs"] <= 2 * size["rows"] or joined * 100 < size["rows"]
        order = f"xxhash64(node, {step})"
    discard(current)
    return postings.sparkSession.createDataFrame([], "node long, component long") if component is None else component
