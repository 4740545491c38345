"""Merges as pure functions from (target, source) to a new target.

Parquet has no MERGE, so each merge returns the new table as a DataFrame and
the caller writes it as a new snapshot.  Keys are never assumed unique on the
source side: callers de-duplicate first, since a join-based merge would
multiply rows on repeated keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_insert_only(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source rows whose key is new; existing target rows never change."""
    if target is None:
        return source
    source = source.select(*target.columns)
    return target.unionByName(source.join(target.select(*keys), list(keys), "left_anti"))


def merge_with_rules(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                     rules: Mapping[str, str]) -> DataFrame:
    """Full outer merge with one rule per non-key column.

    Rules: ``"least"`` keeps the earlier non-null value, ``"overwrite"`` takes
    the source value for matched rows, ``"keep"`` keeps the target value.
    Unmatched source rows are inserted; target-only rows stay unchanged.
    """
    if target is None:
        return source
    cols = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols]).withColumn("_t", F.lit(True))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols]).withColumn("_s", F.lit(True))
    j = t.join(s, list(keys), "full_outer")
    matched = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    out: list[Column] = [F.col(k) for k in keys]
    for c in cols:
        tc, sc = F.col(f"_t_{c}"), F.col(f"_s_{c}")
        rule = rules.get(c, "overwrite")
        if rule == "least":
            merged = F.least(tc, sc)
        elif rule == "keep":
            merged = tc
        else:
            merged = sc
        out.append(F.when(matched, merged).when(F.col("_t").isNotNull(), tc).otherwise(sc).alias(c))
    return j.select(*out)
