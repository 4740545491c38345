"""Search a set of query vectors against all vectors, block by block.

Rows and queries are dealt into blocks of bounded size; each pair of blocks is one
group, which finds the best rows of its block for each of its queries.  The best of
all blocks are then ranked.  So no task holds more than two blocks, however many
rows there are and however often one vector repeats.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: ``find(rows, row_ids, queries, own)`` returns (query number, row number, score) of the best rows.
#: ``own`` is the row number of each query in this block, or -1.
Find = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def search(vectors: DataFrame, every: int, best: int, find: Find, highest: bool, row_block: int, query_block: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows of ``vectors(vec_id, embedding)`` whose vec_id ``every`` divides.

    All rows but the query's own are candidates.  Vectors that are null or empty or
    hold null or non-finite components take no part; vectors of different lengths
    are never compared.  Ties go to the smaller vec_id.
    """
    usable = "size(embedding) > 0 AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .withColumn("row", F.monotonically_increasing_id()).where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(usable))
    asked = rows.where(F.col("vec_id") % every == 0)
    counts = rows.agg(F.count("*").alias("rows"), F.count_if(F.col("vec_id") % every == 0).alias("queries")).first()
    row_blocks, query_blocks = -(-counts["rows"] // row_block) or 1, -(-counts["queries"] // query_block) or 1

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))).withColumn("length", F.size("embedding")))

    def of_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_row": pa.array([], pa.int64()), "query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        left = left.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        ids, places, asked_rows = left["vec_id"].to_numpy(), left["row"].to_numpy(), right["row"].to_numpy()
        order = np.argsort(places)
        spot = order[np.minimum(np.searchsorted(places[order], asked_rows), len(order) - 1)]
        query, row, score = find(matrix(left["embedding"]), ids, matrix(right["embedding"]), np.where(places[spot] == asked_rows, spot, -1))
        return pa.table({"query_row": asked_rows[query], "query_id": right["vec_id"].to_numpy()[query], "vec_id": ids[row], "score": score.astype(np.float64)})

    keys = ["length", "rows_of", "queries_of"]
    found = (dealt(rows, "rows_of", row_blocks, "queries_of", query_blocks).groupBy(*keys)
             .cogroup(dealt(asked, "queries_of", query_blocks, "rows_of", row_blocks).groupBy(*keys))
             .applyInArrow(of_blocks, "query_row long, query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score") if highest else F.asc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))
