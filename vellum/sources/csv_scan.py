"""Read many CSV exports with differing headers into one positional Bronze frame.

With ``header=True`` over several files Spark applies one file's header to
all of them by position, so exports with drifting headers would be silently
misaligned.  The scan here reads every file without a header into a wide
all-string schema and treats each file's first record as its header:

* ``multiLine`` keeps quoted newlines inside a field, and a multi-line CSV
  file is never split, so an id taken at the scan preserves record order;
* every field is read as text (no inference), so cells keep their exact form;
* a record shorter than the schema leaves trailing nulls, which are dropped,
  so each row keeps its own width.

``write_csv_exports`` builds such files from landed rows (one UTF-8 CSV per
object, every field quoted, inner quotes doubled).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.session import write_once

# Read no cell text as null: empty fields stay '', so only the absent trailing
# fields of a short record are null.
_NO_NULL_TOKEN = "\u2400vellum:no-null\u2400"


def _csv_line(cells: str) -> F.Column:
    quoted = F.transform(F.col(cells), lambda c: F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")),
                                                                                  F.lit('"'), F.lit('""')),
                                                          F.lit('"')))
    return F.array_join(quoted, ",")


def write_csv_exports(files: DataFrame, rows: DataFrame, path: str) -> None:
    """One CSV per object under ``path/file_id=<id>/``: header then rows in order.

    Rows of one object are written by one task (a file is one sequential
    stream); objects are spread over tasks by their id.
    """
    heads = files.select("file_id", F.lit(-1).cast("long").alias("row_idx"), F.col("header").alias("cells"))
    lines = heads.unionByName(rows.select("file_id", "row_idx", "cells"))
    (lines.select("file_id", "row_idx", _csv_line("cells").alias("value"))
     .repartition("file_id").sortWithinPartitions("file_id", "row_idx")
     .drop("row_idx")
     .write.mode("errorifexists").partitionBy("file_id").text(path))


def scan_csv_exports(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Positional Bronze frame (file_id, row_idx, cells) of every CSV under ``path``.

    ``width`` is the widest record; the scan fails on a wider one.
    """
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width + 1)])
    raw = (spark.read.schema(schema)
           .option("multiLine", "true").option("quote", '"').option("escape", '"')
           .option("header", "false").option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("encoding", "UTF-8").option("emptyValue", "").option("nullValue", _NO_NULL_TOKEN)
           .csv(path)
           .withColumn("_mid", F.monotonically_increasing_id()))
    too_wide = F.raise_error(F.concat(F.lit(f"a record has more than {width} fields in file "), F.col("file_id").cast("string")))
    cells = F.when(F.col(f"_c{width}").isNotNull(), too_wide.cast("array<string>")).otherwise(
        F.filter(F.array(*[F.col(f"_c{i}") for i in range(width)]), lambda c: c.isNotNull()))
    # One task reads a multi-line file from its start, so ids count its records without gaps.
    framed = write_once(raw.select(F.col("file_id").cast("long").alias("file_id"), "_mid", cells.alias("cells")), "csv-records")
    heads = framed.groupBy("file_id").agg(F.min("_mid").alias("_head"))
    return (framed.join(heads, "file_id").where(F.col("_mid") > F.col("_head"))
            .select("file_id", (F.col("_mid") - F.col("_head") - 1).alias("row_idx"), "cells"))
