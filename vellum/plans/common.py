"""Pieces shared by the four loaders.

A loader works on two frames:

* the **layout**: one row per routed object (a projection of the file
  listing) holding its lineage, whether it is readable, whether its header
  passes the loader's gate, and the 0-based positions of the columns it reads;
* the **judged rows**: ``landed_rows`` joined to the layout, one row per data
  row with ``accepted``/``reason`` and the loader's output columns.

The layout side is small (one row per object), so it is broadcast when the
file listing's size is under the bound.  Otherwise only the rows of the
layout's own files are moved, by file and piece of a file, to as many tasks as
their number asks for; a file holding many rows is spread over several.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vellum.functions.text import RAW_ROW_CAP, clean_cell
from vellum.operators.headers import with_header_keys
from vellum.operators.routing import routed, source_uri
from vellum.session import broadcast_limit, write_once
from vellum.sources.intake import Intake

FILE_COLUMNS = ["file_id", "bucket", "object_name", "landed_at", "header", "read_error"]
#: Rows of one file that meet its layout in the same task, if the layout isn't broadcast.
PIECE_ROWS = 50_000
#: Rows for which such a join takes one more task, however few partitions a shuffle has by default.
TASK_ROWS = 250_000
#: Bytes of a broadcast row that holds numbers only: one for its entry, and one for each number.
ENTRY_BYTES, NUMBER_BYTES = 48, 8


def listing_size(intake: Intake) -> tuple[int, int]:
    """Number of listed objects, and the bytes of a frame made from them: their texts are added up once per intake."""
    cached = getattr(intake, "_listing_size", None)
    if cached is None:
        # A layout holds the header in several spellings, and some 200 bytes of numbers.
        texts = F.length("object_name") + F.coalesce(F.length(F.array_join("header", ",")), F.lit(0)) + F.coalesce(F.length("read_error"), F.lit(0))
        cached = tuple(intake.files.agg(F.count(F.lit(1)), F.coalesce(F.sum(6 * texts + 200), F.lit(0))).first())
        intake._listing_size = cached
    return cached


def files_are_small(intake: Intake) -> bool:
    """Whether the file listing (and every per-file frame derived from it) is
    small enough to broadcast."""
    return listing_size(intake)[1] <= broadcast_limit(intake.spark)


def numbers_are_small(intake: Intake, columns: int) -> bool:
    """Whether so many numbers of each listed object are small enough to broadcast."""
    return listing_size(intake)[0] * (ENTRY_BYTES + columns * NUMBER_BYTES) <= broadcast_limit(intake.spark)


def row_tasks(intake: Intake) -> int:
    """Tasks for a join of the intake's rows: more for more rows, at least the session's shuffle partitions."""
    cached = getattr(intake, "_row_tasks", None)
    if cached is None:
        cached = max(int(intake.spark.conf.get("spark.sql.shuffle.partitions")), -(-intake.rows.count() // TASK_ROWS))
        intake._row_tasks = cached
    return cached


def per_file(df: DataFrame, intake: Intake) -> DataFrame:
    """Hint a frame with at most one row per landed object for broadcast, when
    the listing is proven small."""
    return F.broadcast(df) if files_are_small(intake) else df


def memo(intake: Intake, key: tuple, build):
    """Build a frame once per intake (one query) and reuse it.

    Reusing the same DataFrame object keeps the plan small and lets Spark
    reuse identical exchanges inside one query.
    """
    cache = intake.__dict__.setdefault("_frames", {})
    if key not in cache:
        cache[key] = build()
    return cache[key]


def store_memo(intake: Intake, name: str) -> None:
    """Store the frames of this name that were built so far; plans on top of them get shorter."""
    cache = intake.__dict__.setdefault("_frames", {})
    for key in [k for k in cache if k[0] == name]:
        cache[key] = write_once(cache[key], name.replace("_", "-"))


def base_layout(intake: Intake, pipeline: str, decision: str = "accept",
                extra: dict[str, Column] | None = None) -> DataFrame:
    """Routed files of one loader with lineage, readability, header keys and
    ``extra`` columns, built in two projections."""
    f = routed(intake.files.select(*FILE_COLUMNS), pipeline, decision)
    f = with_header_keys(f)
    cols = {"pipeline": F.lit(pipeline), "source_file": source_uri(),
            "readable": F.col("read_error").isNull() & F.col("header").isNotNull()}
    cols.update(extra or {})
    return f.withColumns(cols)


def cell(pos: str | Column) -> Column:
    """The cell at a resolved position; null when the column is absent or the
    row is shorter."""
    p = F.col(pos) if isinstance(pos, str) else pos
    return F.get(F.col("cells"), p.cast("int"))


def json_keys(hdr: str = "hdr") -> Column:
    """Header names for a raw-row JSON object: empty names become
    ``Unnamed: i`` and a repeated name ``t`` becomes ``t.1``, ``t.2`` …  Where a
    column has that name already, its place is added."""
    named = F.transform(F.col(hdr), lambda h, i: F.when(h == "", F.concat(F.lit("Unnamed: "), i.cast("string")))
                        .otherwise(h))

    def rename(h: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(named, 1, i), lambda x: x == h))
        return F.when(earlier > 0, F.concat(h, F.lit("."), earlier.cast("string"))).otherwise(h)

    renamed = F.transform(named, rename)
    return F.transform(renamed, lambda h, i: F.when(F.array_contains(F.slice(renamed, 1, i), h), F.concat(h, F.lit("#"), i.cast("string")))
                       .otherwise(h))


def raw_row_json(keys: str = "raw_keys") -> Column:
    """The data row as a JSON object of header → cell text (blank and null
    tokens as null), cut to 100,000 characters."""
    k = F.col(keys)
    vals = F.transform(F.sequence(F.lit(0), F.size(k) - 1),
                       lambda i: clean_cell(F.get(F.col("cells"), i)))
    js = F.to_json(F.map_from_arrays(F.slice(k, 1, F.size(k)), F.slice(vals, 1, F.size(k))))
    return F.substring(F.when(F.size(k) > 0, js).otherwise(F.lit("{}")), 1, RAW_ROW_CAP)


def join_files(rows: DataFrame, files: DataFrame, intake: Intake, how: str = "inner") -> DataFrame:
    """Join ``rows(file_id, row_idx, ...)`` of the intake to a frame made from its file listing.

    Where the listing is too large to broadcast, its ids or a few numbers of each file mostly
    aren't: a frame of numbers is still broadcast, and for any other one the rows of further
    files are left out before the rest is moved.

    The rest meets its files by piece: each file's row is repeated for every piece of
    ``PIECE_ROWS`` rows.  A join by ``file_id`` alone would put all rows of a file into one
    task, and adaptive execution can't split it if a later step builds on that placement.
    """
    if files_are_small(intake):
        return rows.join(F.broadcast(files), "file_id", how)
    if all(isinstance(field.dataType, NumericType) for field in files.schema) and numbers_are_small(intake, len(files.columns)):
        return rows.join(F.broadcast(files), "file_id", how)
    if numbers_are_small(intake, 1):
        rows = rows.join(F.broadcast(files.select("file_id")), "file_id", "left_semi")
    piece = F.floor(F.coalesce("row_idx", F.lit(0)) / PIECE_ROWS).alias("_piece")
    pieces = intake.rows.select("file_id", piece).distinct()
    return (rows.select("*", piece).repartition(row_tasks(intake), "file_id", "_piece")
            .join(files.join(pieces, "file_id"), ["file_id", "_piece"], how).drop("_piece"))


def attach_rows(intake: Intake, layout: DataFrame) -> DataFrame:
    """Join readable, gate-passing files of a layout to their data rows."""
    return join_files(intake.rows, layout.where(F.col("readable") & F.col("passed")), intake)


def default_clock(intake: Intake) -> datetime:
    """The run clock when none is given: the latest landing time, to the second.

    One scalar aggregate, computed once per intake.
    """
    cached = getattr(intake, "_default_clock", None)
    if cached is None:
        row = intake.files.agg(
            F.date_format(F.max("landed_at"), "yyyy-MM-dd HH:mm:ss").alias("t")).first()
        cached = datetime.strptime(row["t"], "%Y-%m-%d %H:%M:%S") if row["t"] else datetime(2020, 1, 1)
        intake._default_clock = cached
    return cached


def ungated(layout: DataFrame) -> DataFrame:
    """The same layout with the header gate ignored (for per-cell views)."""
    return layout.withColumn("passed", F.lit(True))


def timestamp_lit(t: datetime) -> Column:
    """A naive datetime read as UTC, independent of the Python process zone."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def clock_lit(clock: datetime | None, intake: Intake) -> Column:
    return timestamp_lit(clock if clock is not None else default_clock(intake))
