"""Run outcomes: status per loader and file, rejects, quarantine and the audit log.

Counts per file come from an aggregate of the judged rows (partial
aggregation, so a file holding a large share of all rows is counted in
parallel), left-joined from the routed file list so that empty, header-only
and unreadable files still get their run row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.operators.routing import SCORES_SKIP_MESSAGE
from vellum.plans import loaders as L
from vellum.plans.common import clock_lit, default_clock, join_files, per_file, raw_row_json, timestamp_lit
from vellum.sources.intake import Intake

LAYOUT_COLUMNS = ["pipeline", "file_id", "bucket", "object_name", "landed_at", "source_file",
                  "readable", "read_error", "passed", "gate_reason", "decision"]
EMPTY_OBJECT_ERROR = "empty object: no header row"


def routed_files(intake: Intake) -> DataFrame:
    """Every (pipeline, file) the router produces, with readability and gate."""
    parts = []
    for name, fn in L.LAYOUTS.items():
        parts.append(fn(intake).withColumn("decision", F.lit("accept")).select(*LAYOUT_COLUMNS))
    skip = (L.scores_skip_layout(intake)
            .withColumn("passed", F.lit(False))
            .withColumn("gate_reason", F.lit(None).cast("string"))
            .withColumn("decision", F.lit("skip"))
            .select(*LAYOUT_COLUMNS))
    out = skip
    for p in parts:
        out = out.unionByName(p)
    return out


def status_outcomes(intake: Intake, clock: datetime | None = None) -> DataFrame:
    """Judged rows used for counting: registration files without an e-mail
    column are included, every row counting as an error."""
    cols = ["pipeline", "file_id", "row_idx", "accepted"]
    parts = [L.registration_judged(intake, clock=clock, all_files=True).select(*cols),
             L.scores_judged(intake, clock=clock).select(*cols),
             L.activity_judged(intake, clock=clock).select(*cols),
             L.feedback_judged(intake, clock=clock).select(*cols)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_counts(outcomes: DataFrame) -> DataFrame:
    return (outcomes.groupBy("pipeline", "file_id")
            .agg(F.count_if(F.col("accepted")).cast("long").alias("n_ok"),
                 F.count_if(~F.col("accepted")).cast("long").alias("n_bad")))


def _parse_error_message() -> Column:
    return F.concat(F.lit("parse_error: "), F.coalesce(F.col("read_error"), F.lit(EMPTY_OBJECT_ERROR)))


def run_status(intake: Intake, clock: datetime | None = None,
               outcomes: DataFrame | None = None) -> DataFrame:
    """One row per routed (pipeline, file): status, row_count, error_count, message."""
    files = routed_files(intake)
    counts = file_counts(outcomes if outcomes is not None else status_outcomes(intake, clock))
    j = files.join(per_file(counts, intake), ["pipeline", "file_id"], "left")
    ok = F.coalesce(F.col("n_ok"), F.lit(0).cast("long"))
    bad = F.coalesce(F.col("n_bad"), F.lit(0).cast("long"))
    zero = F.lit(0).cast("long")
    is_skip = F.col("decision") == "skip"
    unreadable = ~F.col("readable")
    gate_fail = ~F.col("passed")
    reg = F.col("pipeline") == "registrations"
    status = (F.when(is_skip, "SKIPPED").when(unreadable, "FAILED")
              .when(gate_fail & reg, "FAILED").when(gate_fail, "SKIPPED")
              .when(bad > 0, "PARTIAL").otherwise("SUCCESS"))
    row_count = F.when(is_skip | unreadable | gate_fail, zero).otherwise(ok)
    error_count = (F.when(is_skip | unreadable, zero)
                   .when(gate_fail & reg, ok + bad)
                   .when(gate_fail, zero).otherwise(bad))
    message = (F.when(is_skip, F.lit(SCORES_SKIP_MESSAGE))
               .when(unreadable, _parse_error_message())
               .when(gate_fail, F.col("gate_reason"))
               .otherwise(F.lit(None).cast("string")))
    return j.select("pipeline", "file_id", "bucket", "object_name", "source_file", "landed_at",
                    status.alias("status"), row_count.alias("row_count"),
                    error_count.alias("error_count"), message.alias("message"))


def quarantine_files(intake: Intake) -> DataFrame:
    """One parse_error reject per loader and unreadable object that it accepts."""
    files = routed_files(intake).where((F.col("decision") == "accept") & ~F.col("readable"))
    err = F.coalesce(F.col("read_error"), F.lit(EMPTY_OBJECT_ERROR))
    return files.select(
        "pipeline", "file_id", "source_file",
        F.lit("parse_error").alias("reject_reason"),
        F.to_json(F.create_map(F.lit("error"), err)).alias("raw_row"),
        F.lit("FAILED").alias("status"),
    )


def row_rejects(intake: Intake, clock: datetime | None = None) -> DataFrame:
    """Row-level rejects of the registration, score and activity loaders."""
    cols = ["pipeline", "file_id", "row_idx", "source_file", "ingestion_time", "reject_reason", "raw_row"]

    def rej(j: DataFrame) -> DataFrame:
        return (j.where(~F.col("accepted"))
                .withColumn("reject_reason", F.col("reason"))
                .withColumn("raw_row", raw_row_json("raw_keys"))
                .select(*cols))

    return (rej(L.registration_judged(intake, clock=clock))
            .unionByName(rej(L.scores_judged(intake, clock=clock)))
            .unionByName(rej(L.activity_judged(intake, clock=clock))))


def reject_breakdown(intake: Intake, clock: datetime | None = None) -> DataFrame:
    rows = row_rejects(intake, clock).select("pipeline", "source_file", "reject_reason")
    files = quarantine_files(intake).select("pipeline", "source_file", "reject_reason")
    return (rows.unionByName(files)
            .groupBy("pipeline", "source_file", "reject_reason")
            .agg(F.count(F.lit(1)).cast("long").alias("n")))


def run_log_rows(status: DataFrame, clock: datetime, keep: Sequence[str] = ()) -> DataFrame:
    """Audit rows for a run: run id from the object name and the run clock.

    ``keep`` lists further columns of ``status`` to carry along.
    """
    stamp = clock.strftime("%Y%m%d%H%M%S")
    run_id = (F.when(F.col("pipeline") == "registrations",
                     F.concat(F.col("object_name"), F.lit("_" + stamp)))
              .otherwise(F.concat(F.col("bucket"), F.lit("/"), F.col("object_name"), F.lit("_" + stamp))))
    ts = timestamp_lit(clock.replace(microsecond=0))
    return status.select(run_id.alias("run_id"), F.col("source_file").alias("source"), "pipeline",
                         "status", "row_count", "error_count", "message", ts.alias("timestamp"), *keep)


def stamp_lineage(intake: Intake, clock: datetime | None = None) -> DataFrame:
    """Lineage columns for every data row of every routed, accepted object."""
    files = routed_files(intake).where(F.col("decision") == "accept")
    r = join_files(intake.rows.select("file_id", "row_idx"), files, intake)
    p = F.col("pipeline")
    return r.select(
        "pipeline", "file_id", "row_idx", "source_file",
        clock_lit(clock, intake).alias("ingestion_time"),
        F.when(p == "registrations", F.lit(L.SCHEMA_VERSION)).alias("schema_version"),
        F.when(p == "activity", F.lit(L.PROVIDER_CODE)).alias("provider_id"),
    )
