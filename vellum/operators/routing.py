"""Route landed objects to the loaders by path prefix, extension and name hints.

All four loaders see every object, so one object can be routed to several.
Routing is a projection of the file listing (no shuffle): each object gets an
array of (pipeline, decision) entries, exploded to one row per match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.classify import has_activity_hint

PIPELINES = ["registrations", "scores", "activity", "feedback"]
REGISTRATION_PREFIX = "forms/"
SCORES_PREFIX = "scores/"
FEEDBACK_PREFIX = "feedback/"
SCORES_SKIP_MESSAGE = "skipped_non_scores_file_routed_to_ka_activity"


def _ends_with_any(c: Column, exts: list[str]) -> Column:
    cond = None
    for e in exts:
        cond = c.endswith(e) if cond is None else (cond | c.endswith(e))
    return cond


def route_entries(name: Column | str = "object_name",
                  registration_prefix: str = REGISTRATION_PREFIX) -> Column:
    """Array of struct(pipeline, decision) for one object name."""
    n = F.col(name) if isinstance(name, str) else name
    low = F.lower(n)
    hint = has_activity_hint(n)
    reg = _ends_with_any(n, [".csv", ".xlsx", ".xls"])
    if registration_prefix:
        reg = n.startswith(registration_prefix) & reg
    scores = n.startswith(SCORES_PREFIX) & n.endswith(".csv")
    activity = n.endswith(".csv") & hint
    feedback = low.startswith(FEEDBACK_PREFIX) & _ends_with_any(low, [".csv", ".xlsx", ".xls"])

    def entry(cond: Column, pipeline: str, decision: Column) -> Column:
        return F.when(cond, F.struct(F.lit(pipeline).alias("pipeline"), decision.alias("decision")))

    arr = F.array(
        entry(reg, "registrations", F.lit("accept")),
        entry(scores, "scores", F.when(hint, F.lit("skip")).otherwise(F.lit("accept"))),
        entry(activity, "activity", F.lit("accept")),
        entry(feedback, "feedback", F.lit("accept")),
    )
    return F.filter(arr, lambda e: e.isNotNull())


def route_files(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (object, pipeline) match with its decision.

    ``keep`` lists extra file columns to carry along.
    """
    keep = keep or []
    return (files.select("file_id", *keep, F.inline(route_entries("object_name")))
            .select("file_id", "pipeline", "decision", *keep))


def routed(files: DataFrame, pipeline: str, decision: str = "accept") -> DataFrame:
    """Files accepted by one loader (all file columns kept)."""
    n = F.col("object_name")
    low = F.lower(n)
    hint = has_activity_hint(n)
    if pipeline == "registrations":
        cond = n.startswith(REGISTRATION_PREFIX) & _ends_with_any(n, [".csv", ".xlsx", ".xls"])
    elif pipeline == "scores":
        cond = n.startswith(SCORES_PREFIX) & n.endswith(".csv")
        cond = cond & (hint if decision == "skip" else ~hint)
    elif pipeline == "activity":
        cond = n.endswith(".csv") & hint
    elif pipeline == "feedback":
        cond = low.startswith(FEEDBACK_PREFIX) & _ends_with_any(low, [".csv", ".xlsx", ".xls"])
    else:
        raise ValueError(f"unknown pipeline {pipeline!r}")
    return files.where(cond)


def source_uri(bucket: str = "bucket", name: str = "object_name") -> Column:
    """``gs://bucket/object_name`` as the audit log and Silver lineage record it."""
    return F.concat(F.lit("gs://"), F.col(bucket), F.lit("/"), F.col(name))


# Result SQL (DuckDB dialect) for routing and the replay check.
ROUTE_FILES_SQL = """
WITH f AS (
  SELECT file_id, object_name, lower(object_name) AS low,
         (lower(object_name) LIKE '%learner_activity%' OR lower(object_name) LIKE '%khan%'
          OR lower(object_name) LIKE '%ka_activity%' OR lower(object_name) LIKE '%all_assignments%') AS hint
  FROM landed_files)
SELECT file_id, 'registrations' AS pipeline, 'accept' AS decision FROM f
 WHERE starts_with(object_name, 'forms/')
   AND (ends_with(object_name, '.csv') OR ends_with(object_name, '.xlsx') OR ends_with(object_name, '.xls'))
UNION ALL
SELECT file_id, 'scores', CASE WHEN hint THEN 'skip' ELSE 'accept' END FROM f
 WHERE starts_with(object_name, 'scores/') AND ends_with(object_name, '.csv')
UNION ALL
SELECT file_id, 'activity', 'accept' FROM f WHERE ends_with(object_name, '.csv') AND hint
UNION ALL
SELECT file_id, 'feedback', 'accept' FROM f
 WHERE starts_with(low, 'feedback/') AND (ends_with(low, '.csv') OR ends_with(low, '.xlsx') OR ends_with(low, '.xls'))
"""

SKIP_PROCESSED_SQL = """
WITH routed AS (""" + ROUTE_FILES_SQL + """)
SELECT r.pipeline, r.file_id
FROM routed r JOIN landed_files f USING (file_id)
WHERE r.decision = 'accept'
  AND NOT EXISTS (SELECT 1 FROM run_history h
                  WHERE h.status = 'SUCCESS' AND h.source = 'gs://' || f.bucket || '/' || f.object_name)
"""
