"""Gold: six dimensions and the learner–field bridge, maintained idempotently.

Every builder is a function ``(source, current target) -> new target``.  Run
on its own output a second time, each returns the same rows.  ``backfill``
chains them, dimensions before the bridge, and ``write_gold`` stores each table
as a new snapshot folder (a table is never overwritten while it is read).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.text import strip_ws
from vellum.operators.merge import merge_insert_only, merge_with_rules
from vellum.operators.sequence import ordinal_within
from vellum.plans.loaders import UNKNOWN_COHORT

CALENDAR_START = date(2020, 1, 1)

# The programme dimension's fixed rows.
FIELD_SEED = [(1, "Engineering Basics"), (2, "SE Basics"), (3, "Medicine Basics"),
              (4, "Law Basics"), (99, "Other")]
# The learning-provider dimension's single row.
PROVIDER_SEED = [(1, "Khan Academy")]
# Cohort months with a display name; every other month shows as "Cohort yyyy-MM".
COHORT_NAMES = {"2024-11": "November 2024", "2025-05": "May 2025",
                "2025-07": "July 2025", "2025-09": "September 2025"}

DIM_DATE_SCHEMA = "date_id date, year bigint, month bigint, day bigint, week bigint, " \
                  "quarter bigint, day_of_week bigint, is_weekend boolean"


def build_dim_date(spark: SparkSession, run_date: date, target: DataFrame | None = None,
                   start: date = CALENDAR_START) -> DataFrame:
    """One row per day from ``start`` to ``run_date``; insert-only."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(run_date))).alias("date_id"))
    d = F.col("date_id")
    src = days.select(
        "date_id",
        F.year(d).cast("long").alias("year"), F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"), F.weekofyear(d).cast("long").alias("week"),
        F.quarter(d).cast("long").alias("quarter"), F.dayofweek(d).cast("long").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"))
    return merge_insert_only(target, src, ["date_id"])


def build_dim_field(spark: SparkSession, target: DataFrame | None = None) -> DataFrame:
    src = spark.createDataFrame(FIELD_SEED, "field_id bigint, field_name string")
    return merge_insert_only(target, src, ["field_id"])


def build_dim_provider(spark: SparkSession, target: DataFrame | None = None) -> DataFrame:
    src = spark.createDataFrame(PROVIDER_SEED, "provider_id bigint, provider_name string")
    return merge_insert_only(target, src, ["provider_id"])


def cohort_months(registrations: DataFrame) -> DataFrame:
    """Distinct cohort months in registrations, without null, blank or Unknown."""
    c = F.col("cohort_name")
    return (registrations.where(c.isNotNull() & (strip_ws(c) != "") & (c != UNKNOWN_COHORT))
            .select(c.alias("cohort_id")).distinct())


def build_dim_cohort(registrations: DataFrame, target: DataFrame | None = None) -> DataFrame:
    c = F.col("cohort_id")
    display = None
    for month, label in COHORT_NAMES.items():
        display = (F.when(c == month, label) if display is None else display.when(c == month, label))
    start = F.try_to_date(c, "yyyy-MM")
    src = cohort_months(registrations).select(
        "cohort_id", display.otherwise(F.concat(F.lit("Cohort "), c)).alias("cohort_name"),
        start.alias("start_date"), F.add_months(start, 2).alias("end_date"))
    return merge_insert_only(target, src, ["cohort_id"])


def school_names(registrations: DataFrame) -> DataFrame:
    n = strip_ws("highschool_name")
    return (registrations.where(n.isNotNull() & (n != ""))
            .select(n.alias("institution_name")).distinct())


def build_dim_institution(registrations: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """New school names get ids after the current maximum, in binary name order.

    Existing ids never change.  The numbering is distributed: names are
    range-partitioned and numbered with per-partition offsets, which equals
    one global ``row_number`` ordered by name.
    """
    spark = registrations.sparkSession
    if target is None:
        target = spark.createDataFrame([], "institution_id bigint, institution_name string")
    new = school_names(registrations).join(target.select("institution_name"), "institution_name",
                                           "left_anti")
    top = target.agg(F.coalesce(F.max("institution_id"), F.lit(0)).cast("long").alias("_top"))
    numbered = ordinal_within(new, "institution_name")
    added = (numbered.crossJoin(F.broadcast(top))
             .select((F.col("_top") + F.col("ordinal") + 1).alias("institution_id"), "institution_name"))
    return target.unionByName(added)


def learner_rollup(registrations: DataFrame) -> DataFrame:
    """Per learner: first-seen date, latest cohort (Unknown only if alone), count."""
    cohort = F.col("cohort_name")
    return (registrations.groupBy("learner_id").agg(
        F.to_date(F.min(F.coalesce("start_time", "ingestion_time"))).alias("first_seen_date"),
        F.coalesce(F.max(F.when(cohort != UNKNOWN_COHORT, cohort)), F.max(cohort)).alias("latest_cohort_id"),
        F.count(F.lit(1)).cast("long").alias("registration_count")))


def build_dim_learner(registrations: DataFrame, target: DataFrame | None = None) -> DataFrame:
    return merge_with_rules(target, learner_rollup(registrations), ["learner_id"],
                            {"first_seen_date": "least", "latest_cohort_id": "overwrite",
                             "registration_count": "overwrite"})


def field_key(program: str = "program_selection"):
    return F.lower(strip_ws(F.replace(F.col(program), F.lit("_"), F.lit(" "))))


def build_bridge(registrations: DataFrame, dim_field: DataFrame,
                 target: DataFrame | None = None) -> DataFrame:
    """Distinct (learner, field, cohort) enrolments; '_' in programme codes
    reads as a space, so programme codes meet the field names."""
    c = F.col("cohort_name")
    fields_ = F.broadcast(dim_field.select("field_id", F.lower("field_name").alias("_fk")))
    src = (registrations.where(c.isNotNull() & (c != UNKNOWN_COHORT))
           .select("learner_id", field_key().alias("_fk"), c.alias("cohort_id"))
           .join(fields_, "_fk")
           .select("learner_id", "field_id", "cohort_id", F.lit("registration").alias("source"))
           .distinct())
    return merge_insert_only(target, src, ["learner_id", "field_id", "cohort_id"])


@dataclass
class Gold:
    dim_date: DataFrame | None = None
    dim_field: DataFrame | None = None
    dim_learning_provider: DataFrame | None = None
    dim_cohort: DataFrame | None = None
    dim_institution: DataFrame | None = None
    dim_learner: DataFrame | None = None
    bridge_learner_field: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame | None]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


GOLD_ORDER = ["dim_date", "dim_field", "dim_learning_provider", "dim_cohort", "dim_institution",
              "dim_learner", "bridge_learner_field"]


def backfill(registrations: DataFrame, current: Gold, run_date: date) -> Gold:
    """All seven Gold tables from Silver registrations and the current Gold."""
    spark = registrations.sparkSession
    dim_field = build_dim_field(spark, current.dim_field)
    return Gold(
        dim_date=build_dim_date(spark, run_date, current.dim_date),
        dim_field=dim_field,
        dim_learning_provider=build_dim_provider(spark, current.dim_learning_provider),
        dim_cohort=build_dim_cohort(registrations, current.dim_cohort),
        dim_institution=build_dim_institution(registrations, current.dim_institution),
        dim_learner=build_dim_learner(registrations, current.dim_learner),
        bridge_learner_field=build_bridge(registrations, dim_field, current.bridge_learner_field),
    )


def write_gold(gold: Gold, root: str) -> Gold:
    """Write each table, dimensions before the bridge, as a new snapshot folder
    under ``root``; stop at the first failure.  Returns the stored tables."""
    stored = {}
    for name in GOLD_ORDER:
        df = getattr(gold, name)
        path = os.path.join(root, name)
        df.write.mode("errorifexists").parquet(path)
        stored[name] = df.sparkSession.read.parquet(path)
    return Gold(**stored)


def gold_counts(gold: Gold) -> DataFrame:
    """(tbl, cnt) per Gold table, one small aggregate each, unioned."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("cnt")).select(F.lit(name).alias("tbl"), "cnt")
             for name, df in gold.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_date_of(files: DataFrame) -> date:
    """Default run date: the UTC date of the latest landing time."""
    t = files.agg(F.date_format(F.max("landed_at"), "yyyy-MM-dd").alias("t")).first()["t"]
    return datetime.strptime(t, "%Y-%m-%d").date() if t else date(2020, 1, 1)



# Result SQL (DuckDB dialect) for the seeded and generated dimensions.
DIM_FIELD_SQL = """
SELECT * FROM (VALUES (1::BIGINT, 'Engineering Basics'), (2, 'SE Basics'), (3, 'Medicine Basics'),
                      (4, 'Law Basics'), (99, 'Other')) AS t(field_id, field_name)
"""

DIM_DATE_SQL = """
WITH d AS (
  SELECT CAST(g AS DATE) AS date_id
  FROM generate_series(DATE '2020-01-01', (SELECT CAST(max(landed_at) AS DATE) FROM landed_files),
                       INTERVAL 1 DAY) AS t(g))
SELECT date_id, year(date_id)::BIGINT AS year, month(date_id)::BIGINT AS month, day(date_id)::BIGINT AS day,
       week(date_id)::BIGINT AS week, quarter(date_id)::BIGINT AS quarter,
       (dayofweek(date_id) + 1)::BIGINT AS day_of_week, dayofweek(date_id) IN (0, 6) AS is_weekend
FROM d
"""
