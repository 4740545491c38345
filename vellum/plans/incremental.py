"""Incremental Gold: apply only registrations that landed after a cut-off.

Beside the seven Gold tables a small table holds, per learner, what the learner dimension
is made from: aggregates that can be merged.  An update aggregates the new registrations
alone, merges the result into the aggregates of the learners that it touches, and moves
the cut-off; earlier registrations aren't read again.  The result equals a full backfill.
New school names get ids after those given before; earlier ids never change.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.merge import merge_with_rules
from vellum.operators.routing import routed
from vellum.plans import gold as G
from vellum.plans import loaders as L
from vellum.plans.common import timestamp_lit
from vellum.session import write_once
from vellum.sources.intake import Intake


@dataclass
class GoldState:
    """Gold as of ``cutoff``, with the aggregates that its learner dimension comes from."""

    gold: G.Gold
    learners: DataFrame
    cutoff: datetime

    def write(self, root: str) -> GoldState:
        """Store the tables under ``root``, the cut-off last, and return them read back."""
        spark = self.learners.sparkSession
        gold = G.write_gold(self.gold, root)
        self.learners.write.parquet(os.path.join(root, "learner_aggregates"))
        spark.createDataFrame([(self.cutoff.isoformat(),)], "cutoff string").coalesce(1).write.parquet(os.path.join(root, "cutoff"))
        return GoldState(gold, spark.read.parquet(os.path.join(root, "learner_aggregates")), self.cutoff)

    @staticmethod
    def read(spark: SparkSession, root: str) -> GoldState:
        cutoff = datetime.fromisoformat(spark.read.parquet(os.path.join(root, "cutoff")).first()["cutoff"])
        gold = G.Gold(**{name: spark.read.parquet(os.path.join(root, name)) for name in G.GOLD_ORDER})
        return GoldState(gold, spark.read.parquet(os.path.join(root, "learner_aggregates")), cutoff)


def default_cutoff(intake: Intake) -> datetime:
    """Median landing time of the registration files (one scalar)."""
    t = (routed(intake.files, "registrations")
         .agg(F.date_format(F.percentile_approx("landed_at", 0.5), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t"))
         .first()["t"])
    return datetime.strptime(t, "%Y-%m-%d %H:%M:%S.%f") if t else datetime(2020, 1, 1)


def registrations_between(intake: Intake, after: datetime | None, until: datetime | None) -> DataFrame:
    """Accepted registrations of the files that landed in the span, stored once; other files' rows aren't parsed."""
    files = intake.files
    if after is not None:
        files = files.where(F.col("landed_at") > timestamp_lit(after))
    if until is not None:
        files = files.where(F.col("landed_at") <= timestamp_lit(until))
    clock = timestamp_lit(L.default_clock(intake))  # the clock of the whole run, whatever part is loaded
    return write_once(L.silver_registrations(L.registration_judged(intake.with_tables(files=files))).withColumn("ingestion_time", clock), "registrations")


def learner_aggregates(registrations: DataFrame) -> DataFrame:
    """Per learner: earliest day, greatest known and greatest cohort, number of rows."""
    cohort = F.col("cohort_name")
    return registrations.groupBy("learner_id").agg(
        F.to_date(F.min(F.coalesce("start_time", "ingestion_time"))).alias("first_seen_date"),
        F.max(F.when(cohort != L.UNKNOWN_COHORT, cohort)).alias("known_cohort"), F.max(cohort).alias("any_cohort"), F.count("*").alias("registration_count"))


def merge_aggregates(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """One row per learner of either side."""
    return earlier.unionByName(new).groupBy("learner_id").agg(
        F.min("first_seen_date").alias("first_seen_date"), F.max("known_cohort").alias("known_cohort"), F.max("any_cohort").alias("any_cohort"),
        F.sum("registration_count").alias("registration_count"))


def initial_state(intake: Intake, cutoff: datetime) -> GoldState:
    """A full backfill over the files that landed up to ``cutoff``."""
    registrations = registrations_between(intake, None, cutoff)
    gold = G.backfill(registrations, G.Gold(dim_institution=intake.institutions, dim_learner=intake.learners), G.run_date_of(intake.files))
    return GoldState(gold, learner_aggregates(registrations), cutoff)


def update(state: GoldState, intake: Intake) -> GoldState:
    """Bring all seven tables up to the latest landed file, reading only files after the cut-off."""
    new = registrations_between(intake, state.cutoff, None)
    run_date, gold = G.run_date_of(intake.files), state.gold
    changes = write_once(learner_aggregates(new), "learner-changes")
    touched = merge_aggregates(state.learners.join(changes, "learner_id", "left_semi"), changes)
    learners = state.learners.join(changes, "learner_id", "left_anti").unionByName(touched)
    source = touched.select("learner_id", "first_seen_date", F.coalesce("known_cohort", "any_cohort").alias("latest_cohort_id"), "registration_count")
    latest = intake.files.agg(F.date_format(F.max("landed_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).first()["t"]
    return GoldState(
        G.Gold(
            dim_date=G.build_dim_date(intake.spark, run_date, gold.dim_date),
            dim_field=G.build_dim_field(intake.spark, gold.dim_field),
            dim_learning_provider=G.build_dim_provider(intake.spark, gold.dim_learning_provider),
            dim_cohort=G.build_dim_cohort(new, gold.dim_cohort),
            dim_institution=G.build_dim_institution(new, gold.dim_institution),
            dim_learner=merge_with_rules(gold.dim_learner, source, ["learner_id"], {"first_seen_date": "least", "latest_cohort_id": "overwrite", "registration_count": "overwrite"}),
            bridge_learner_field=G.build_bridge(new, gold.dim_field, gold.bridge_learner_field)),
        learners, datetime.strptime(latest, "%Y-%m-%d %H:%M:%S.%f") if latest else state.cutoff)
