"""Audience views over Gold: admin, marketing, board and public.

* admin     – enrolments with learner ids (the only view that may be joined
              to the identity map by an administrator);
* marketing – enrolments per field, cohort and how learners heard of the
              programme, no learner ids;
* board     – learners and registrations per cohort;
* public    – learners per field and cohort, aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.plans import gold as G


def audience_views(registrations: DataFrame, spark: SparkSession) -> dict[str, DataFrame]:
    dim_field = G.build_dim_field(spark)
    bridge = G.build_bridge(registrations, dim_field)
    cohorts = G.build_dim_cohort(registrations).select("cohort_id", F.col("cohort_name").alias("cohort_label"))
    enrol = (bridge.join(F.broadcast(dim_field), "field_id")
             .join(F.broadcast(cohorts), "cohort_id"))
    admin = enrol.select("learner_id", "field_name", "cohort_id", "cohort_label", "source")
    field_key = G.field_key()
    marketing = (registrations.where(F.col("cohort_name") != "Unknown")
                 .withColumn("_fk", field_key)
                 .join(F.broadcast(dim_field.select("field_name", F.lower("field_name").alias("_fk"))), "_fk")
                 .groupBy("field_name", F.col("cohort_name").alias("cohort_id"), "where_heard_category")
                 .agg(F.count(F.lit(1)).cast("long").alias("registrations"),
                      F.count_distinct("learner_id").cast("long").alias("learners")))
    board = (registrations.groupBy(F.col("cohort_name").alias("cohort_id"))
             .agg(F.count(F.lit(1)).cast("long").alias("registrations"),
                  F.count_distinct("learner_id").cast("long").alias("learners")))
    public = (enrol.groupBy("field_name", "cohort_id", "cohort_label")
              .agg(F.count_distinct("learner_id").cast("long").alias("learners")))
    return {"admin": admin, "marketing": marketing, "board": board, "public": public}
