"""Merge, key and ordering laws on small frames built here (made up for the tests)."""

from datetime import date, datetime

from pyspark.sql import functions as F

from vellum.operators.merge import merge_insert_only, merge_with_rules
from vellum.plans import gold as G
from vellum.plans.identity import upsert_identity

from conftest import rows


def test_insert_only_never_changes_existing(spark):
    t = spark.createDataFrame([(1, "a")], "k bigint, v string")
    s = spark.createDataFrame([(1, "changed"), (2, "b")], "k bigint, v string")
    once = merge_insert_only(t, s, ["k"])
    assert sorted(rows(once)) == [(1, "a"), (2, "b")]
    assert sorted(rows(merge_insert_only(once, s, ["k"]))) == sorted(rows(once))


def test_merge_rules(spark):
    t = spark.createDataFrame([("x", date(2025, 1, 5), "2025-01", 1), ("y", date(2024, 1, 1), "2024-01", 2)],
                              "k string, d date, c string, n bigint")
    s = spark.createDataFrame([("x", date(2025, 1, 1), "2025-05", 3), ("z", None, "Unknown", 1)],
                              "k string, d date, c string, n bigint")
    out = dict((r[0], r[1:]) for r in rows(merge_with_rules(t, s, ["k"], {"d": "least", "c": "overwrite",
                                                                          "n": "overwrite"})))
    assert out == {"x": (date(2025, 1, 1), "2025-05", 3), "y": (date(2024, 1, 1), "2024-01", 2),
                   "z": (None, "Unknown", 1)}


def test_surrogate_keys_follow_name_order(spark):
    target = spark.createDataFrame([(7, "C")], "institution_id bigint, institution_name string")
    regs = spark.createDataFrame([("B",), (" A ",), ("C",), ("",), (None,)], "highschool_name string")
    out = dict((r[1], r[0]) for r in rows(G.build_dim_institution(regs, target)))
    assert out == {"C": 7, "A": 8, "B": 9}
    again = G.build_dim_institution(regs, G.build_dim_institution(regs, target))
    assert sorted(rows(again)) == sorted((v, k) for k, v in out.items())


def test_latest_cohort_ignores_unknown(spark):
    regs = spark.createDataFrame(
        [("l1", datetime(2025, 5, 30), None, "2025-05"), ("l1", None, datetime(2025, 6, 2), "Unknown"),
         ("l2", None, datetime(2025, 1, 1, 23), "Unknown")],
        "learner_id string, start_time timestamp, ingestion_time timestamp, cohort_name string")
    out = dict((r[0], r[1:]) for r in rows(G.learner_rollup(regs)))
    assert out == {"l1": (date(2025, 5, 30), "2025-05", 2), "l2": (date(2025, 1, 1), "Unknown", 1)}


def test_upsert_identity(spark):
    clock = datetime(2026, 1, 1)
    target = spark.createDataFrame([("h1", "a@x", "Old", datetime(2025, 1, 1), datetime(2025, 1, 1), "f0"),
                                    ("h3", "c@x", "Keep", datetime(2025, 1, 1), datetime(2025, 1, 1), "f0")],
                                   "learner_id string, email_canonical string, full_name_raw string, "
                                   "created_at timestamp, updated_at timestamp, source_file string")
    source = spark.createDataFrame([("h1", "a@x", "", "f1"), ("h2", "b@x", "New", "f1")],
                                   "learner_id string, email_canonical string, full_name_raw string, "
                                   "source_file string")
    out = dict((r[0], r[1:]) for r in rows(upsert_identity(target, source, clock)))
    assert out["h1"] == ("a@x", "", datetime(2025, 1, 1), clock, "f1")
    assert out["h2"] == ("b@x", "New", clock, clock, "f1")
    assert out["h3"] == ("c@x", "Keep", datetime(2025, 1, 1), datetime(2025, 1, 1), "f0")


def test_dim_date_weekdays(spark):
    d = G.build_dim_date(spark, date(2020, 1, 5))
    got = rows(d.orderBy("date_id").select("date_id", "day_of_week", "is_weekend", "week"))
    assert got[0] == (date(2020, 1, 1), 4, False, 1)
    assert got[-1] == (date(2020, 1, 5), 1, True, 1)
    assert rows(merge_insert_only(d, d, ["date_id"]).agg(F.count("*"))) == [(5,)]
