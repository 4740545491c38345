"""Reports and facts on small made-up rows."""

from datetime import date, datetime

from vellum.plans.gold import build_dim_cohort, build_dim_field
from vellum.plans.marts import fact_scores, marketing_reach, reach_to_registrations, scores_v1
from vellum.sources.intake import Intake

LANDED = datetime(2025, 1, 20)


def test_score_fact_and_version_one(spark):
    def row(file, idx, field, quiz, ka):
        return file, idx, field, quiz, quiz, ka, 1.0, datetime(2025, 1, file)
    scores = spark.createDataFrame([row(1, 0, "Law", 50.0, 5.0), row(2, 0, "Law", 80.0, 10.0), row(2, 1, "Both", None, 4.0), row(3, 0, "", 9.0, 9.0), row(3, 1, "Chess", 9.0, None), row(3, 2, "Law", 9.0, 9.0)],
                                   "file_id long, row_idx long, field string, quiz_score double, quiz_pct double, ka_score double, learning_minutes double, landed_at timestamp")
    resolved = spark.createDataFrame([(1, 0, "a"), (2, 0, "a"), (2, 1, "b"), (3, 0, "b"), (3, 1, "b"), (3, 2, None)], "file_id long, row_idx long, learner_id string")
    months = spark.createDataFrame([(2, "2024-12"), (1, "2024-12")], "file_id long, cohort_id string")
    fact = fact_scores(scores, resolved, build_dim_field(spark), months)
    got = {(r["learner_id"], r["cohort_id"], r["field_id"]): (r["quiz_pct"], r["ka_score"], r["n_rows"]) for r in fact.collect()}
    both = {key: value for key, value in got.items() if key[0] == "b"}
    assert got["a", "2024-12", 4] == (80.0, 10.0, 2) and both["b", "2025-01", 99] == (9.0, None, 1) and len(both) == 3
    ranked = {(r["learner_id"], r["field_id"]): (r["relative_score"], r["total_score"], r["rank"]) for r in scores_v1(fact).collect()}
    assert ranked["a", 4] == (100.0, 90.0, 1) and ranked["b", 99] == (None, 9.0, 1)


def test_reach_counts_every_figure_once(spark):
    files = [(1, "marketing/linkedin/followers_2025-01-02_1.csv", 2, ["Date", "Total followers"]), (2, "marketing/linkedin/followers_2025-01-03_2.csv", 3, ["Date", "Total followers"]),
             (3, "marketing/youtube/devices_2025-01-02_3.csv", 2, ["Platform & Device", "Views (%)"]), (4, "marketing/youtube/devices_2025-01-02_4.csv", 3, ["Platform & Device", "Views (%)"]),
             (5, "marketing/youtube/search_terms_2025-01-02_5.csv", 3, ["Search Term", "Views"])]
    rows = [(1, 0, ["1/1/2025", "100"]), (1, 1, ["1/2/2025", "110"]), (2, 0, ["1/2/2025", "120"]), (3, 0, ["TV", "5 (100%)"]), (4, 0, ["TV", "6 (60%)"]), (4, 1, ["Phone", "4 (40%)"]), (5, 0, ["law", "9"])]
    it = Intake(spark, "unused").with_tables(
        files=spark.createDataFrame([(k, "b", n, "text/csv", 9, datetime(2025, 2, d), h, None) for k, n, d, h in files],
                                    "file_id long, bucket string, object_name string, content_type string, size_bytes long, landed_at timestamp, header array<string>, read_error string"),
        rows=spark.createDataFrame(rows, "file_id long, row_idx long, cells array<string>"))
    reach = marketing_reach(it)
    assert {(r["period_start"].day, r["channel"], r["campaign"], r["reach"]) for r in reach.collect()} == {
        (1, "linkedin", None, 100.0), (2, "linkedin", None, 120.0), (2, "youtube", "TV", 6.0), (2, "youtube", "Phone", 4.0)}
    week = marketing_reach(it, grain="week").where("channel = 'linkedin'").collect()
    assert [(r["period_start"], r["reach"]) for r in week] == [(date(2024, 12, 30), 120.0)]
    registrations = spark.createDataFrame([("a", "2025-01"), ("b", "2025-01")], "learner_id string, cohort_name string")
    got = reach_to_registrations(reach, registrations, build_dim_cohort(registrations)).collect()
    assert {(r["month"].month, r["channel"], r["reach"], r["registrations"]) for r in got} == {(1, "linkedin", 120.0, 2), (1, "youtube", 10.0, 2), (2, "linkedin", 120.0, 2)}
