"""Invariants of the loaders, Gold and the scans over the small intakes."""

import os

import pytest
from pyspark.sql import functions as F

from vellum import jobs
from vellum.plans import gold as G
from vellum.plans import loaders as L
from vellum.plans import runs as R
from vellum.sources.intake import Intake

from conftest import rows


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_accepted_plus_rejected_equals_input(spark, root):
    it = Intake(spark, root)
    for judged, layout in ((L.registration_judged(it), L.registration_layout(it)),
                           (L.scores_judged(it), L.scores_layout(it)),
                           (L.activity_judged(it), L.activity_layout(it))):
        gated = layout.where("readable and passed").select("file_id")
        n_in = it.rows.join(gated, "file_id", "left_semi").count()
        assert judged.count() == n_in
        assert judged.select("file_id", "row_idx").distinct().count() == n_in


def test_run_status_reconciles(spark, root):
    it = Intake(spark, root)
    st = R.run_status(it)
    assert st.select("pipeline", "file_id").distinct().count() == st.count()
    reg = st.where("pipeline = 'registrations' and status in ('SUCCESS', 'PARTIAL')") \
        .agg(F.sum("row_count")).first()[0] or 0
    assert reg == L.silver_registrations(L.registration_judged(it)).count()
    bad = set(r[0] for r in rows(st.where("status = 'FAILED' and message like 'parse_error%'").select("pipeline")))
    assert bad <= {"registrations", "scores", "activity", "feedback"}


def test_backfill_twice_changes_nothing(spark, root):
    it = Intake(spark, root)
    regs = L.silver_registrations(L.registration_judged(it))
    rd = G.run_date_of(it.files)
    once = G.backfill(regs, G.Gold(dim_institution=it.institutions, dim_learner=it.learners), rd)
    twice = G.backfill(regs, once, rd)
    for name in G.GOLD_ORDER:
        a, b = getattr(once, name), getattr(twice, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_gold_holds_no_personal_data(spark, root):
    it = Intake(spark, root)
    regs = L.silver_registrations(L.registration_judged(it))
    gold = G.backfill(regs, G.Gold(), G.run_date_of(it.files))
    for name, df in gold.tables().items():
        assert not {"email_canonical", "full_name_raw", "email"} & set(df.columns), name
    assert "email_canonical" not in regs.columns


def test_identity_law(spark, root):
    pii = jobs.split_pii(spark, root)
    assert pii.where(F.sha2("email_canonical", 256) != F.col("learner_id")).count() == 0


def test_replay_check_skips_successful_sources(spark, root):
    it = Intake(spark, root)
    done = set(r[0] for r in rows(it.runs.where("status = 'SUCCESS'").select("source")))
    kept = set(r[0] for r in rows(L.registration_layout(it, skip_loaded=True).select("source_file")))
    assert not (done & kept)


def test_csv_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    it = Intake(spark, root)
    csv_files = it.files.where(F.lower("object_name").endswith(".csv") & F.col("header").isNotNull()
                               & F.col("read_error").isNull()).select("file_id")
    want = it.rows.join(csv_files, "file_id", "left_semi")
    got = jobs.scan_csv(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_workbook_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    it = Intake(spark, root)
    xl = it.files.where(F.lower("object_name").endswith(".xlsx") & F.col("header").isNotNull()
                        & F.col("read_error").isNull()).select("file_id")
    want = it.rows.join(xl, "file_id", "left_semi")
    got = jobs.scan_workbooks(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_event_stream_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = jobs.stream_event_dedup(spark, root)
    want = jobs.normalize_file_events(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_append_batch_is_idempotent(spark, data_dir):
    out = rows(jobs.append_silver_batch(spark, os.path.join(data_dir, "sf0.001")))
    it = Intake(spark, os.path.join(data_dir, "sf0.001"))
    assert len(out) == 1
    assert out[0][1] == L.silver_registrations(L.registration_judged(it)).count()


def test_approx_distinct_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = jobs.approx_distinct_learners(spark, root)
    regs = L.silver_registrations(L.registration_judged(Intake(spark, root)))
    exact = regs.groupBy("program_selection", "cohort_name").agg(F.count_distinct("learner_id").alias("n"))
    for _, _, e, n in rows(est.join(exact, ["program_selection", "cohort_name"])):
        assert abs(e - n) <= (2 if n <= 100 else 0.05 * n)


def test_file_stream_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = jobs.stream_ingest_files(spark, root)
    want = jobs.run_status(spark, root).select("pipeline", "file_id", "status", "row_count")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
