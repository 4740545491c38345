"""One file with most rows, next to a listing that is too large to broadcast; the intake is made up here."""

import os
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vellum import jobs
from vellum.plans import common, loaders
from vellum.session import BROADCAST_BYTES_CONF, write_once
from vellum.sources.intake import Intake

HEADER = ["ID", "Start time", "Email", "Full Name"]


def intake_of(spark) -> Intake:
    files = spark.createDataFrame(
        [(k, "b", f"forms/Law Basics Registration {k}.csv", "text/csv", 9, datetime(2025, 5, 1 + k), HEADER, None) for k in (1, 2, 2, 3)],
        "file_id long, bucket string, object_name string, content_type string, size_bytes long, landed_at timestamp, header array<string>, read_error string")
    row = F.array(F.col("id").cast("string"), F.lit("1/2/2025 10:00"), F.concat("id", F.lit("@x.org")), F.lit("Ann"))
    rows = spark.range(2000).select(F.when(F.col("id") < 1900, 1).otherwise(2).cast("long").alias("file_id"), F.when(F.col("id") != 7, F.col("id")).alias("row_idx"), row.alias("cells"))
    return Intake(spark, "unused").with_tables(files=files, rows=rows)


@contextmanager
def broadcasts_up_to(spark, size: int):
    settings = {BROADCAST_BYTES_CONF: str(size), "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(common, "PIECE_ROWS", 100, raising=False)
    with broadcasts_up_to(spark, 0):
        yield


@pytest.fixture
def broadcast_of_ids(spark):
    """The listing is too large to broadcast, a number or two of each file aren't."""
    with broadcasts_up_to(spark, 300):
        yield


def test_rows_of_one_file_are_spread_over_tasks(spark, no_broadcast):
    judged = loaders.registration_judged(intake_of(spark))
    tasks = judged.where("file_id = 1").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 1900
    assert max(r["count"] for r in tasks) < 1000


def test_the_rows_are_those_of_a_broadcast(spark, request):
    columns = [*loaders.REGISTRATION_COLUMNS, "accepted", "reason"]
    small = sorted(map(str, loaders.registration_judged(intake_of(spark)).select(*columns).collect()))
    request.getfixturevalue("no_broadcast")
    assert sorted(map(str, loaders.registration_judged(intake_of(spark)).select(*columns).collect())) == small
    assert len(small) == 2100  # file 2 is listed twice


def test_a_cohort_that_nothing_reads_needs_no_pass_over_the_rows(spark):
    firsts = jobs._identity_firsts(loaders.registration_judged(intake_of(spark)))
    assert firsts._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 2000") == 1


@pytest.mark.parametrize(("query", "parsed"), [
    ("admin_learner_view", ["accepted-activity", "accepted-feedback", "accepted-scores", "restricted-accepted"]),
    ("board_kpis", ["accepted-scores", "restricted-accepted"]),
    ("fact_scores", ["accepted-scores", "restricted-identities"]),
])
def test_each_loader_parses_its_rows_once_for_a_report(spark, data_dir, monkeypatch, query, parsed):
    stored = []

    def record(rows, name):
        if any("landed_rows" in path for path in rows.inputFiles()):
            stored.append(name)
        return write_once(rows, name)

    monkeypatch.setattr(jobs, "write_once", record)
    result = getattr(jobs, query)(spark, os.path.join(data_dir, "sf0.001"))
    assert sorted(stored) == parsed
    assert not any("landed_rows" in path for path in result.inputFiles())


def test_learners_are_looked_up_in_a_stored_identity_map(spark, data_dir):
    result = jobs.resolve_learner(spark, os.path.join(data_dir, "sf0.001"))
    assert any("restricted-identities" in path for path in result.inputFiles())


class Judged(Exception):
    """Ends a query as soon as its first rows are judged."""


def test_the_rows_are_those_of_a_broadcast_with_ids_alone(spark, request):
    columns = [*loaders.REGISTRATION_COLUMNS, "accepted", "reason"]
    small = sorted(map(str, loaders.registration_judged(intake_of(spark)).select(*columns).collect()))
    request.getfixturevalue("broadcast_of_ids")
    assert sorted(map(str, loaders.registration_judged(intake_of(spark)).select(*columns).collect())) == small


@pytest.mark.parametrize("rows_of", [
    pytest.param(lambda it: jobs._identifier_rows(it, datetime(2025, 6, 1)), id="identifiers"),
    pytest.param(lambda it: jobs._identity_firsts(loaders.registration_judged(it)), id="identities"),
    pytest.param(lambda it: jobs._registrations(it), id="registrations"),
    pytest.param(lambda it: loaders.scores_judged(it), id="scores"),
])
def test_rows_of_other_files_are_left_out_before_a_shuffle(spark, broadcast_of_ids, rows_of):
    plan = rows_of(intake_of(spark))._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi, BuildRight" in plan


def test_cohort_months_need_no_shuffle_of_the_rows(spark, broadcast_of_ids):
    it = intake_of(spark)
    starts = loaders.start_times(it, loaders.registration_layout(it))
    assert "hashpartitioning" not in starts._jdf.queryExecution().executedPlan().toString()
    assert starts.count() == 2100  # file 2 is listed twice
