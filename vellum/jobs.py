"""Jobs: one function per query, each taking ``(spark, root)``.

``root`` is the folder holding the intake tables (``landed_files``,
``landed_rows``, ``file_events``, ``run_history``, ``identity_map``,
``learner_summary``, ``institution_ids``).  Every job reads those tables,
or data Spark derives from them, and returns a DataFrame.  Jobs that store
tables write under a fresh folder inside the cluster's shared folder
(``spark.checkpoint.dir``); they never touch the intake tables.

Run clock: the latest ``landed_at`` of the listing, to the second, unless a
job is called through the lower-level functions with an explicit clock.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum import schemas
from vellum.functions.classify import derive_field as derive_field_expr
from vellum.functions.classify import feedback_type_from_path as feedback_type_expr
from vellum.functions.classify import program_from_path as program_expr
from vellum.operators.headers import gate_expression, header_drift, normalize_headers as norm_headers
from vellum.operators.headers import resolve_columns as resolve_cols
from vellum.operators.headers import with_header_keys
from vellum.operators.routing import route_files as route
from vellum.operators.routing import routed, source_uri
from vellum.operators.sequence import ordinal_within
from vellum.plans import exports
from vellum.plans import gold as G
from vellum.plans import identity as ID
from vellum.plans import loaders as L
from vellum.plans import marts as MT
from vellum.plans import monitor as M
from vellum.plans import reports
from vellum.plans import runs as R
from vellum.plans.common import default_clock, files_are_small, join_files, memo, per_file, timestamp_lit, ungated
from vellum.plans.incremental import GoldState, default_cutoff, initial_state, update
from vellum.plans.load import judge, load_files, pending_files, write_rejects
from vellum.session import scratch_path, write_once
from vellum.sinks import Warehouse, batch_id_of, check_required
from vellum.sources.events import normalize_events
from vellum.sources.objects import as_landed, read_objects
from vellum.store import REJECTS, SILVER, Store
from vellum.functions.sentiment import score_unlabelled
from vellum.sources.intake import Intake


def _intake(spark: SparkSession, root: str) -> Intake:
    return Intake(spark, root)


def _slim(judged: DataFrame, rejected) -> DataFrame:
    """Judged rows without the raw cell arrays: the raw-row JSON is kept only
    for rejected rows, so a persisted frame stays close to Silver's size."""
    return (judged.withColumn("raw_row", F.when(rejected, R.raw_row_json("raw_keys")))
            .drop("cells", "raw_keys"))


@contextmanager
def _kept(df: DataFrame):
    """Keep a frame that several writes of one job read (spilling to disk),
    and release it when the job is done."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def _registrations(it: Intake) -> DataFrame:
    """Silver registrations over all landed files (no replay check)."""
    return L.silver_registrations(L.registration_judged(it))


def _ungated_registration_cells(it: Intake) -> DataFrame:
    return L.registration_cells(it, L.registration_layout(it), all_files=True)


# ---------------------------------------------------------------------------
# Files, headers and routing
# ---------------------------------------------------------------------------

def route_files(spark: SparkSession, root: str) -> DataFrame:
    """Which loaders accept each landed object (prefix, extension, name hints)."""
    return route(_intake(spark, root).files)


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned header names per file and position."""
    return norm_headers(_intake(spark, root).files)


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    """Header position of each target field per file, by aliases and substrings."""
    return resolve_cols(_intake(spark, root).files)


def gate_schema(spark: SparkSession, root: str) -> DataFrame:
    """Per (file, loader): does the header carry the layout the loader needs."""
    f = _intake(spark, root).files
    r = route(f, keep=["header"]).where((F.col("decision") == "accept") & F.col("header").isNotNull())
    r = with_header_keys(r)
    passed, reason = gate_expression(F.col("pipeline"))
    return r.select("file_id", "pipeline", passed.alias("passed"), reason.alias("reason"))


def header_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per registration file: expected headers missing and unexpected headers present."""
    return header_drift(routed(_intake(spark, root).files, "registrations"))


def program_from_path(spark: SparkSession, root: str) -> DataFrame:
    """Programme code of each registration file from its object name."""
    f = routed(_intake(spark, root).files, "registrations")
    return f.select("file_id", program_expr("object_name").alias("program_selection"))


def feedback_type_from_path(spark: SparkSession, root: str) -> DataFrame:
    """Feedback form type of each feedback file from its object name."""
    f = routed(_intake(spark, root).files, "feedback")
    return f.select("file_id", feedback_type_expr("object_name").alias("feedback_type"))


# ---------------------------------------------------------------------------
# Per-cell views of the registration loader
# ---------------------------------------------------------------------------

def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned free-text cells of registration rows."""
    c = _ungated_registration_cells(_intake(spark, root))
    return c.select("file_id", "row_idx", c["full_name"].alias("full_name"), "highschool_name",
                    "citizenship", "commitment_per_week", "grade", "telegram_username")


def pseudonymize_emails(spark: SparkSession, root: str) -> DataFrame:
    """Learner hash of every registration row with an e-mail."""
    j = L.registration_judged(_intake(spark, root))
    return j.where("accepted").select("file_id", "row_idx", "email_canonical", "learner_id")


def classify_where_heard(spark: SparkSession, root: str) -> DataFrame:
    c = _ungated_registration_cells(_intake(spark, root))
    return c.select("file_id", "row_idx", "where_heard_category")


def normalize_gpa(spark: SparkSession, root: str) -> DataFrame:
    c = _ungated_registration_cells(_intake(spark, root))
    return c.select("file_id", "row_idx", "gpa_raw", "gpa_4_scale")


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    c = _ungated_registration_cells(_intake(spark, root))
    return c.select("file_id", "row_idx", "start_time", "completion_time", "last_modified_time")


def cohort_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Month of each registration file's earliest start time (Unknown if none)."""
    it = _intake(spark, root)
    lay = L.registration_layout(it)
    files = lay.where(F.col("header").isNotNull()).select("file_id")
    months = L.cohort_per_file(L.registration_cells(it, lay, all_files=True))
    return (files.join(per_file(months, it), "file_id", "left")
            .select("file_id", F.coalesce("cohort_name", F.lit(L.UNKNOWN_COHORT)).alias("cohort_name")))


def registration_keys(spark: SparkSession, root: str) -> DataFrame:
    j = L.registration_judged(_intake(spark, root), all_files=True)
    return j.select("file_id", "row_idx", "registration_id")


def split_pii(spark: SparkSession, root: str) -> DataFrame:
    """Identity side of accepted registration rows; the analytic side holds only the hash."""
    return L.identity_rows(L.registration_judged(_intake(spark, root)))


# ---------------------------------------------------------------------------
# Per-cell views of the other loaders
# ---------------------------------------------------------------------------

def _scores_ungated(it: Intake) -> DataFrame:
    return L.scores_parsed(it, ungated(L.scores_layout(it)))


def derive_field(spark: SparkSession, root: str) -> DataFrame:
    p = _scores_ungated(_intake(spark, root))
    return p.select("file_id", "row_idx", F.col("cohort_full").alias("cohort"),
                    derive_field_expr("cohort_full").alias("field"))


def parse_numbers(spark: SparkSession, root: str) -> DataFrame:
    p = _scores_ungated(_intake(spark, root))
    return p.select("file_id", "row_idx", "quiz_score", "quiz_pct", "ka_score", "learning_minutes")


def score_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    p = _scores_ungated(_intake(spark, root))
    return p.where(F.col("ident_full").isNotNull()).select("file_id", "row_idx", "row_hash")


def parse_counts(spark: SparkSession, root: str) -> DataFrame:
    it = _intake(spark, root)
    j = L.activity_judged(it, layout=ungated(L.activity_layout(it)))
    return j.select("file_id", "row_idx", *L.ACTIVITY_COUNTER_NAMES)


def feedback_keys(spark: SparkSession, root: str) -> DataFrame:
    return L.feedback_judged(_intake(spark, root)).select("file_id", "row_idx", "feedback_id")


def collect_free_text(spark: SparkSession, root: str) -> DataFrame:
    return L.feedback_judged(_intake(spark, root)).select("file_id", "row_idx", "feedback_text")


def carry_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return L.feedback_judged(_intake(spark, root)).select(
        "file_id", "row_idx", "sentiment_label", "sentiment_score", "model_version")


def coalesce_identity(spark: SparkSession, root: str) -> DataFrame:
    """Learner identifier of each score, activity and feedback row."""
    it = _intake(spark, root)
    cols = ["pipeline", "file_id", "row_idx", "learner_identifier"]
    s = _scores_ungated(it).select("pipeline", "file_id", "row_idx",
                                   F.substring("ident_full", 1, 500).alias("learner_identifier"))
    a = L.activity_judged(it, layout=ungated(L.activity_layout(it))).select(*cols)
    f = L.feedback_judged(it).select(*cols)
    return s.unionByName(a).unionByName(f)


def split_required(spark: SparkSession, root: str) -> DataFrame:
    """Accepted / rejected by identity, per loader rule (duplicates not judged)."""
    it = _intake(spark, root)
    cols = ["pipeline", "file_id", "row_idx", "accepted", "reason"]
    reg = L.registration_judged(it).select(*cols)
    sc = L.scores_parsed(it)
    sc = sc.select("pipeline", "file_id", "row_idx", F.col("ident_full").isNotNull().alias("accepted"),
                   F.when(F.col("ident_full").isNull(), F.lit("incomplete")).alias("reason"))
    act = L.activity_judged(it).select(*cols)
    fb = L.feedback_judged(it).select(*cols)
    return reg.unionByName(sc).unionByName(act).unionByName(fb)


def stamp_lineage(spark: SparkSession, root: str) -> DataFrame:
    return R.stamp_lineage(_intake(spark, root))


def row_ordinals(spark: SparkSession, root: str) -> DataFrame:
    """0-based position of every row within its file, without sorting a whole
    file in one task."""
    it = _intake(spark, root)
    rows = it.rows.select("file_id", "row_idx")
    return ordinal_within(rows, "row_idx", ["file_id"], groups_small=files_are_small(it))


# ---------------------------------------------------------------------------
# De-duplication
# ---------------------------------------------------------------------------

def dedupe_identity_first(spark: SparkSession, root: str) -> DataFrame:
    firsts = _identity_firsts(L.registration_judged(_intake(spark, root)))
    return firsts.select("file_id", "learner_id", "row_idx", "email_canonical", "full_name_raw")


def _identity_firsts(j: DataFrame) -> DataFrame:
    ids = (j.where("accepted")
           .select("learner_id", "email_canonical", F.coalesce("full_name", F.lit("")).alias("full_name_raw"),
                   "source_file", "file_id", "row_idx", "landed_at"))
    return ID.first_per_file(ids)


def dedupe_score_rows(spark: SparkSession, root: str) -> DataFrame:
    it = _intake(spark, root)
    p = L.scores_parsed(it).where(F.col("ident_full").isNotNull())
    return L.mark_duplicates(p, ["file_id", "row_hash"]).select("file_id", "row_idx", "row_hash",
                                                                 "is_duplicate")


def dedupe_business_key(spark: SparkSession, root: str) -> DataFrame:
    """One registration per (learner, programme, cohort): the latest submission.

    ``max`` over a struct ordered by completion time (nulls last), landing
    time, file id and row position picks the winner with partial
    aggregation, so a hot key never sorts its rows in one task.
    """
    j = L.registration_judged(_intake(spark, root)).where("accepted")
    keys = ["learner_id", "program_selection", "cohort_name"]
    best = F.max(F.struct(F.col("completion_time").isNotNull().alias("has_t"), "completion_time",
                          "landed_at", "file_id", "row_idx", "registration_id"))
    return (j.groupBy(*keys).agg(best.alias("b"), F.count(F.lit(1)).cast("long").alias("n_rows"))
            .select(*keys, "b.file_id", "b.row_idx", "b.registration_id", "n_rows"))


# ---------------------------------------------------------------------------
# Loaders with their writes
# ---------------------------------------------------------------------------

def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def _log_status(it: Intake, pipeline: str, outcomes: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Run status of one loader's files from that loader's own outcomes."""
    status = R.run_status(it, outcomes=outcomes.select("pipeline", "file_id", "row_idx", "accepted"))
    status = status.where(F.col("pipeline") == pipeline)
    if files is not None:
        status = status.join(files.select("file_id").distinct(), "file_id", "left_semi")
    return status


def ingest_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Load registration exports: skip sources already loaded, quarantine rows
    without an e-mail, upsert the identity map, append Silver, log each file last."""
    it = _intake(spark, root)
    clock = default_clock(it)
    wh = _warehouse(spark)
    layout = L.registration_layout(it, skip_loaded=True)
    batch = batch_id_of(layout)
    # Files without an e-mail column are judged too (every row an error for
    # the run log) but give no rejects and no Silver rows.
    judged = _slim(L.registration_judged(it, clock=clock, layout=layout, all_files=True),
                   ~F.col("accepted") & F.col("has_email"))
    with _kept(judged):
        rejects = (judged.where(~F.col("accepted") & F.col("has_email"))
                   .select("source_file", "ingestion_time", F.col("reason").alias("reject_reason"), "raw_row"))
        wh.append_batch("registrations_rejects", rejects, batch)
        firsts = _identity_firsts(judged)
        identities = ID.upsert_identity(it.identities, ID.latest_per_learner(firsts), clock)
        wh.write_snapshot("secure_id_map", schemas.conform(identities, "secure_id_map"))
        silver, _refused = check_required(L.silver_registrations(judged), "registrations")
        wh.append_batch("registrations", silver, batch)
        status = _log_status(it, "registrations", judged, layout)
        wh.append_batch("pipeline_run_log", R.run_log_rows(status, clock).drop("pipeline"), batch)
    return wh.read("registrations").where(F.col("batch_id") == batch).select(*L.REGISTRATION_COLUMNS)


def _ingest_simple(spark: SparkSession, root: str, pipeline: str) -> DataFrame:
    it = _intake(spark, root)
    clock = default_clock(it)
    wh = _warehouse(spark)
    if pipeline == "scores":
        layout, table, rej_table, cols = L.scores_layout(it), "scores_raw", "scores_rejects", \
            L.SCORES_COLUMNS
        judged = L.scores_judged(it, clock=clock, layout=layout)
    elif pipeline == "activity":
        layout, table, rej_table, cols = L.activity_layout(it), "ka_activity", "ka_activity_rejects", \
            L.ACTIVITY_COLUMNS
        judged = L.activity_judged(it, clock=clock, layout=layout)
    else:
        layout, table, rej_table, cols = L.feedback_layout(it), "feedback", "feedback_rejects", \
            L.FEEDBACK_COLUMNS
        judged = L.feedback_judged(it, clock=clock, layout=layout)
    batch = batch_id_of(layout)
    judged = _slim(judged, ~F.col("accepted"))
    with _kept(judged):
        rejects = (judged.where(~F.col("accepted"))
                   .select("source_file", "ingestion_time", F.col("reason").alias("reject_reason"), "raw_row"))
        wh.append_batch(rej_table, rejects, batch)
        silver, _refused = check_required(judged.where("accepted"), table)
        wh.append_batch(table, silver, batch)
        status = _log_status(it, pipeline, judged)
        wh.append_batch("pipeline_run_log", R.run_log_rows(status, clock).drop("pipeline"), batch)
    return wh.read(table).where(F.col("batch_id") == batch).select(*cols)


def ingest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Load score sheets: reject incomplete and duplicate rows, append, log."""
    return _ingest_simple(spark, root, "scores")


def ingest_activity(spark: SparkSession, root: str) -> DataFrame:
    """Load learning-platform activity exports: reject rows without identity, append, log."""
    return _ingest_simple(spark, root, "activity")


def ingest_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Load feedback exports with type, free text, ratings and sentiment; log each file."""
    return _ingest_simple(spark, root, "feedback")


def _store(spark: SparkSession) -> Store:
    """A fresh store in the shared folder; the identity map has a folder of its own."""
    return Store(spark, scratch_path(spark, "store"), scratch_path(spark, "restricted"))


def ingest_raw_forms(spark: SparkSession, root: str) -> DataFrame:
    """Load registration forms from the bytes of stored CSV and workbook files."""
    it = _intake(spark, root)
    forms = routed(it.objects, "registrations")
    files, rows = as_landed(forms, write_once(read_objects(forms), "decoded-forms"))
    it = it.with_tables(files=files, rows=rows)
    store = _store(spark)
    load_files(store, it, files, default_clock(it), pipelines=["registrations"])
    return store.silver("registrations").withColumnRenamed("file_id", "object_id").select(*[c if c != "file_id" else "object_id" for c in L.REGISTRATION_COLUMNS])


def load_new_files(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled run: load every object that no loader has loaded successfully yet.

    A newer upload replaces what Silver holds of its source.
    """
    it = _intake(spark, root)
    return load_files(_store(spark), it, pending_files(it, it.runs), default_clock(it), replace=True, log_skipped=False).select("pipeline", "file_id", "status", "row_count", "error_count")


def append_silver_batch(spark: SparkSession, root: str) -> DataFrame:
    """Append one batch of registrations twice; the stored rows equal one copy."""
    it = _intake(spark, root)
    wh = _warehouse(spark)
    layout = L.registration_layout(it)
    judged = L.registration_judged(it, layout=layout)
    batch = batch_id_of(layout)
    # Both writes and the count of refused rows read one stored result.
    kept, refused = check_required(write_once(L.silver_registrations(judged), "batch-registrations"), "registrations")
    for _ in range(2):
        wh.append_batch("registrations", kept, batch)
    stored = wh.read("registrations")
    written = stored.groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
    n_refused = refused.agg(F.count(F.lit(1)).cast("long").alias("rows_refused"))
    return written.crossJoin(n_refused).select(F.col("batch_id").cast("string"), "rows_written",
                                               "rows_refused")


# ---------------------------------------------------------------------------
# Identity
# ---------------------------------------------------------------------------

def upsert_identity(spark: SparkSession, root: str) -> DataFrame:
    """Merge new learners and name changes into the identity map (new snapshot)."""
    it = _intake(spark, root)
    clock = default_clock(it)
    firsts = _identity_firsts(L.registration_judged(it, clock=clock))
    merged = ID.upsert_identity(it.identities, ID.latest_per_learner(firsts), clock)
    stored = _warehouse(spark).write_snapshot("secure_id_map", schemas.conform(merged, "secure_id_map"))
    return stored.select("learner_id", "email_canonical", "full_name_raw", "created_at", "updated_at",
                         "source_file")


def identity_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every learner's entry in the identity map, and when it held.

    The history with e-mails stays in the restricted folder.
    """
    it = _intake(spark, root)
    clock = default_clock(it)
    changes = _identity_firsts(L.registration_judged(it, clock=clock)).withColumn("updated_at", timestamp_lit(clock))
    stored = write_once(ID.identity_versions(it.identities, changes), "restricted-identity-history")
    return stored.select("learner_id", "version", "file_id", "full_name_raw", "source_file", "valid_from", "valid_to", "name_changed")


def resolve_learner(spark: SparkSession, root: str) -> DataFrame:
    """Learner id of score, activity and feedback rows: by e-mail, else a unique name."""
    it = _intake(spark, root)
    clock = default_clock(it)
    identities = _current_identities(it, clock)
    rows = _identifier_rows(it, clock)
    return ID.resolve_learner(rows, identities).select("pipeline", "file_id", "row_idx", "learner_id",
                                                        "matched_by")


def _current_identities(it: Intake, clock) -> DataFrame:
    """The identity map after all landed files; stored once, as learners are looked up in it several times."""
    def build() -> DataFrame:
        judged = memo(it, ("accepted", "registrations"), lambda: L.registration_judged(it, clock=clock))
        return write_once(ID.upsert_identity(it.identities, ID.latest_per_learner(_identity_firsts(judged)), clock), "restricted-identities")
    return memo(it, ("identities", clock), build)


def _accepted(it: Intake, pipeline: str) -> DataFrame:
    """Accepted rows of one loader with their landing time; parsed and stored once for all readers of a query."""
    judged, columns = {"registrations": (L.registration_judged, [*L.REGISTRATION_COLUMNS, "accepted", "email_canonical", "full_name"]),
                       "scores": (L.scores_judged, L.SCORES_COLUMNS), "activity": (L.activity_judged, L.ACTIVITY_COLUMNS),
                       "feedback": (L.feedback_judged, L.FEEDBACK_COLUMNS)}[pipeline]
    name = "restricted-accepted" if pipeline == "registrations" else f"accepted-{pipeline}"
    return memo(it, ("accepted", pipeline), lambda: write_once(judged(it).where("accepted").select(*columns, "landed_at"), name))


def _identifier_rows(it: Intake, clock) -> DataFrame:
    cols = ["pipeline", "file_id", "row_idx", "learner_identifier"]
    return (L.silver_scores(L.scores_judged(it, clock=clock)).withColumn("pipeline", F.lit("scores"))
            .select(*cols)
            .unionByName(L.silver_activity(L.activity_judged(it, clock=clock))
                         .withColumn("pipeline", F.lit("activity")).select(*cols))
            .unionByName(L.silver_feedback(L.feedback_judged(it, clock=clock))
                         .withColumn("pipeline", F.lit("feedback")).select(*cols)))


# ---------------------------------------------------------------------------
# Runs, rejects and the audit log
# ---------------------------------------------------------------------------

def run_status(spark: SparkSession, root: str) -> DataFrame:
    """Status and counts of each loader run per routed file."""
    return R.run_status(_intake(spark, root)).select("pipeline", "file_id", "status", "row_count",
                                                     "error_count", "message")


def validate_only(spark: SparkSession, root: str) -> DataFrame:
    """Dry run over every file: the counts each loader would log, nothing written."""
    return R.run_status(_intake(spark, root)).select("pipeline", "file_id", "status", "row_count",
                                                     "error_count")


def quarantine_files(spark: SparkSession, root: str) -> DataFrame:
    return R.quarantine_files(_intake(spark, root))


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Store the rejects of all loaders, and read back the rejected rows."""
    it = _intake(spark, root)
    clock, store = default_clock(it), _store(spark)
    load = store.begin()
    write_rejects(store, load, it, judge(it, clock), clock)
    store.commit(load)
    rows = [store.read(REJECTS[p]).where("row_idx IS NOT NULL").select(F.lit(p).alias("pipeline"), "file_id", "row_idx", "source_file", "ingestion_time", "reject_reason", "raw_row")
            for p in ("registrations", "scores", "activity")]
    return reduce(DataFrame.unionByName, rows)


def reject_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return R.reject_breakdown(_intake(spark, root))


def write_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Load every object; the earlier log and the rows that this load appends."""
    it = _intake(spark, root)
    store = _store(spark)
    load_files(store, it, it.files, default_clock(it))
    new = store.run_log().drop("file_id").select("run_id", "source", "pipeline", "status", "row_count", "error_count", "message", "timestamp")
    return it.runs.withColumn("pipeline", F.lit(None).cast("string")).select(*new.columns).unionByName(new)


def skip_processed(spark: SparkSession, root: str) -> DataFrame:
    """Routed files a loader must still process (no SUCCESS run for the source)."""
    it = _intake(spark, root)
    done = (it.runs.where(F.col("status") == "SUCCESS").select(F.col("source").alias("_src")).distinct())
    f = it.files.select("file_id", source_uri().alias("_src"), "object_name")
    r = route(f, keep=["_src"]).where(F.col("decision") == "accept")
    return r.join(done, "_src", "left_anti").select("pipeline", "file_id")


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return M.source_freshness(_intake(spark, root).runs)


def last_run(spark: SparkSession, root: str) -> DataFrame:
    return M.last_run(_intake(spark, root).runs)


def find_runs(spark: SparkSession, root: str) -> DataFrame:
    return M.find_runs(_intake(spark, root).runs)


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    return M.recent_runs(_intake(spark, root).runs)


def rows_per_file(spark: SparkSession, root: str) -> DataFrame:
    return M.rows_per_file(_registrations(_intake(spark, root)))


def current_silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of each source's latest upload only."""
    it = _intake(spark, root)
    silver = L.silver_union(it)
    latest = (it.files.groupBy(source_uri().alias("source_file"))
              .agg(F.max(F.struct("landed_at", "file_id")).alias("l"))
              .select("source_file", F.col("l.file_id").alias("file_id")))
    return (silver.join(per_file(latest, it), ["source_file", "file_id"], "left_semi")
            .select("pipeline", "source_file", "file_id", "row_idx"))


def reload_corrected_files(spark: SparkSession, root: str) -> DataFrame:
    """Load every source again, whatever the log says; its newest upload replaces earlier ones."""
    it = _intake(spark, root)
    store = _store(spark)
    load_files(store, it, it.files, default_clock(it), replace=True)
    return reduce(DataFrame.unionByName, [store.silver(p).select(F.lit(p).alias("pipeline"), "file_id", "row_idx", "source_file") for p in SILVER])


# ---------------------------------------------------------------------------
# Gold
# ---------------------------------------------------------------------------

def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    it = _intake(spark, root)
    return G.build_dim_date(spark, G.run_date_of(it.files))


def build_dim_field(spark: SparkSession, root: str) -> DataFrame:
    return G.build_dim_field(spark)


def build_dim_provider(spark: SparkSession, root: str) -> DataFrame:
    return G.build_dim_provider(spark)


def build_dim_cohort(spark: SparkSession, root: str) -> DataFrame:
    return G.build_dim_cohort(_registrations(_intake(spark, root)))


def build_dim_institution(spark: SparkSession, root: str) -> DataFrame:
    it = _intake(spark, root)
    return G.build_dim_institution(_registrations(it), it.institutions)


def build_dim_learner(spark: SparkSession, root: str) -> DataFrame:
    it = _intake(spark, root)
    return G.build_dim_learner(_registrations(it), it.learners)


def build_bridge_learner_field(spark: SparkSession, root: str) -> DataFrame:
    return G.build_bridge(_registrations(_intake(spark, root)), G.build_dim_field(spark))


def learner_rollup(spark: SparkSession, root: str) -> DataFrame:
    return G.learner_rollup(_registrations(_intake(spark, root)))


def distinct_members(spark: SparkSession, root: str) -> DataFrame:
    regs = _registrations(_intake(spark, root))
    cohorts = G.cohort_months(regs).select(F.lit("cohort").alias("kind"), F.col("cohort_id").alias("value"))
    schools = G.school_names(regs).select(F.lit("institution").alias("kind"),
                                          F.col("institution_name").alias("value"))
    return cohorts.unionByName(schools)


def _star(regs: DataFrame, spark: SparkSession) -> DataFrame:
    dim_field = G.build_dim_field(spark)
    bridge = G.build_bridge(regs, dim_field)
    cohorts = G.build_dim_cohort(regs).select("cohort_id", F.col("cohort_name").alias("cohort_display"))
    # Both dimensions are small: five fields, one row per cohort month.
    return (bridge.join(F.broadcast(dim_field), "field_id")
            .join(F.broadcast(cohorts), "cohort_id"))


def enrollment_star_join(spark: SparkSession, root: str) -> DataFrame:
    star = _star(_registrations(_intake(spark, root)), spark)
    return star.select("learner_id", "field_name", F.col("cohort_display").alias("cohort_name"), "source")


def enrollments_per_program_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Distinct learners per programme field and cohort month."""
    star = _star(_registrations(_intake(spark, root)), spark)
    return (star.groupBy("field_name", "cohort_id")
            .agg(F.count_distinct("learner_id").cast("long").alias("learners")))


def approx_distinct_learners(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct learners per programme and cohort."""
    regs = _registrations(_intake(spark, root))
    return (regs.groupBy("program_selection", "cohort_name")
            .agg(F.approx_count_distinct("learner_id", rsd=0.01).cast("long").alias("learners_est")))


def _current_gold(it: Intake) -> G.Gold:
    return G.Gold(dim_institution=it.institutions, dim_learner=it.learners)


def backfill_gold(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the seven Gold tables and store them, dimensions first."""
    it = _intake(spark, root)
    # Gold reads stored Silver: registrations are written once to the shared
    # folder, and every dimension reads that table.
    regs = _stored(spark, _registrations(it), "silver-registrations")
    gold = G.backfill(regs, _current_gold(it), G.run_date_of(it.files))
    stored = G.write_gold(gold, scratch_path(spark, "gold"))
    return G.gold_counts(stored)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh table in the shared folder and read it back
    (cuts lineage; later readers scan the table instead of recomputing)."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def incremental_gold(spark: SparkSession, root: str) -> DataFrame:
    """Update Gold with the registrations that landed after a cut-off, and give the learner dimension.

    The state at the cut-off, the median landing time of registration files, is built and
    stored first; the update reads it back, as a scheduled run would.
    """
    it = _intake(spark, root)
    base = scratch_path(spark, "gold-state")
    initial_state(it, default_cutoff(it)).write(f"{base}/before")
    return update(GoldState.read(spark, f"{base}/before"), it).write(f"{base}/after").gold.dim_learner


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the 17 tables (if missing) and list their declared columns."""
    schemas.create_tables(spark, scratch_path(spark, "tables"))
    return schemas.table_catalog(spark)


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the 17 tables after a full load and backfill."""
    it = _intake(spark, root)
    clock = default_clock(it)
    judged = judge(it, clock)
    regs = judged["registrations"].where("accepted")
    gold = G.backfill(regs, _current_gold(it), G.run_date_of(it.files))
    unreadable = write_once(R.quarantine_files(it).select("pipeline"), "unreadable")
    outcomes = reduce(DataFrame.unionByName, [rows.select("pipeline", "file_id", "row_idx", "accepted") for rows in judged.values()])
    tables = {"secure_id_map": ID.upsert_identity(it.identities, ID.latest_per_learner(_identity_firsts(regs)), clock),
              "pipeline_run_log": it.runs.select("source").unionByName(R.run_status(it, outcomes=outcomes).select(F.col("source_file").alias("source")))}
    for pipeline, rows in judged.items():
        tables[SILVER[pipeline]] = rows.where("accepted")
        tables[REJECTS[pipeline]] = rows.where("rejected").select("pipeline").unionByName(unreadable.where(F.col("pipeline") == pipeline))
    tables.update({k: v for k, v in gold.tables().items()})
    return M.table_counts({t: tables[t] for t in schemas.TABLE_COLUMNS})


# ---------------------------------------------------------------------------
# Arrival notifications
# ---------------------------------------------------------------------------

def normalize_file_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per notification id with bucket and object name, earliest delivery."""
    return normalize_events(_intake(spark, root).events)


# ---------------------------------------------------------------------------
# Marts
# ---------------------------------------------------------------------------

def _resolved(it: Intake, pipeline: str) -> DataFrame:
    rows = _accepted(it, pipeline).select(F.lit(pipeline).alias("pipeline"), "file_id", "row_idx", "learner_identifier")
    return ID.resolve_learner(rows, _current_identities(it, default_clock(it)))


def expand_multi_field(spark: SparkSession, root: str) -> DataFrame:
    """Score rows of field 'Both' as one row per programme field."""
    return MT.expand_multi_field(L.silver_scores(L.scores_judged(_intake(spark, root))))


def _fact_scores(it: Intake, cohorts: DataFrame | None = None) -> DataFrame:
    resolved = _stored(it.spark, _resolved(it, "scores").select("file_id", "row_idx", "learner_id"),
                       "resolved-scores")
    return MT.fact_scores(_accepted(it, "scores"), resolved, G.build_dim_field(it.spark), cohorts)


def fact_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score fact per learner, cohort month and field; stored partitioned by cohort."""
    it = _intake(spark, root)
    fact = _fact_scores(it)
    path = scratch_path(spark, "fact_scores")
    fact.write.partitionBy("cohort_id").parquet(path)
    return spark.read.parquet(path).select("learner_id", "cohort_id", "field_id", "quiz_score", "quiz_pct",
                                           "ka_score", "learning_minutes", "n_rows")


def scores_v1(spark: SparkSession, root: str) -> DataFrame:
    """Relative score, total score and rank within cohort and field."""
    return MT.scores_v1(_fact_scores(_intake(spark, root)))


def score_sheet_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """The cohort month of each score sheet, from its name or its landing time."""
    return reports.score_sheet_cohorts(_intake(spark, root).files)


def engagement_progress(spark: SparkSession, root: str) -> DataFrame:
    """Minutes and mastered skills that learners gained between activity exports."""
    it = _intake(spark, root)
    return reports.engagement_progress(_accepted(it, "activity"), _resolved(it, "activity"), it.files)


def board_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Registrations, returning learners and scores per cohort, and their trend."""
    it = _intake(spark, root)
    registrations = _accepted(it, "registrations").select("learner_id", "cohort_name")
    cohorts = write_once(reports.score_sheet_cohorts(it.files).select("file_id", "cohort_id"), "sheet-cohorts")
    scores = write_once(MT.scores_v1(_fact_scores(it, cohorts)), "board-scores")
    return reports.board_kpis(registrations, scores)


def channel_performance(spark: SparkSession, root: str) -> DataFrame:
    """Which channels bring registrations, and learners who then study."""
    return reports.channel_performance(_registrations(_intake(spark, root)), fact_engagement(spark, root))


def admin_learner_view(spark: SparkSession, root: str) -> DataFrame:
    """Each learner's enrolments, activity and scores in one row without personal data."""
    it = _intake(spark, root)
    registrations = _accepted(it, "registrations").select(*L.REGISTRATION_COLUMNS)
    cohorts = write_once(reports.score_sheet_cohorts(it.files).select("file_id", "cohort_id"), "sheet-cohorts")
    scores = write_once(MT.scores_v1(_fact_scores(it, cohorts)).select("learner_id", "total_score"), "admin-scores")
    engagement = write_once(_fact_engagement(it), "admin-engagement")
    feedback = write_once(_resolved(it, "feedback").select("learner_id"), "admin-feedback")
    return reports.admin_learner_view(G.build_dim_learner(registrations, it.learners), _star(registrations, spark), engagement, scores, feedback)


def pii_leak_scan(spark: SparkSession, root: str) -> DataFrame:
    """Silver cells that hold a learner's e-mail address."""
    it = _intake(spark, root)
    clock = default_clock(it)
    silver = judge(it, clock)
    identities = write_once(ID.upsert_identity(it.identities, ID.latest_per_learner(_identity_firsts(silver["registrations"])), clock), "restricted-identities")
    columns = {"registrations": L.REGISTRATION_COLUMNS, "scores": L.SCORES_COLUMNS, "activity": L.ACTIVITY_COLUMNS, "feedback": L.FEEDBACK_COLUMNS}
    return reduce(DataFrame.unionByName, [reports.address_leaks(rows.where("accepted").select("pipeline", *columns[p]), identities) for p, rows in silver.items()])


def fact_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Latest activity snapshot per learner with a weighted composite."""
    return _fact_engagement(_intake(spark, root))


def _fact_engagement(it: Intake) -> DataFrame:
    return MT.fact_engagement(_accepted(it, "activity"), _resolved(it, "activity"))


def fact_feedback(spark: SparkSession, root: str) -> DataFrame:
    return MT.fact_feedback(L.silver_feedback(L.feedback_judged(_intake(spark, root))))


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of feedback text without a supplied label (default word-list scorer)."""
    fb = L.silver_feedback(L.feedback_judged(_intake(spark, root)))
    return score_unlabelled(fb).select("feedback_id", "file_id", "row_idx", "sentiment_score",
                                       "sentiment_label", "model_version")


def pivot_sentiment(spark: SparkSession, root: str) -> DataFrame:
    it = _intake(spark, root)
    return MT.pivot_sentiment(it, L.feedback_layout(it))


def standardize_answers(spark: SparkSession, root: str) -> DataFrame:
    """Yes/no answers as 1/0 and repaired escapes (follow and training-time questions)."""
    it = _intake(spark, root)
    from vellum.plans.common import cell
    reg_lay = L.registration_layout(it).where(F.col("linkedin_pos").isNotNull())
    reg = (join_files(it.rows, reg_lay.where("readable").select("file_id", "linkedin_pos"), it)
           .select("file_id", "row_idx", cell("linkedin_pos").alias("answer_cell")))
    fb_lay = L.feedback_layout(it).where(F.col("readable") & (F.col("time_q_pos") >= 0))
    fb = (join_files(it.rows, fb_lay.select("file_id", "time_q_pos"), it)
          .select("file_id", "row_idx", cell("time_q_pos").alias("answer_cell")))
    return MT.standardize_answers(reg, fb)


def strict_validation(spark: SparkSession, root: str) -> DataFrame:
    """Score and activity number cells that are present but unparseable."""
    it = _intake(spark, root)
    from vellum.plans.common import cell
    sj = L.scores_judged(it).where("accepted")
    lay = L.scores_layout(it).select("file_id", "quiz_pos", "quiz_pct_pos", "ka_pos", "minutes_pos")
    sc = (join_files(sj.select("file_id", "row_idx", "cells"), lay, it)
          .select("file_id", "row_idx", cell("quiz_pos").alias("quiz_raw"),
                  cell("quiz_pct_pos").alias("quiz_pct_raw"), cell("ka_pos").alias("ka_score_raw"),
                  cell("minutes_pos").alias("minutes_raw")))
    act = L.activity_judged(it).where("accepted")
    return (MT.strict_validation(sc, "scores", ["quiz", "quiz_pct", "ka_score", "minutes"])
            .unionByName(MT.strict_validation(act, "activity", L.ACTIVITY_COUNTER_NAMES)))


def cohort_conversion(spark: SparkSession, root: str) -> DataFrame:
    return MT.cohort_conversion(_intake(spark, root))


def fact_web_traffic(spark: SparkSession, root: str) -> DataFrame:
    return MT.fact_web_traffic(_intake(spark, root))


def ingest_social_metrics(spark: SparkSession, root: str) -> DataFrame:
    return MT.ingest_social_metrics(_intake(spark, root))


def ingest_competitor_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Competitors' metrics by date from matrix-like workbooks; competitors have a dimension of their own."""
    base = scratch_path(spark, "competitors")
    metrics = write_once(exports.competitor_metrics(_intake(spark, root).objects), "competitor-metrics")
    exports.dim_competitor(metrics).write.parquet(f"{base}/dim_competitor")
    names = spark.read.parquet(f"{base}/dim_competitor")
    metrics.join(names, "competitor").drop("competitor").write.parquet(f"{base}/fact_competitor")
    return spark.read.parquet(f"{base}/fact_competitor").join(names, "competitor_id").select("competitor", "metric", "metric_date", "value")


def social_metrics_daily(spark: SparkSession, root: str) -> DataFrame:
    """Visitors and engagement of the company page by day; each stored export is logged."""
    objects, base = _intake(spark, root).objects, scratch_path(spark, "social")
    kinds = [exports.export_rows(objects, prefix) for prefix in (exports.VISITORS, exports.ENGAGEMENT)]
    exports.social_metrics_daily(*[rows for _, rows in kinds]).write.parquet(f"{base}/social_metrics_daily")
    for files, rows in kinds:
        exports.export_log(files, rows).write.mode("append").parquet(f"{base}/run_log")
    return spark.read.parquet(f"{base}/social_metrics_daily")


def ingest_video_metrics(spark: SparkSession, root: str) -> DataFrame:
    return MT.ingest_video_metrics(_intake(spark, root))


def fact_marketing_reach(spark: SparkSession, root: str) -> DataFrame:
    """Daily reach per channel, content and campaign across social, video and web."""
    return MT.marketing_reach(_intake(spark, root), grain="day")


def reach_to_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Monthly reach next to the registrations of the cohort window holding it."""
    it = _intake(spark, root)
    regs = _registrations(it)
    return MT.reach_to_registrations(MT.marketing_reach(it), regs, G.build_dim_cohort(regs))


def audience_views(spark: SparkSession, root: str) -> DataFrame:
    """The public, aggregate-only view: enrolments per field and cohort.

    The admin, marketing and board views are in :mod:`vellum.plans.views`.
    """
    from vellum.plans.views import audience_views as views
    it = _intake(spark, root)
    return views(_registrations(it), spark)["public"]


# ---------------------------------------------------------------------------
# Scans and streams
# ---------------------------------------------------------------------------

def scan_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write every readable CSV object as a real CSV file, then read them all
    back in one positional scan."""
    from vellum.sources.csv_scan import scan_csv_exports, write_csv_exports
    it = _intake(spark, root)
    files = it.files.where(F.lower("object_name").endswith(".csv") & F.col("header").isNotNull()
                           & F.col("read_error").isNull()).select("file_id", "header")
    rows = join_files(it.rows, files.select("file_id"), it)
    path = scratch_path(spark, "csv")
    write_csv_exports(files, rows, path)
    width = (files.select(F.size("header").alias("w"))
             .unionByName(rows.select(F.size("cells").alias("w")))
             .agg(F.max("w")).first()[0]) or 1
    return scan_csv_exports(spark, path, int(width))


def scan_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Write every readable workbook object as an .xlsx file, then read the
    first sheet of all of them back into the positional Bronze frame."""
    from vellum.sources.workbooks import scan_workbooks as scan, write_workbooks
    it = _intake(spark, root)
    files = it.files.where(F.lower("object_name").endswith(".xlsx") & F.col("header").isNotNull()
                           & F.col("read_error").isNull()).select("file_id", "header")
    rows = join_files(it.rows, files.select("file_id"), it)
    path = scratch_path(spark, "xlsx")
    write_workbooks(files, rows, path)
    return scan(spark, path)


def stream_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Notifications as a stream in delivery order, stopped once and resumed
    from the checkpoint; the final table keeps one row per notification."""
    from vellum.streaming.ingest import dedup_events_stream, median_time, read_events_table, stage_by_time
    it = _intake(spark, root)
    base = scratch_path(spark, "events-stream")
    arrivals = f"{base}/arrivals"
    table, checkpoint = f"{base}/table", f"{base}/checkpoint"
    # First half of the deliveries arrives, the stream runs and stops; the
    # rest arrives and the stream resumes from its checkpoint.
    mid = median_time(it.events, "received_at")
    stage_by_time(it.events.where(F.col("received_at") <= mid), "received_at", arrivals, pieces=4)
    dedup_events_stream(spark, arrivals, table, checkpoint)
    stage_by_time(it.events.where(F.col("received_at") > mid), "received_at", arrivals, pieces=4)
    dedup_events_stream(spark, arrivals, table, checkpoint)
    return read_events_table(spark, table)


def stream_ingest_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed objects as a stream in landing order feeding the four loaders,
    stopped once and resumed; returns the run rows each object produced."""
    from vellum.streaming.ingest import ingest_files_stream, median_time, stage_by_time
    it = _intake(spark, root)
    base = scratch_path(spark, "files-stream")
    arrivals, checkpoint = f"{base}/arrivals", f"{base}/checkpoint"
    store, clock = _store(spark), default_clock(it)
    # Objects landed up to the median time arrive first; the stream stops and
    # resumes from its checkpoint when the rest arrives.
    mid = median_time(it.files, "landed_at")
    stage_by_time(it.files.where(F.col("landed_at") <= mid), "landed_at", arrivals, pieces=2)
    ingest_files_stream(it, arrivals, store, checkpoint, clock)
    stage_by_time(it.files.where(F.col("landed_at") > mid), "landed_at", arrivals, pieces=1)
    ingest_files_stream(it, arrivals, store, checkpoint, clock)
    return store.run_log().select("pipeline", "file_id", "status", "row_count")


def ingest_from_events(spark: SparkSession, root: str) -> DataFrame:
    """Load the uploads that notifications refer to, once per upload."""
    it = _intake(spark, root)
    events = normalize_events(it.events)
    files = it.files.select("file_id", "bucket", "object_name", "landed_at")
    cand = events.join(per_file(files, it), ["bucket", "object_name"])
    within = F.col("landed_at") <= F.col("received_at") + F.expr("INTERVAL 1 HOUR")
    picked = (cand.groupBy("event_id")
              .agg(F.max(F.when(within, F.struct("landed_at", "file_id"))).alias("late"),
                   F.min(F.struct("landed_at", "file_id")).alias("early"))
              .select(F.coalesce(F.col("late.file_id"), F.col("early.file_id")).alias("file_id"))
              .distinct())
    return (load_files(_store(spark), it, it.files.join(picked, "file_id", "left_semi"), default_clock(it))
            .select("pipeline", "file_id", "status", "row_count", "error_count"))
