"""The four loaders: registrations, scores, activity and feedback.

Each loader is a pair of functions:

* ``*_layout(intake)`` – one row per routed object with gate result and
  resolved column positions (file-level, no shuffle);
* ``*_judged(intake, ...)`` – one row per data row of the readable,
  gate-passing objects with ``accepted``/``reason`` and the Silver columns.

``silver_*`` keeps the accepted rows in the Silver table's column order;
rejects and run status are derived generically in :mod:`vellum.plans.runs`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions import canonical_email, pseudonymize
from vellum.functions.classify import (derive_field, feedback_type_from_path, program_from_path,
                                       where_heard_category)
from vellum.functions.parse import (normalize_gpa, parse_count, parse_number, parse_plain_double,
                                    parse_timestamp, python_float_text)
from vellum.functions.text import (FLAG_CAP, ID_CAP, LABEL_CAP, blank_to_null, clean_cell, clean_text,
                                   cut, is_missing, strip_ws)
from vellum.operators.headers import (ACTIVITY_COUNTERS, ACTIVITY_IDENTITY_ALIASES, EMAIL_ALIASES,
                                      FORM_ID_ALIASES, GPA_ALIASES, KA_SCORE_ALIASES, REG_EXACT,
                                      SCORE_EMAIL_ALIASES, USER_ALIASES, first_alias, gate_expression,
                                      linkedin_position, position_of, rating2_position, rating_position)
from vellum.plans.common import (attach_rows, base_layout, cell, clock_lit, default_clock, join_files, json_keys,
                                 memo, per_file)
from vellum.sources.intake import Intake

SCHEMA_VERSION = "v1"
PROVIDER_CODE = "khan_academy"
UNKNOWN_COHORT = "Unknown"

# Feedback headers that never count as free text (exact case).
FEEDBACK_NON_TEXT = ["ID", "Start time", "Completion time", "Email", "Name", "Last modified time"]
SENTIMENT_LABEL_HEADERS = ["sentiment_label", "Sentiment", "sentiment"]
SENTIMENT_SCORE_HEADERS = ["sentiment_score", "Sentiment score"]
FEEDBACK_TEXT_CAP = 100_000


def _ck(intake: Intake, clock: datetime | None) -> datetime:
    return clock if clock is not None else default_clock(intake)


def _gated(layout: DataFrame) -> DataFrame:
    passed, reason = gate_expression(F.col("pipeline"))
    return layout.withColumns({"passed": F.coalesce(passed, F.lit(False)), "gate_reason": reason,
                               "raw_keys": json_keys("hdr")})


# ---------------------------------------------------------------------------
# Registrations
# ---------------------------------------------------------------------------

def registration_layout(intake: Intake, skip_loaded: bool = False) -> DataFrame:
    """Routed registration files with resolved positions.

    ``skip_loaded`` leaves out sources that already have a SUCCESS run.
    """
    return memo(intake, ("registration_layout", skip_loaded),
                lambda: _registration_layout(intake, skip_loaded))


def _registration_layout(intake: Intake, skip_loaded: bool) -> DataFrame:
    extra = {"program_selection": program_from_path("object_name"),
             "email_pos": first_alias("hkey", EMAIL_ALIASES),
             "id_pos": first_alias("hkey", FORM_ID_ALIASES),
             "gpa_pos": first_alias("hkey", GPA_ALIASES),
             "linkedin_pos": linkedin_position("hkey")}
    extra.update({f"{name}_pos": position_of("hdr", header) for name, header in REG_EXACT.items()})
    lay = base_layout(intake, "registrations", extra=extra)
    if skip_loaded:
        done = (intake.runs.where(F.col("status") == "SUCCESS")
                .select(F.col("source").alias("source_file")).distinct())
        lay = lay.join(done, "source_file", "left_anti")
    return _gated(lay)


def registration_cells(intake: Intake, layout: DataFrame, all_files: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Data rows of registration files with every parsed column.

    With ``all_files`` the gate is ignored, so files without an e-mail column
    are included (their rows are all rejected).  ``keep`` lists further columns
    of the layout.
    """
    lay = layout if not all_files else layout.withColumn("passed", F.lit(True))
    r = attach_rows(intake, lay)
    email = strip_ws(cell("email_pos"))
    return r.select(
        "file_id", "row_idx", "cells", "raw_keys", "pipeline", "source_file", "landed_at",
        "program_selection", "bucket", "object_name",
        F.col("email_pos").isNotNull().alias("has_email"),
        email.alias("email_stripped"),
        strip_ws(cell("id_pos")).alias("form_id"),
        parse_timestamp(cell("start_time_pos")).alias("start_time"),
        parse_timestamp(cell("completion_time_pos")).alias("completion_time"),
        parse_timestamp(cell("last_modified_time_pos")).alias("last_modified_time"),
        clean_text(cell("full_name_pos")).alias("full_name"),
        clean_text(cell("highschool_name_pos")).alias("highschool_name"),
        clean_text(cell("citizenship_pos")).alias("citizenship"),
        clean_text(cell("commitment_per_week_pos")).alias("commitment_per_week"),
        clean_text(cell("grade_pos")).alias("grade"),
        clean_text(cell("telegram_username_pos")).alias("telegram_username"),
        cell("gpa_pos").alias("gpa_raw"),
        normalize_gpa(cell("gpa_pos")).alias("gpa_4_scale"),
        where_heard_category(cell("where_heard_pos")).alias("where_heard_category"),
        cut(clean_text(cell("linkedin_pos")), FLAG_CAP).alias("linkedin_follow"),
        *keep,
    )


def start_times(intake: Intake, layout: DataFrame, all_files: bool = False) -> DataFrame:
    """Start times of registration rows alone; all that they need of a file is a position."""
    files = layout.where(F.col("readable") & (F.lit(all_files) | F.col("passed"))).select("file_id", "start_time_pos")
    return join_files(intake.rows, files, intake).select("file_id", parse_timestamp(cell("start_time_pos")).alias("start_time"))


def cohort_per_file(cells: DataFrame) -> DataFrame:
    """``yyyy-MM`` of each file's earliest parsed start time, or ``Unknown``.

    An aggregate to one row per file (partial aggregation before the shuffle,
    so a file holding many rows does not concentrate in one task).
    """
    return (cells.groupBy("file_id")
            .agg(F.min("start_time").alias("_first_start"))
            .select("file_id", F.coalesce(F.date_format("_first_start", "yyyy-MM"),
                                          F.lit(UNKNOWN_COHORT)).alias("cohort_name")))


def registration_judged(intake: Intake, skip_loaded: bool = False, clock: datetime | None = None,
                        layout: DataFrame | None = None, all_files: bool = False) -> DataFrame:
    """Every data row of readable registration files, judged and parsed."""
    if layout is None:
        return memo(intake, ("registration_judged", skip_loaded, _ck(intake, clock), all_files),
                    lambda: registration_judged(intake, skip_loaded, clock,
                                                registration_layout(intake, skip_loaded), all_files))
    # The cohort joins the layout, not the rows, so that these are placed once.  A left join
    # falls away, with its pass over all rows, where nothing reads the cohort.
    cohorts = cohort_per_file(start_times(intake, layout, all_files=all_files))
    cells = registration_cells(intake, layout.join(per_file(cohorts, intake), "file_id", "left"), all_files=all_files, keep=["cohort_name"])
    missing = ~F.col("has_email") | is_missing(F.col("email_stripped"))
    form_id = F.when(F.col("form_id").isNull() | (F.col("form_id") == ""),
                     F.col("row_idx").cast("string")).otherwise(F.col("form_id"))
    return cells.withColumns({
        "accepted": ~missing,
        "reason": F.when(missing, F.lit("invalid_email")),
        "email_canonical": F.when(~missing, canonical_email("email_stripped")),
        "learner_id": F.when(~missing, pseudonymize("email_stripped")),
        "registration_id": F.concat_ws("_", "program_selection", "cohort_name", form_id),
        "ingestion_time": clock_lit(clock, intake),
        "schema_version": F.lit(SCHEMA_VERSION),
    })


REGISTRATION_COLUMNS = [
    "registration_id", "learner_id", "start_time", "completion_time", "last_modified_time",
    "highschool_name", "citizenship", "commitment_per_week", "grade", "gpa_4_scale",
    "telegram_username", "where_heard_category", "linkedin_follow", "program_selection",
    "cohort_name", "source_file", "file_id", "row_idx", "ingestion_time", "schema_version",
]


def silver_registrations(judged: DataFrame) -> DataFrame:
    return judged.where("accepted").select(*REGISTRATION_COLUMNS)


def identity_rows(judged: DataFrame) -> DataFrame:
    """Identity side of accepted registration rows (e-mail and name)."""
    return (judged.where("accepted")
            .select("learner_id", "email_canonical",
                    F.coalesce("full_name", F.lit("")).alias("full_name_raw"),
                    "source_file", "file_id", "row_idx"))


# ---------------------------------------------------------------------------
# Scores
# ---------------------------------------------------------------------------

def scores_layout(intake: Intake) -> DataFrame:
    return memo(intake, ("scores_layout",), lambda: _gated(base_layout(intake, "scores", extra={
        "email_pos": first_alias("hkey", SCORE_EMAIL_ALIASES),
        "user_pos": first_alias("hkey", USER_ALIASES),
        "name_pos": first_alias("hkey", ["Name"]),
        "cohort_pos": first_alias("hkey", ["Cohort"]),
        "quiz_pos": first_alias("hkey", ["Quiz score"]),
        "quiz_pct_pos": first_alias("hkey", ["Quiz percentage"]),
        "ka_pos": first_alias("hkey", KA_SCORE_ALIASES),
        "minutes_pos": first_alias("hkey", ["Learning Minutes"]),
    })))


def _score_identity() -> Column:
    return F.coalesce(clean_cell(cell("email_pos")), clean_cell(cell("user_pos")),
                      clean_cell(cell("name_pos")))


def _label_cell(pos: str) -> Column:
    """Cleaned label cell; blank and null tokens become ''."""
    return F.coalesce(clean_cell(cell(pos)), F.lit(""))


def scores_parsed(intake: Intake, layout: DataFrame | None = None) -> DataFrame:
    """Data rows of score files with identity, cohort, field, numbers and hash."""
    layout = layout if layout is not None else scores_layout(intake)
    r = attach_rows(intake, layout)
    cohort_full = _label_cell("cohort_pos")
    r = r.select(
        "file_id", "row_idx", "cells", "raw_keys", "pipeline", "source_file", "landed_at",
        _score_identity().alias("ident_full"),
        cohort_full.alias("cohort_full"),
        derive_field(cohort_full).alias("field_full"),
        parse_number(cell("quiz_pos")).alias("quiz_score"),
        parse_number(cell("quiz_pct_pos")).alias("quiz_pct"),
        parse_number(cell("ka_pos")).alias("ka_score"),
        parse_number(cell("minutes_pos")).alias("learning_minutes"),
    )
    # One lambda for all numbers: written out for each of them, the generated code gets too long to compile.
    numbers = F.transform(F.array("quiz_score", "ka_score", "learning_minutes"), python_float_text)
    fingerprint = F.concat_ws("|", "ident_full", "cohort_full", "field_full", numbers)
    return r.withColumn("row_hash", F.when(F.col("ident_full").isNotNull(), F.sha2(fingerprint, 256)))


def mark_duplicates(df: DataFrame, keys: list[str], order: str = "row_idx",
                    flag: str = "is_duplicate") -> DataFrame:
    """Flag every row but the first (by ``order``) of each key group.

    The first row per group is found by an aggregate (partial aggregation,
    then a shuffle of one row per group and map task) and joined back, so a
    key group holding many rows never has to be sorted inside one task.
    """
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first"))
    return (df.join(firsts, keys)
            .withColumn(flag, F.col(order) != F.col("_first"))
            .drop("_first"))


def scores_judged(intake: Intake, clock: datetime | None = None,
                  layout: DataFrame | None = None) -> DataFrame:
    if layout is None:
        return memo(intake, ("scores_judged", _ck(intake, clock)),
                    lambda: scores_judged(intake, clock, scores_layout(intake)))
    parsed = scores_parsed(intake, layout)
    complete = F.col("ident_full").isNotNull()
    with_ident = mark_duplicates(parsed.where(complete), ["file_id", "row_hash"])
    no_ident = parsed.where(~complete).withColumn("is_duplicate", F.lit(False))
    out = with_ident.unionByName(no_ident)
    return out.withColumns({
        "accepted": complete & ~F.col("is_duplicate"),
        "reason": F.when(~complete, F.lit("incomplete")).when(F.col("is_duplicate"), F.lit("duplicate")),
        "learner_identifier": cut(F.col("ident_full"), ID_CAP),
        "cohort": cut(F.col("cohort_full"), LABEL_CAP),
        "field": cut(F.col("field_full"), LABEL_CAP),
        "total_points_pct": F.lit(None).cast("double"),
        "rank": F.lit(None).cast("long"),
        "ingestion_time": clock_lit(clock, intake),
    })


SCORES_COLUMNS = [
    "learner_identifier", "cohort", "field", "quiz_score", "quiz_pct", "ka_score",
    "learning_minutes", "total_points_pct", "rank", "source_file", "file_id", "row_idx",
    "ingestion_time", "row_hash",
]


def silver_scores(judged: DataFrame) -> DataFrame:
    return judged.where("accepted").select(*SCORES_COLUMNS)


def scores_skip_layout(intake: Intake) -> DataFrame:
    """Score-prefixed files with an activity hint: logged SKIPPED by scores."""
    return base_layout(intake, "scores", decision="skip")


# ---------------------------------------------------------------------------
# Activity
# ---------------------------------------------------------------------------

def activity_layout(intake: Intake) -> DataFrame:
    def build() -> DataFrame:
        extra = {"ident_pos": first_alias("hkey_us", ACTIVITY_IDENTITY_ALIASES)}
        extra.update({f"{name}_pos": position_of("hkey_us", header) for name, header in ACTIVITY_COUNTERS})
        return _gated(base_layout(intake, "activity", extra=extra))
    return memo(intake, ("activity_layout",), build)


ACTIVITY_COUNTER_NAMES = [name for name, _ in ACTIVITY_COUNTERS]


def activity_judged(intake: Intake, clock: datetime | None = None,
                    layout: DataFrame | None = None) -> DataFrame:
    if layout is None:
        return memo(intake, ("activity_judged", _ck(intake, clock)),
                    lambda: activity_judged(intake, clock, activity_layout(intake)))
    r = attach_rows(intake, layout)
    ident = F.coalesce(clean_cell(cell("ident_pos")), clean_cell(F.get(F.col("cells"), 0)))
    counters = [parse_count(cell(f"{n}_pos")).alias(n) for n in ACTIVITY_COUNTER_NAMES]
    raw_counters = [cell(f"{n}_pos").alias(f"{n}_raw") for n in ACTIVITY_COUNTER_NAMES]
    r = r.select("file_id", "row_idx", "cells", "raw_keys", "pipeline", "source_file", "landed_at",
                 ident.alias("learner_identifier"), *counters, *raw_counters)
    complete = F.col("learner_identifier").isNotNull()
    return r.withColumns({
        "accepted": complete,
        "reason": F.when(~complete, F.lit("incomplete")),
        "provider_id": F.lit(PROVIDER_CODE),
        "ingestion_time": clock_lit(clock, intake),
    })


ACTIVITY_COLUMNS = ["learner_identifier", "provider_id", *ACTIVITY_COUNTER_NAMES,
                    "source_file", "file_id", "row_idx", "ingestion_time"]


def silver_activity(judged: DataFrame) -> DataFrame:
    return judged.where("accepted").select(*ACTIVITY_COLUMNS)


# ---------------------------------------------------------------------------
# Feedback
# ---------------------------------------------------------------------------

def feedback_layout(intake: Intake) -> DataFrame:
    return memo(intake, ("feedback_layout",), lambda: _feedback_layout(intake))


def _feedback_layout(intake: Intake) -> DataFrame:
    # Positions whose cells are free text: all but the rating columns and
    # the fixed form columns.
    excluded = F.array(*[F.lit(h) for h in FEEDBACK_NON_TEXT])
    r1 = F.coalesce(rating_position("hkey"), F.lit(-1))
    r2 = F.coalesce(rating2_position("hkey"), F.lit(-1))
    text_pos = F.filter(
        F.sequence(F.lit(0), F.size("hdr") - 1),
        lambda i: ~F.array_contains(excluded, F.get(F.col("hdr"), i)) & (r1 != i) & (r2 != i))
    extra = {
        "feedback_type": feedback_type_from_path("object_name"),
        "id_pos": position_of("hdr", "ID"),
        "email_pos": position_of("hdr", "Email"),
        "name_pos": position_of("hdr", "Name"),
        "rating_pos": rating_position("hkey"),
        "rating2_pos": rating2_position("hkey"),
        "label_pos": first_alias("hdr", SENTIMENT_LABEL_HEADERS, lower=False),
        "score_pos": first_alias("hdr", SENTIMENT_SCORE_HEADERS, lower=False),
        "model_pos": position_of("hdr", "model_version"),
        "time_q_pos": F.array_position(
            F.transform("hdr", lambda h: h.startswith("Was the training time convenient")), True) - 1,
        "text_pos": F.when(F.size("hdr") > 0, text_pos).otherwise(F.array().cast("array<int>")),
    }
    return _gated(base_layout(intake, "feedback", extra=extra))


def _rating_cell(pos: str) -> Column:
    return F.when(F.col(pos).isNotNull(), F.coalesce(strip_ws(cell(pos)), F.lit("")))


def feedback_judged(intake: Intake, clock: datetime | None = None,
                    layout: DataFrame | None = None) -> DataFrame:
    if layout is None:
        return memo(intake, ("feedback_judged", _ck(intake, clock)),
                    lambda: feedback_judged(intake, clock, feedback_layout(intake)))
    r = attach_rows(intake, layout)
    form_id = blank_to_null(cell("id_pos"))
    fallback_id = F.concat(F.col("source_file"), F.lit("_"), F.col("row_idx").cast("string"))
    ident = F.when(F.col("email_pos").isNotNull(), clean_cell(cell("email_pos"))) \
        .otherwise(clean_cell(cell("name_pos")))
    texts = F.filter(F.transform("text_pos", lambda i: strip_ws(F.get(F.col("cells"), i))),
                     lambda t: t.isNotNull() & (t != ""))
    text = F.when(F.size(texts) > 0, F.substring(F.array_join(texts, "\n"), 1, FEEDBACK_TEXT_CAP))
    return r.select(
        "file_id", "row_idx", "cells", "raw_keys", "pipeline", "source_file", "landed_at",
        "feedback_type", "time_q_pos",
        cut(F.coalesce(form_id, fallback_id), ID_CAP).alias("feedback_id"),
        F.coalesce(ident, F.lit("anonymous")).alias("learner_identifier"),
        _rating_cell("rating_pos").alias("rating"),
        _rating_cell("rating2_pos").alias("rating2"),
        text.alias("feedback_text"),
        blank_to_null(cell("label_pos")).alias("sentiment_label"),
        parse_plain_double(cell("score_pos")).alias("sentiment_score"),
        blank_to_null(cell("model_pos")).alias("model_version"),
        F.lit(True).alias("accepted"),
        F.lit(None).cast("string").alias("reason"),
        clock_lit(clock, intake).alias("ingestion_time"),
    )


FEEDBACK_COLUMNS = [
    "feedback_id", "learner_identifier", "feedback_type", "rating", "rating2", "feedback_text",
    "sentiment_label", "sentiment_score", "model_version", "source_file", "file_id", "row_idx",
    "ingestion_time",
]


def silver_feedback(judged: DataFrame) -> DataFrame:
    return judged.where("accepted").select(*FEEDBACK_COLUMNS)


# ---------------------------------------------------------------------------
# All four
# ---------------------------------------------------------------------------

LAYOUTS = {
    "registrations": registration_layout,
    "scores": scores_layout,
    "activity": activity_layout,
    "feedback": feedback_layout,
}


def judged_outcomes(intake: Intake, clock: datetime | None = None) -> DataFrame:
    """(pipeline, file_id, row_idx, accepted, reason) over all four loaders,
    every file (no replay check)."""
    cols = ["pipeline", "file_id", "row_idx", "source_file", "landed_at", "accepted", "reason"]
    parts = [registration_judged(intake, clock=clock).select(*cols),
             scores_judged(intake, clock=clock).select(*cols),
             activity_judged(intake, clock=clock).select(*cols),
             feedback_judged(intake, clock=clock).select(*cols)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_union(intake: Intake, clock: datetime | None = None) -> DataFrame:
    """Accepted rows of all four loaders, tagged with pipeline and lineage."""
    return judged_outcomes(intake, clock).where("accepted").drop("accepted", "reason")
