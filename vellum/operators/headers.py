"""Header resolution on the file table.

Exports drift: headers change case, gain padding or non-breaking spaces, move
position or use another alias.  All resolution happens on the small file table
(one row per object, holding its header array); the row-level side only ever
reads cells by the resolved positions.  Positions are 0-based; an absent
column resolves to null, and reading a null position gives a null cell.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.text import clean_header

# Alias lists, in priority order (matched ignoring case).
EMAIL_ALIASES = ["Email1", "Email2", "Email Address", "Email"]
FORM_ID_ALIASES = ["Id"]
GPA_ALIASES = ["GPA (100 or 4.0)?", "GPA (100)?", "GPA"]
USER_ALIASES = ["User name", "User-name"]
KA_SCORE_ALIASES = ["Khan Acadmy score", "Khan Academy score", "KA Score"]
SCORE_EMAIL_ALIASES = ["Email Address", "Email"]
ACTIVITY_IDENTITY_ALIASES = ["student", "learner", "email", "name"]
ACTIVITY_COUNTERS = [
    ("total_learning_minutes", "total learning minutes"),
    ("skills_worked_on", "skills worked on"),
    ("skills_leveled_up", "skills leveled up"),
    ("skills_to_improve", "skills to improve"),
    ("attempted", "attempted"),
    ("familiar", "familiar"),
    ("proficient", "proficient"),
    ("mastered", "mastered"),
]
ACTIVITY_GATE = ["student", "total learning minutes", "skills worked on", "attempted",
                 "familiar", "proficient", "mastered"]

# Registration form columns read by exact (case-sensitive) header.
REG_EXACT = {
    "full_name": "Full Name",
    "start_time": "Start time",
    "completion_time": "Completion time",
    "last_modified_time": "Last modified time",
    "highschool_name": "Highschool Name",
    "citizenship": "Citizenship",
    "commitment_per_week": "How much time do you plan to commit per week?",
    "grade": "Grade",
    "telegram_username": "Telegram user name (@your user name)?",
    "where_heard": "Where did you hear about this program?",
}

# Expected header list of the current registration form (lower-cased).
CURRENT_REGISTRATION_FORM = [
    "id", "start time", "completion time", "email", "name", "last modified time", "full name",
    "email2", "highschool name", "citizenship", "how much time do you plan to commit per week?",
    "grade", "gpa (100 or 4.0)?", "telegram user name (@your user name)?",
    "where did you hear about this program?", "linkedin",
]


def with_header_keys(files: DataFrame) -> DataFrame:
    """Add ``hdr`` (cleaned headers), ``hkey`` (lower-cased) and ``hkey_us``
    (lower-cased, underscores read as spaces)."""
    hdr = F.transform("header", lambda h: clean_header(h))
    keyed = files.withColumn("hdr", hdr)
    return keyed.withColumns({
        "hkey": F.transform("hdr", lambda h: F.lower(h)),
        "hkey_us": F.transform("hdr", lambda h: F.replace(F.lower(h), F.lit("_"), F.lit(" "))),
    })


def position_of(arr: Column | str, value: str) -> Column:
    """0-based position of the first element equal to ``value``; null if absent."""
    p = F.array_position(arr if isinstance(arr, Column) else F.col(arr), F.lit(value))
    return F.when(p > 0, p - 1)


def first_alias(arr: Column | str, aliases: Sequence[str], lower: bool = True) -> Column:
    """Position of the first alias present (aliases in priority order)."""
    return F.coalesce(*[position_of(arr, a.lower() if lower else a) for a in aliases])


def first_where(arr: Column | str, pred: Callable[[Column], Column]) -> Column:
    """Position of the first element satisfying ``pred``; null if none."""
    a = arr if isinstance(arr, Column) else F.col(arr)
    p = F.array_position(F.transform(a, lambda h: F.coalesce(pred(h), F.lit(False))), F.lit(True))
    return F.when(p > 0, p - 1)


def rating_position(keys: Column | str) -> Column:
    return first_where(keys, lambda h: h.contains("rating") & ~h.contains("rating2"))


def rating2_position(keys: Column | str) -> Column:
    return first_where(keys, lambda h: h.contains("rating2") | h.contains("recommendation"))


def linkedin_position(keys: Column | str) -> Column:
    return first_where(keys, lambda h: h.contains("linkedin"))


def normalize_headers(files: DataFrame) -> DataFrame:
    """One row per file and header position with the cleaned header and its key."""
    return (files.where(F.col("header").isNotNull())
            .select("file_id", F.posexplode("header").alias("position", "raw"))
            .select("file_id", F.col("position").cast("long").alias("position"),
                    clean_header("raw").alias("header_clean"))
            .withColumn("header_key", F.lower("header_clean")))


RESOLVE_TARGETS: list[tuple[str, Callable[[], Column]]] = [
    ("email", lambda: first_alias("hkey", EMAIL_ALIASES)),
    ("form_id", lambda: first_alias("hkey", FORM_ID_ALIASES)),
    ("gpa", lambda: first_alias("hkey", GPA_ALIASES)),
    ("user", lambda: first_alias("hkey", USER_ALIASES)),
    ("ka_score", lambda: first_alias("hkey", KA_SCORE_ALIASES)),
    ("cohort", lambda: first_alias("hkey", ["Cohort"])),
    ("quiz", lambda: first_alias("hkey", ["Quiz score"])),
    ("quiz_pct", lambda: first_alias("hkey", ["Quiz percentage"])),
    ("minutes", lambda: first_alias("hkey", ["Learning Minutes"])),
    ("linkedin", lambda: linkedin_position("hkey")),
    ("rating", lambda: rating_position("hkey")),
    ("rating2", lambda: rating2_position("hkey")),
]


def resolve_columns(files: DataFrame) -> DataFrame:
    """One row per file with a header and per target found, with its position."""
    keyed = with_header_keys(files.where(F.col("header").isNotNull()))
    targets = F.array(*[F.struct(F.lit(name).alias("target"), fn().cast("long").alias("position"))
                        for name, fn in RESOLVE_TARGETS])
    return (keyed.select("file_id", F.inline(targets))
            .where(F.col("position").isNotNull()))


def gate_expression(pipeline: Column) -> tuple[Column, Column]:
    """(passed, reason) for a keyed file row and its pipeline name."""
    scores_ok = (F.array_contains("hkey", "quiz score")
                 & (F.array_contains("hkey", "cohort") | F.array_contains("hkey", "quiz percentage")))
    activity_ok = F.arrays_overlap("hkey_us", F.array(*[F.lit(k) for k in ACTIVITY_GATE]))
    activity_ok = F.coalesce(activity_ok, F.lit(False))
    reg_ok = first_alias("hkey", EMAIL_ALIASES).isNotNull()
    passed = (F.when(pipeline == "scores", scores_ok)
              .when(pipeline == "activity", activity_ok)
              .when(pipeline == "registrations", reg_ok)
              .otherwise(F.lit(True)))
    reason = (F.when(passed, F.lit(None).cast("string"))
              .when(pipeline == "scores", F.lit("unsupported_scores_schema"))
              .when(pipeline == "activity", F.lit("unsupported_ka_activity_schema"))
              .when(pipeline == "registrations", F.lit("missing_email_column")))
    return passed, reason


def header_drift(files: DataFrame, expected: Sequence[str] = CURRENT_REGISTRATION_FORM) -> DataFrame:
    """Per file: expected names that are absent and present names not expected."""
    keyed = with_header_keys(files.where(F.col("header").isNotNull()))
    canon = F.transform("hkey", lambda h: F.when(h.contains("linkedin"), F.lit("linkedin"))
                        .when(h == "gpa (100)?", F.lit("gpa (100 or 4.0)?"))
                        .otherwise(h))
    exp = F.array(*[F.lit(e) for e in expected])
    return keyed.select(
        "file_id",
        F.array_sort(F.array_distinct(F.array_except(exp, canon))).alias("missing"),
        F.array_sort(F.array_distinct(F.array_except(canon, exp))).alias("extra"),
    )
