"""Rule-based labels derived from paths and free text, as column expressions.

Rules are ordered lists passed in as data so that callers can override them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.text import col_, strip_ws

# "Where did you hear about this program?" keyword rules, checked in order on
# the lower-cased answer: social media first, then word of mouth.
WHERE_HEARD_RULES: list[tuple[str, list[str]]] = [
    ("social_media", ["telegram", "social", "facebook", "instagram", "linkedin", "twitter", "youtube"]),
    ("word_of_mouth", ["friend", "word of mouth", "colleague", "school", "teacher", "referred", "family"]),
]
WHERE_HEARD_DEFAULT = "other"

# Programme codes of registration files, by substrings of the normalised base
# name, checked in order.  Each rule is a list of alternatives; an alternative
# is a list of terms that must all be present.  "tok:se" means the whole
# '_'-separated token "se".
PROGRAM_RULES: list[tuple[str, list[list[str]]]] = [
    ("Engineering_Basics", [["engineering", "basics"]]),
    ("Medicine_Basics", [["medicine", "basics"]]),
    ("SE_Basics", [["tok:se", "basics"], ["software", "engineering"], ["software", "basics"]]),
    ("Law_Basics", [["law", "basics"]]),
]
PROGRAM_DEFAULT = "Other"

# Feedback form type by substrings of the lower-cased base name, in order.
FEEDBACK_TYPE_RULES: list[tuple[str, list[str]]] = [
    ("expert", ["session", "feedback"]),
    ("mentor", ["mentor"]),
    ("trainee", ["trainee"]),
]
FEEDBACK_TYPE_DEFAULT = "expert"

# Name hints that mark an export as learning-platform activity.
ACTIVITY_HINTS = ["learner_activity", "khan", "ka_activity", "all_assignments"]


def base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_(path), "/", -1)


def where_heard_category(c: Column | str,
                         rules: Sequence[tuple[str, Sequence[str]]] = WHERE_HEARD_RULES,
                         default: str = WHERE_HEARD_DEFAULT) -> Column:
    text = F.lower(strip_ws(c))
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            hit = F.coalesce(text.contains(w), F.lit(False))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def normalized_file_stem(path: Column | str) -> Column:
    """Lower-cased base name without .xlsx/.xls/.csv, non-alphanumerics as '_'."""
    b = base_name(path)
    for ext in (".xlsx", ".xls", ".csv"):
        b = F.replace(b, F.lit(ext), F.lit(""))
    norm = F.regexp_replace(F.lower(b), "[^a-z0-9]+", "_")
    return F.regexp_replace(norm, "^_+|_+$", "")


def program_from_path(path: Column | str,
                      rules: Sequence[tuple[str, Sequence[Sequence[str]]]] = PROGRAM_RULES,
                      default: str = PROGRAM_DEFAULT) -> Column:
    norm = normalized_file_stem(path)
    tokens = F.split(norm, "_")

    def term(t: str) -> Column:
        if t.startswith("tok:"):
            return F.array_contains(tokens, t[4:])
        return norm.contains(t)

    expr = None
    for label, alternatives in rules:
        cond = None
        for terms in alternatives:
            conj = None
            for t in terms:
                conj = term(t) if conj is None else (conj & term(t))
            cond = conj if cond is None else (cond | conj)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def feedback_type_from_path(path: Column | str,
                            rules: Sequence[tuple[str, Sequence[str]]] = FEEDBACK_TYPE_RULES,
                            default: str = FEEDBACK_TYPE_DEFAULT) -> Column:
    name = F.lower(base_name(path))
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            cond = name.contains(w) if cond is None else (cond & name.contains(w))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def derive_field(cohort: Column | str) -> Column:
    """Programme field of a score row from its (already cleaned) cohort label.

    A label containing 'Both' gives 'Both'; otherwise every 'Basics' is removed
    and the rest stripped.  Case-sensitive.
    """
    c = col_(cohort)
    return (F.when(c.contains("Both"), F.lit("Both"))
            .otherwise(strip_ws(F.replace(c, F.lit("Basics"), F.lit("")))))


def has_activity_hint(path: Column | str, hints: Sequence[str] = ACTIVITY_HINTS) -> Column:
    p = F.lower(col_(path))
    cond = None
    for h in hints:
        cond = p.contains(h) if cond is None else (cond | p.contains(h))
    return cond


# Result SQL (DuckDB dialect) for the path-derived labels.
PROGRAM_FROM_PATH_SQL = """
WITH b AS (
  SELECT file_id,
         trim(regexp_replace(lower(replace(replace(replace(regexp_extract(object_name, '[^/]*$'),
              '.xlsx', ''), '.xls', ''), '.csv', '')), '[^a-z0-9]+', '_', 'g'), '_') AS norm
  FROM landed_files
  WHERE starts_with(object_name, 'forms/')
    AND (ends_with(object_name, '.csv') OR ends_with(object_name, '.xlsx') OR ends_with(object_name, '.xls')))
SELECT file_id,
  CASE WHEN contains(norm, 'engineering') AND contains(norm, 'basics') THEN 'Engineering_Basics'
       WHEN contains(norm, 'medicine') AND contains(norm, 'basics') THEN 'Medicine_Basics'
       WHEN (list_contains(string_split(norm, '_'), 'se') AND contains(norm, 'basics'))
         OR (contains(norm, 'software') AND (contains(norm, 'engineering') OR contains(norm, 'basics')))
         THEN 'SE_Basics'
       WHEN contains(norm, 'law') AND contains(norm, 'basics') THEN 'Law_Basics'
       ELSE 'Other' END AS program_selection
FROM b
"""

FEEDBACK_TYPE_FROM_PATH_SQL = """
WITH b AS (
  SELECT file_id, lower(regexp_extract(object_name, '[^/]*$')) AS name
  FROM landed_files
  WHERE starts_with(lower(object_name), 'feedback/')
    AND (ends_with(lower(object_name), '.csv') OR ends_with(lower(object_name), '.xlsx')
         OR ends_with(lower(object_name), '.xls')))
SELECT file_id,
  CASE WHEN contains(name, 'session') AND contains(name, 'feedback') THEN 'expert'
       WHEN contains(name, 'mentor') THEN 'mentor'
       WHEN contains(name, 'trainee') THEN 'trainee'
       ELSE 'expert' END AS feedback_type
FROM b
"""
