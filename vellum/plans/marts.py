"""Marts over Silver: score and engagement facts, feedback fact, marketing exports.

Per-key "latest row" choices use a grouped ``max`` over a struct whose
leading fields are the ordering (partial aggregation, no per-key sort), and
rankings count rows per distinct value rather than sorting a whole group in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.parse import is_decimal_text, parse_integer_commas, parse_plain_double
from vellum.functions.text import is_missing, strip_ws
from vellum.operators.headers import first_alias, position_of, with_header_keys
from vellum.plans.common import cell, join_files
from vellum.sources.intake import Intake

# Fields of a score row whose label is "Both".
BOTH_FIELDS = ["Engineering", "Medicine"]
# Rating labels of raw feedback exports and their numeric value.
RATING_LABELS = {"excellent": 5.0, "very likely": 5.0, "very relevant": 5.0,
                 "good": 4.0, "somewhat likely": 4.0, "somewhat relevant": 4.0}
ENGAGEMENT_WEIGHTS = (1.0, 5.0, 10.0)
OTHER_FIELD_ID = 99


def programme_fields() -> Column:
    """The programme fields of a score row: 'Both' names two, a blank field none."""
    f = F.col("field")
    return (F.when(f == "Both", F.array(*[F.lit(x) for x in BOTH_FIELDS]))
            .when(f.isNull() | (f == ""), F.array().cast("array<string>"))
            .otherwise(F.array(f)))


def expand_multi_field(scores: DataFrame) -> DataFrame:
    """A score row of field 'Both' becomes one row per programme field."""
    return scores.select("file_id", "row_idx", F.explode(programme_fields()).alias("field"))


def field_ids(expanded: DataFrame, dim_field: DataFrame) -> DataFrame:
    """Field id of '<field> Basics' ignoring case; 99 when there is none."""
    dims = F.broadcast(dim_field.select("field_id", F.lower("field_name").alias("_fk")))
    keyed = expanded.withColumn("_fk", F.lower(F.concat(F.col("field"), F.lit(" Basics"))))
    return (keyed.join(dims, "_fk", "left")
            .withColumn("field_id", F.coalesce("field_id", F.lit(OTHER_FIELD_ID).cast("long")))
            .drop("_fk"))


def fact_scores(scores: DataFrame, resolved: DataFrame, dim_field: DataFrame,
                cohort_override: DataFrame | None = None) -> DataFrame:
    """One row per (learner, cohort month, field): the latest file's scores.

    ``scores`` is Silver scores with ``landed_at``; ``resolved`` maps
    (file_id, row_idx) to learner_id.  The cohort month is the file's landing
    month unless ``cohort_override`` (file_id, cohort_id) names another.
    """
    rows = (scores.join(resolved.select("file_id", "row_idx", "learner_id"), ["file_id", "row_idx"])
            .where(F.col("learner_id").isNotNull()))
    month = F.date_format("landed_at", "yyyy-MM")
    if cohort_override is not None:
        rows = rows.join(cohort_override.select("file_id", F.col("cohort_id").alias("given")), "file_id", "left")
        month = F.coalesce("given", month)
    rows = field_ids(rows.withColumn("cohort_id", month).withColumn("field", F.explode(programme_fields())), dim_field)
    latest = F.max(F.struct("landed_at", "file_id", "row_idx", "quiz_score", "quiz_pct", "ka_score",
                            "learning_minutes"))
    keys = ["learner_id", "cohort_id", "field_id"]
    return (rows.groupBy(*keys).agg(latest.alias("l"), F.count(F.lit(1)).cast("long").alias("n_rows"))
            .select(*keys, "l.quiz_score", "l.quiz_pct", "l.ka_score", "l.learning_minutes", "n_rows"))


def rank_desc(df: DataFrame, groups: Sequence[str], value: str, name: str = "rank") -> DataFrame:
    """``1 + rows of the group with a greater value``; null for a null value.

    Counts per distinct value are ranked (a small table per group), then
    joined back, so a large group is never sorted row by row in one task.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n")))
    above = Window.partitionBy(*groups).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = counts.select(*groups, value,
                          (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("long").alias(name))
    return df.join(ranks, [*groups, value], "left")


def scores_v1(fact: DataFrame) -> DataFrame:
    """Relative platform score, total score and rank within cohort and field."""
    g = ["cohort_id", "field_id"]
    top = fact.groupBy(*g).agg(F.max("ka_score").alias("_top"))
    rel = F.when(F.col("ka_score").isNotNull() & (F.col("_top") > 0),
                 F.lit(100.0) * F.col("ka_score") / F.col("_top"))
    j = fact.join(top, g).withColumn("relative_score", rel)
    r, q = F.col("relative_score"), F.col("quiz_pct")
    total = (F.when(r.isNotNull() & q.isNotNull(), (r + q) / 2)
             .when(r.isNotNull(), r).when(q.isNotNull(), q))
    j = j.withColumn("total_score", total)
    return (rank_desc(j, g, "total_score")
            .select("learner_id", "cohort_id", "field_id", "relative_score", "total_score", "rank",
                    F.lit("v1").alias("score_version")))


def fact_engagement(activity: DataFrame, resolved: DataFrame,
                    weights: tuple[float, float, float] = ENGAGEMENT_WEIGHTS) -> DataFrame:
    """Latest activity snapshot per learner with a weighted composite."""
    wm, wp, wx = weights
    rows = (activity.join(resolved.select("file_id", "row_idx", "learner_id"), ["file_id", "row_idx"])
            .where(F.col("learner_id").isNotNull()))
    latest = F.max(F.struct("landed_at", "file_id", "row_idx", "total_learning_minutes", "proficient",
                            "mastered"))
    out = rows.groupBy("learner_id").agg(latest.alias("l")).select(
        "learner_id", F.lit(1).cast("long").alias("provider_id"), "l.total_learning_minutes",
        "l.proficient", "l.mastered", "l.file_id")
    composite = (F.lit(float(wm)) * F.col("total_learning_minutes") + F.lit(float(wp)) * F.col("proficient")
                 + F.lit(float(wx)) * F.col("mastered")).cast("double")
    return out.select("learner_id", "provider_id", "total_learning_minutes", "proficient", "mastered",
                      composite.alias("composite"), "file_id")


def rating_score(c: Column) -> Column:
    """Numeric rating of a label (Excellent … Somewhat Relevant) or a 1–5 number."""
    t = F.lower(strip_ws(c))
    expr = None
    for label, v in RATING_LABELS.items():
        expr = F.when(t == label, F.lit(v)) if expr is None else expr.when(t == label, F.lit(v))
    num = parse_plain_double(c)
    return expr.when((num >= 1) & (num <= 5), num).otherwise(F.lit(None).cast("double"))


def fact_feedback(feedback: DataFrame) -> DataFrame:
    return feedback.select("feedback_id", "file_id", "row_idx", "feedback_type",
                           rating_score(F.col("rating")).alias("rating_score"),
                           rating_score(F.col("rating2")).alias("rating2_score"), "sentiment_label")


def pivot_sentiment(intake: Intake, feedback_layout: DataFrame) -> DataFrame:
    """Cleaned feedback exports (one row per attribute) to one row per submission.

    A submission is a run of consecutive rows whose cells other than
    Attribute and Value are equal.  A row starts a run when the previous row
    of the file differs; the previous row is found by an equi-join on
    ``row_idx - 1``.  Each row then takes the latest start at or before it,
    a running maximum over the file (cleaned exports hold a few hundred rows).
    """
    lay = (feedback_layout.where(F.col("readable"))
           .withColumn("attr_pos", position_of("hkey", "attribute"))
           .withColumn("value_pos", position_of("hkey", "value"))
           .where(F.col("attr_pos").isNotNull() & F.col("value_pos").isNotNull())
           .select("file_id", "attr_pos", "value_pos"))
    rows = join_files(intake.rows, lay, intake)
    other = F.filter(F.transform(F.col("cells"),
                                 lambda x, i: F.when((i != F.col("attr_pos")) & (i != F.col("value_pos")),
                                                     F.struct(x.alias("v")))),
                     lambda x: x.isNotNull())
    keyed = rows.select("file_id", "row_idx", F.sha2(F.to_json(other), 256).alias("_k"),
                        strip_ws(cell("attr_pos")).alias("attr"), strip_ws(cell("value_pos")).alias("val"))
    prev = keyed.select("file_id", (F.col("row_idx") + 1).alias("row_idx"), F.col("_k").alias("_pk"))
    marked = (keyed.join(prev, ["file_id", "row_idx"], "left")
              .withColumn("_start", F.col("_pk").isNull() | (F.col("_pk") != F.col("_k"))))
    w = Window.partitionBy("file_id").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    assigned = marked.withColumn("first_row_idx",
                                 F.max(F.when(F.col("_start"), F.col("row_idx"))).over(w))
    entry = F.when(F.col("attr").isNotNull() & (F.col("attr") != ""), F.struct("row_idx", "attr", "val"))
    grouped = assigned.groupBy("file_id", "first_row_idx").agg(
        F.array_sort(F.collect_list(entry)).alias("_e"))
    e = F.col("_e")
    first_of_attr = F.filter(e, lambda x, i: ~F.exists(F.slice(e, 1, i), lambda p: p["attr"] == x["attr"]))
    return grouped.select("file_id", "first_row_idx",
                          F.map_from_entries(F.transform(first_of_attr, lambda x: F.struct(x["attr"], x["val"])))
                          .alias("sentiments"))


def standardize_answers(reg_rows: DataFrame, fb_rows: DataFrame) -> DataFrame:
    """Yes/no answers to 1/0 and spreadsheet escapes repaired.

    ``reg_rows`` and ``fb_rows`` carry file_id, row_idx and ``answer_cell``.
    """
    def std(df: DataFrame, question: str) -> DataFrame:
        raw = strip_ws(F.col("answer_cell"))
        low = F.lower(raw)
        return df.select("file_id", "row_idx", F.lit(question).alias("question"),
                         raw.alias("answer_raw"),
                         F.replace(raw, F.lit("_x0092_"), F.lit("’")).alias("answer_text"),
                         F.when(low.startswith("yes"), F.lit(1)).when(low.startswith("no"), F.lit(0))
                         .cast("long").alias("flag"))
    return std(reg_rows, "follow").unionByName(std(fb_rows, "time"))


def strict_validation(cells: DataFrame, pipeline: str, columns: Sequence[str]) -> DataFrame:
    """Cells that are present but do not parse as numbers.

    ``cells`` has file_id, row_idx and one ``<name>_raw`` column per target.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}_raw").alias("raw"))
                        for c in columns])
    e = cells.select("file_id", "row_idx", F.inline(entries))
    s = strip_ws(F.col("raw"))
    bad = ~is_missing(s) & ~is_decimal_text(F.col("raw"))
    return e.where(bad).select(F.lit(pipeline).alias("pipeline"), "file_id", "row_idx", "column", "raw",
                               F.lit("numeric_parse_error").alias("reject_reason"))


def _files_under(intake: Intake, prefix: str) -> DataFrame:
    f = intake.files.where(F.col("object_name").startswith(prefix)
                           & F.col("header").isNotNull() & F.col("read_error").isNull())
    return with_header_keys(f.select("file_id", "object_name", "landed_at", "header", "read_error"))


def cohort_conversion(intake: Intake) -> DataFrame:
    """Enrolled over registered per cohort and training type, and per cohort."""
    f = (_files_under(intake, "trainings/cohort/")
         .select("file_id", "landed_at",
                 first_alias("hkey", ["Cohort"]).alias("c_pos"),
                 first_alias("hkey", ["Training Type"]).alias("t_pos"),
                 first_alias("hkey", ["Total Registrations"]).alias("r_pos"),
                 first_alias("hkey", ["Total Enrolled"]).alias("e_pos")))
    rows = join_files(intake.rows, f, intake).select(
        "file_id", "row_idx", "landed_at",
        strip_ws(cell("c_pos")).alias("cohort"), strip_ws(cell("t_pos")).alias("training_type"),
        parse_integer_commas(cell("r_pos")).alias("registered"),
        parse_integer_commas(cell("e_pos")).alias("enrolled"))
    keys = ["cohort", "training_type"]
    latest = F.max(F.struct("landed_at", "file_id", "row_idx", "registered", "enrolled"))
    kept = rows.groupBy(*keys).agg(latest.alias("l")).select(*keys, "l.registered", "l.enrolled")
    per_cohort = kept.groupBy("cohort").agg(
        F.try_divide(F.sum("enrolled").cast("double"), F.sum("registered").cast("double"))
        .alias("cohort_conversion_rate"))
    rate = F.when(F.col("registered").isNotNull() & (F.col("registered") != 0),
                  F.col("enrolled").cast("double") / F.col("registered").cast("double"))
    return (kept.join(per_cohort, "cohort")
            .select("cohort", "training_type", "registered", "enrolled", rate.alias("conversion_rate"),
                    F.when(F.col("cohort_conversion_rate").isNotNull()
                           & ~F.isnan("cohort_conversion_rate"), F.col("cohort_conversion_rate"))
                    .alias("cohort_conversion_rate")))


def fact_web_traffic(intake: Intake) -> DataFrame:
    """Requests per country and report date from web analytics exports."""
    f = (_files_under(intake, "marketing/web_analytics/")
         .select("file_id",
                 F.try_to_date(F.regexp_extract("object_name", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
                 .alias("report_date"),
                 first_alias("hkey", ["name"]).alias("n_pos"),
                 first_alias("hkey", ["requests"]).alias("r_pos")))
    rows = join_files(intake.rows, f, intake)
    country = strip_ws(cell("n_pos"))
    rows = rows.select("file_id", "report_date",
                       F.when(country.isNull() | (country == ""), F.lit("Unknown")).otherwise(country)
                       .alias("country"),
                       parse_integer_commas(cell("r_pos")).alias("requests"))
    return (rows.groupBy("report_date", "country")
            .agg(F.sum("requests").cast("long").alias("requests"),
                 F.count_distinct("file_id").cast("long").alias("files")))


def _metric_date(c: Column) -> Column:
    s = strip_ws(c)
    return (F.when(s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(s, "M/d/yyyy"))
            .when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd")))


FOLLOWER_COLUMNS = [("sponsored_followers", "sponsored followers"),
                    ("organic_followers", "organic followers"),
                    ("auto_invited_followers", "auto-invited followers"),
                    ("total_followers", "total followers")]


def ingest_social_metrics(intake: Intake) -> DataFrame:
    """Daily follower exports to a typed table with snake_case columns."""
    f = _files_under(intake, "marketing/linkedin/followers")
    f = f.select("file_id", first_alias("hkey", ["Date"]).alias("d_pos"),
                 *[position_of("hkey", h).alias(f"{n}_pos") for n, h in FOLLOWER_COLUMNS])
    rows = join_files(intake.rows, f, intake)
    return rows.select("file_id", "row_idx", _metric_date(cell("d_pos")).alias("metric_date"),
                       *[parse_integer_commas(cell(f"{n}_pos")).alias(n) for n, _ in FOLLOWER_COLUMNS])


VIDEO_KINDS = [("summary", "channel_summary"), ("search_terms", "search_terms"), ("devices", "devices")]


def ingest_video_metrics(intake: Intake) -> DataFrame:
    """Video channel summaries, search terms and device shares with parsed values."""
    f = _files_under(intake, "marketing/youtube/")
    kind = None
    for k, hint in VIDEO_KINDS:
        cond = F.col("object_name").contains(hint)
        kind = F.when(cond, F.lit(k)) if kind is None else kind.when(cond, F.lit(k))
    f = f.select("file_id", kind.alias("kind"))
    rows = join_files(intake.rows, f, intake)
    raw = strip_ws(F.get(F.col("cells"), 1))
    nocomma = F.regexp_replace(raw, ",", "")
    num = r"([+-]?(?:\d+\.?\d*|\.\d+))"
    pct = F.regexp_extract(nocomma, rf"^{num}%$", 1)
    share_n = F.regexp_extract(nocomma, rf"^{num}\s*\(\s*{num}%\s*\)$", 1)
    share_p = F.regexp_extract(nocomma, rf"^{num}\s*\(\s*{num}%\s*\)$", 2)
    hms = F.regexp_extract(raw, r"^(\d+):(\d{2}):(\d{2})$", 0)
    upper = F.regexp_extract(nocomma, rf"^<\s*{num}$", 1)
    seconds = (F.split(raw, ":").getItem(0).try_cast("double") * 3600
               + F.split(raw, ":").getItem(1).try_cast("double") * 60
               + F.split(raw, ":").getItem(2).try_cast("double"))
    value = (F.when(nocomma.rlike(rf"^{num}$"), nocomma.try_cast("double"))
             .when(pct != "", pct.try_cast("double"))
             .when(share_n != "", share_n.try_cast("double"))
             .when(hms != "", seconds))
    return rows.select("file_id", "row_idx", "kind", strip_ws(F.get(F.col("cells"), 0)).alias("label"),
                       raw.alias("raw"), value.alias("value"),
                       F.when(share_p != "", share_p.try_cast("double")).alias("share_pct"),
                       F.when(upper != "", upper.try_cast("double")).alias("upper_bound"))


def latest_exports(files: DataFrame) -> DataFrame:
    """Of the exports of one kind and date, as their names tell, the latest landed one; files without a date stay."""
    name = "^(.*?)_?([0-9]{4}-[0-9]{2}-[0-9]{2})"
    keyed = files.select("file_id", "landed_at", F.regexp_extract("object_name", name, 1).alias("kind"), F.regexp_extract("object_name", name, 2).alias("date"))
    latest = (keyed.where("date <> ''").groupBy("kind", "date").agg(F.max(F.struct("landed_at", "file_id")).alias("latest")).select("latest.file_id")
              .unionByName(keyed.where("date = ''").select("file_id")))
    return files.join(latest, "file_id", "left_semi")


def marketing_reach(intake: Intake, grain: str = "day") -> DataFrame:
    """Reach per period, channel, content and campaign; ``grain`` is 'day' or 'week' (from Monday).

    Every figure counts once, though exports overlap and are stored again: a day's followers
    come from the latest export that holds the day, video views from the device shares, in
    which each view stands once, and web requests from the latest export of each date.
    Followers are a ``stock``: a period has its last day's number.  Views and requests are a
    ``flow`` and are added up.
    """
    landed = intake.files.select("file_id", "landed_at")
    latest = F.max(F.struct("landed_at", "file_id", "row_idx", "total_followers"))
    social = (ingest_social_metrics(intake).where("metric_date IS NOT NULL AND total_followers IS NOT NULL").join(landed, "file_id")
              .groupBy(F.col("metric_date").alias("date")).agg(latest.alias("latest"))
              .select("date", F.lit("linkedin").alias("channel"), F.lit("followers").alias("content"), F.lit(None).cast("string").alias("campaign"),
                      F.lit("stock").alias("measure"), F.col("latest.total_followers").cast("double").alias("reach")))
    current = intake.with_tables(files=latest_exports(intake.files))
    dates = current.files.select("file_id", F.try_to_date(F.regexp_extract("object_name", "([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd").alias("date"))
    video = (ingest_video_metrics(current).where("kind = 'devices'").join(dates, "file_id")
             .select("date", F.lit("youtube").alias("channel"), F.lit("views").alias("content"), F.col("label").alias("campaign"), F.lit("flow").alias("measure"), F.col("value").alias("reach")))
    web = fact_web_traffic(current).select(F.col("report_date").alias("date"), F.lit("web").alias("channel"), F.lit("requests").alias("content"), F.col("country").alias("campaign"),
                                           F.lit("flow").alias("measure"), F.col("requests").cast("double").alias("reach"))
    period = F.col("date") if grain == "day" else F.date_trunc("week", "date").cast("date")
    return (social.unionByName(video).unionByName(web).where("date IS NOT NULL").withColumn("period_start", period)
            .groupBy("period_start", "channel", "content", "campaign", "measure")
            .agg(F.when(F.col("measure") == "stock", F.max_by("reach", "date")).otherwise(F.sum("reach")).alias("reach")))


def reach_to_registrations(reach: DataFrame, registrations: DataFrame, dim_cohort: DataFrame) -> DataFrame:
    """Each channel's reach in the months of a cohort's window, next to the cohort's registrations.

    Flows are summed over a month.  Of a stock, the latest number up to the month's end
    counts, be it from an earlier month.
    """
    months = (dim_cohort.where("start_date IS NOT NULL")
              .select("cohort_id", "start_date", F.explode(F.sequence("start_date", F.add_months("end_date", -1), F.expr("INTERVAL 1 MONTH"))).alias("month")))
    flows = (reach.where("measure = 'flow'").groupBy(F.date_trunc("month", "period_start").cast("date").alias("month"), "channel").agg(F.sum("reach").alias("reach"))
             .join(months, "month").select("cohort_id", "start_date", "month", "channel", "reach"))
    # Both sides have at most one row per calendar day or month and channel.
    stocks = (reach.where("measure = 'stock'").join(months, F.col("period_start") < F.add_months("month", 1))
              .groupBy("cohort_id", "start_date", "month", "channel").agg(F.max_by("reach", "period_start").alias("reach")))
    regs = (registrations.groupBy(F.col("cohort_name").alias("cohort_id"))
            .agg(F.count(F.lit(1)).alias("registrations"), F.count_distinct("learner_id").alias("learners")))
    return flows.unionByName(stocks).join(regs, "cohort_id")
