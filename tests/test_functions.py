"""Cell-level rules on small frames built here (all values made up for the tests)."""

import hashlib
from datetime import datetime

from pyspark.sql import functions as F

from vellum.functions import pseudonymize
from vellum.functions.classify import (derive_field, feedback_type_from_path, program_from_path,
                                       where_heard_category)
from vellum.functions.parse import (normalize_gpa, parse_count, parse_number, parse_timestamp,
                                    python_float_text)
from vellum.functions.text import clean_text, strip_ws


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_pseudonymize_ignores_case_and_padding(spark):
    got = one_col(spark, [" Learner@Test.Example.com ", "learner@test.example.com\t"], pseudonymize)
    want = "1f07381310e2b30f2d554ded0d052548b7233fa18cb70c536a0d7181128a894f"
    assert got == [want, want]
    assert want == hashlib.sha256(b"learner@test.example.com").hexdigest()


def test_where_heard(spark):
    got = one_col(spark, ["Telegram channel", "a friend on Instagram", "My teacher", "radio", None],
                  where_heard_category)
    assert got == ["social_media", "social_media", "word_of_mouth", "other", "other"]


def test_program_from_path(spark):
    names = ["forms/SE Basics Registration.csv", "forms/Software Engineering.csv",
             "forms/Software Engineering Basics.csv", "forms/Law_Basics.xlsx",
             "forms/Enginerring Basics.csv", "forms/SE_Registration.csv", "forms/Medicine Basics%20x.xlsx"]
    got = one_col(spark, names, program_from_path)
    assert got == ["SE_Basics", "SE_Basics", "Engineering_Basics", "Law_Basics", "Other", "Other",
                   "Medicine_Basics"]


def test_feedback_type(spark):
    names = ["feedback/MentorFeedback.csv", "feedback/trainee_may.csv",
             "feedback/SessionFeedbackFromTheMentors.csv", "feedback/Anonymous_rating.csv"]
    assert one_col(spark, names, feedback_type_from_path) == ["mentor", "trainee", "expert", "expert"]


def test_normalize_gpa(spark):
    vals = ["3.52", "80%", "3.2-3.9", "3,5", "10", "11", "600", "2.675", "Above average", "-3.1", None]
    got = one_col(spark, vals, normalize_gpa)
    assert got == [3.52, 3.2, 3.2, 3.5, 10.0, 0.44, 24.0, 2.67, None, None, None]


def test_parse_timestamps(spark):
    vals = ["6/30/2025 19:24", "soon", "2025-01-01T10:00:00+03:00", "2025-03-04 05:06:07",
            "1/2/25 3:04", "2025-02-03", "", None]
    got = one_col(spark, vals, parse_timestamp)
    assert got == [datetime(2025, 6, 30, 19, 24), None, datetime(2025, 1, 1, 7, 0), datetime(2025, 3, 4, 5, 6, 7),
                   datetime(2025, 1, 2, 3, 4), datetime(2025, 2, 3), None, None]


def test_parse_numbers(spark):
    vals = ["2,561.00", "94.29%", "1 200", "3,5", "abc", "5f", "inf", "", None, "-.5"]
    got = one_col(spark, vals, parse_number)
    assert got == [2561.0, 94.29, 1200.0, 35.0, None, None, None, None, None, -0.5]


def test_parse_counts(spark):
    vals = ["12.9", "-3.7", "abc", "", "1,234", "inf", None, "99999999999999999999999"]
    assert one_col(spark, vals, parse_count) == [12, -3, 0, 0, 1234, 0, 0, 0]


def test_derive_field(spark):
    got = one_col(spark, ["Medicine Basics ", "Both ", "", "Engineering Basics"],
                  lambda c: derive_field(F.trim(c)))
    assert got == ["Medicine", "Both", "", "Engineering"]


def test_clean_text_is_idempotent(spark):
    vals = ["  a b ", "\tN/A ", "", None, "x" * 10_050]
    once = one_col(spark, vals, clean_text)
    assert once[:4] == ["a b", None, None, None] and len(once[4]) == 10_000
    twice = one_col(spark, once, clean_text)
    assert twice == once


def test_python_float_text(spark):
    vals = [8.0, 150.5, 2561.0, 1e7, 12345678.9, 0.0001, 0.00015, 1e-05, 1.5e16, -0.0, None]
    got = one_col(spark, vals, python_float_text, typ="double")
    assert got == [repr(v) if v is not None else "None" for v in vals]


def test_fingerprint_example(spark):
    text = "learner@test.example.com|Engineering Basics|Engineering|8.0|120.0|150.5"
    df = spark.createDataFrame([(8.0, 120.0, 150.5)], "q double, k double, m double")
    got = df.select(F.sha2(F.concat_ws("|", F.lit("learner@test.example.com"), F.lit("Engineering Basics"),
                                       F.lit("Engineering"), python_float_text("q"), python_float_text("k"),
                                       python_float_text("m")), 256)).first()[0]
    assert got == "0ba1c4a4a416c1c56ecffc07c80f18c9d4cae5d2743a7587a294690b780db526"
    assert got == hashlib.sha256(text.encode()).hexdigest()


def test_outer_white_space_goes_without_a_search_of_the_whole_text(spark):
    spaces = ["", "\r\n", *map(chr, (0x09, 0x1C, 0x20, 0x85, 0xA0, 0x1680, 0x2003, 0x2028, 0x202F, 0x3000))]
    texts = [(a + text + b, text) for a in spaces for b in spaces for text in ("", "x", "x" + chr(0xA0) + "y", chr(0x200B))]
    found = spark.createDataFrame(texts, "cell string, expected string").withColumn("got", strip_ws("cell"))
    assert found.where("got <> expected").count() == 0
    assert "regexp" not in found._jdf.queryExecution().analyzed().toString().lower()
