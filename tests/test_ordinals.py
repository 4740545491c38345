"""Ordinals and CSV records on more rows than Spark samples for its range bounds."""

import os

import pytest

from vellum import jobs
from vellum.plans.common import json_keys
from vellum.session import read_if_written


def test_csv_scan_returns_what_was_written(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = jobs.scan_csv(spark, folder).select("file_id", "row_idx", "cells")
    files = spark.read.parquet(os.path.join(folder, "landed_files.parquet")).where("lower(object_name) LIKE '%.csv'").select("file_id")
    rows = spark.read.parquet(os.path.join(folder, "landed_rows.parquet")).join(found.select("file_id").distinct().join(files, "file_id"), "file_id").select("file_id", "row_idx", "cells")
    assert found.exceptAll(rows).count() == 0 and found.count() == rows.count()


def test_repeated_headers_give_different_keys(spark):
    keys = spark.createDataFrame([(["Note", "Note", "Note.1", ""],)], "hdr array<string>").select(json_keys().alias("k")).first()["k"]
    assert len(set(keys)) == 4 and keys[:2] == ["Note", "Note.1"]


def test_only_a_missing_table_reads_as_none(spark, tmp_path):
    assert read_if_written(spark, f"file://{tmp_path}/none") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_written(spark, f"file://{tmp_path}/broken")
