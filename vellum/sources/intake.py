"""Readers for the landed intake tables.

The intake is stored as Parquet tables under one root folder:

* ``landed_files``   – one row per stored object, with its header row
* ``landed_rows``    – one row per data row: ``file_id, row_idx, cells``
* ``file_events``    – arrival notifications as JSON text
* ``run_history``    – the audit log of earlier loads (``pipeline_run_log``)
* ``identity_map``   – the current identity map (``secure_id_map``)
* ``learner_summary`` – the current learner dimension (``dim_learner``)
* ``institution_ids`` – the current school dimension (``dim_institution``)
* ``raw_objects``    – further stored objects with their bytes

Schemas are given explicitly, so opening a table needs no footer scan.
Timestamps are stored without a zone and are UTC; they are read as
timestamps in a UTC session.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.session import ensure_utc

LANDED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("read_error", T.StringType()),
])
LANDED_ROWS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])
FILE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])
RUN_HISTORY = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error_count", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])
IDENTITY_MAP = T.StructType([
    T.StructField("learner_id", T.StringType()),
    T.StructField("email_canonical", T.StringType()),
    T.StructField("full_name_raw", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])
LEARNER_SUMMARY = T.StructType([
    T.StructField("learner_id", T.StringType()),
    T.StructField("first_seen_date", T.DateType()),
    T.StructField("latest_cohort_id", T.StringType()),
    T.StructField("registration_count", T.LongType()),
])
INSTITUTION_IDS = T.StructType([
    T.StructField("institution_id", T.LongType()),
    T.StructField("institution_name", T.StringType()),
])
RAW_OBJECTS = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

TABLE_SCHEMAS = {
    "landed_files": LANDED_FILES,
    "landed_rows": LANDED_ROWS,
    "file_events": FILE_EVENTS,
    "run_history": RUN_HISTORY,
    "identity_map": IDENTITY_MAP,
    "learner_summary": LEARNER_SUMMARY,
    "institution_ids": INSTITUTION_IDS,
    "raw_objects": RAW_OBJECTS,
}


def _as_utc_timestamps(df: DataFrame) -> DataFrame:
    cols = [F.col(f.name).cast("timestamp").alias(f.name)
            if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Open one intake table with its declared schema."""
    path = os.path.join(root, f"{name}.parquet")
    return _as_utc_timestamps(spark.read.schema(TABLE_SCHEMAS[name]).parquet(path))


class Intake:
    """Lazily opened intake tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root

    def with_tables(self, **tables: DataFrame) -> Intake:
        """The same intake with some tables given, for example a part of the listing."""
        other = Intake(self.spark, self.root)
        known = {name: own for name, own in self.__dict__.items() if isinstance(own, DataFrame)}
        other.__dict__.update(known | tables)
        return other

    @cached_property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.root, "landed_files")

    @cached_property
    def rows(self) -> DataFrame:
        return read_table(self.spark, self.root, "landed_rows")

    @cached_property
    def events(self) -> DataFrame:
        return read_table(self.spark, self.root, "file_events")

    @cached_property
    def runs(self) -> DataFrame:
        return read_table(self.spark, self.root, "run_history")

    @cached_property
    def identities(self) -> DataFrame:
        return read_table(self.spark, self.root, "identity_map")

    @cached_property
    def learners(self) -> DataFrame:
        return read_table(self.spark, self.root, "learner_summary")

    @cached_property
    def institutions(self) -> DataFrame:
        return read_table(self.spark, self.root, "institution_ids")

    @cached_property
    def objects(self) -> DataFrame:
        return read_table(self.spark, self.root, "raw_objects")
