"""The identity map: one row per learner holding the e-mail and name.

Only this table links a learner hash to personal data; Silver registrations
and Gold hold the hash alone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.text import strip_ws
from vellum.operators.merge import merge_with_rules
from vellum.operators.sequence import ordinal_within
from vellum.plans.common import timestamp_lit
from vellum.session import write_once


def first_per_file(identities: DataFrame) -> DataFrame:
    """First accepted row per (file, learner), by row position.

    A grouped ``min`` over a struct led by ``row_idx`` (partial aggregation,
    no sort of a whole file in one task).
    """
    first = F.min(F.struct("row_idx", "email_canonical", "full_name_raw", "source_file", "landed_at"))
    return (identities.groupBy("file_id", "learner_id").agg(first.alias("f"))
            .select("file_id", "learner_id", "f.row_idx", "f.email_canonical", "f.full_name_raw",
                    "f.source_file", "f.landed_at"))


def latest_per_learner(firsts: DataFrame) -> DataFrame:
    """Across files processed in landing order, the latest file wins per learner."""
    last = F.max(F.struct("landed_at", "file_id", "email_canonical", "full_name_raw", "source_file"))
    return (firsts.groupBy("learner_id").agg(last.alias("l"))
            .select("learner_id", "l.email_canonical", "l.full_name_raw", "l.source_file"))


def upsert_identity(target: DataFrame, source: DataFrame, clock: datetime | Column) -> DataFrame:
    """Merge learners into the identity map.

    Matched: name (even ''), source file and ``updated_at`` are overwritten;
    e-mail and ``created_at`` stay.  New learners get both timestamps from the
    clock.  Target-only rows are unchanged.
    """
    now = clock if isinstance(clock, Column) else timestamp_lit(clock)
    src = source.select("learner_id", "email_canonical", "full_name_raw",
                        now.alias("created_at"), now.alias("updated_at"), "source_file")
    return merge_identities(target, src)


def merge_identities(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge ``source``, a row per learner with both timestamps, by the rules of :func:`upsert_identity`."""
    columns = ["learner_id", "email_canonical", "full_name_raw", "created_at", "updated_at", "source_file"]
    return merge_with_rules(target.select(*columns), source.select(*columns), ["learner_id"],
                            {"email_canonical": "keep", "full_name_raw": "overwrite",
                             "created_at": "keep", "updated_at": "overwrite",
                             "source_file": "overwrite"})


def _norm(c: Column) -> Column:
    return F.lower(strip_ws(c))


def resolve_learner(rows: DataFrame, identities: DataFrame) -> DataFrame:
    """Map free identifiers to learner ids: e-mail first, then a unique name.

    ``rows`` has ``learner_identifier``.  Adds ``learner_id`` and
    ``matched_by`` ('email', 'name' or null).  Names are compared lower-cased
    with inner white-space runs collapsed; a name shared by several learners
    matches none.
    """
    ident = _norm(F.col("learner_identifier"))
    by_email = identities.select(F.col("email_canonical").alias("_key"),
                                 F.col("learner_id").alias("_lid_e")).distinct()
    name_key = F.regexp_replace(_norm(F.col("full_name_raw")), r"\s+", " ")
    by_name = (identities.where(F.col("full_name_raw").isNotNull())
               .select(name_key.alias("_nkey"), "learner_id")
               .where(F.col("_nkey") != "")
               .groupBy("_nkey")
               .agg(F.min("learner_id").alias("_lid_n"), F.count_distinct("learner_id").alias("_n"))
               .where(F.col("_n") == 1).drop("_n"))
    keyed = (rows.withColumn("_key", ident)
             .withColumn("_nkey", F.regexp_replace(ident, r"\s+", " ")))
    out = (keyed.join(by_email, "_key", "left")
           .join(by_name, "_nkey", "left"))
    return (out.withColumn("learner_id", F.coalesce("_lid_e", "_lid_n"))
            .withColumn("matched_by", F.when(F.col("_lid_e").isNotNull(), F.lit("email"))
                        .when(F.col("_lid_n").isNotNull(), F.lit("name")))
            .drop("_key", "_nkey", "_lid_e", "_lid_n"))


def identity_versions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of every learner: the row of ``base``, then one version for each file that names the learner.

    ``changes`` has one row per file and learner with ``file_id``, ``landed_at`` and
    ``updated_at``.  Files count in the order in which they landed (ties: by id).  Adds
    ``version`` from 1, ``valid_from``, ``valid_to`` with ``next_file_id``, the file that
    ended it, and ``name_changed``.  The neighbours of a version are found by its number,
    so a learner whom very many files name needs no task of its own.
    """
    first = base.withColumns({"file_id": F.lit(None).cast("long"), "landed_at": F.lit(None).cast("timestamp")})
    columns = ["learner_id", "email_canonical", "full_name_raw", "source_file", "created_at", "updated_at", "file_id", "landed_at"]
    every = first.select(*columns).unionByName(changes.withColumn("created_at", F.lit(None).cast("timestamp")).select(*columns))
    numbered = write_once(ordinal_within(every.withColumn("at", F.struct("landed_at", "file_id")), "at", ["learner_id"]).drop("at")
                          .withColumn("version", F.col("ordinal") + 1).drop("ordinal"), "versions")
    name = F.coalesce("full_name_raw", F.lit(""))
    earlier = numbered.select("learner_id", (F.col("version") + 1).alias("version"), name.alias("earlier_name"))
    later = numbered.select("learner_id", (F.col("version") - 1).alias("version"), F.col("landed_at").alias("valid_to"), F.col("file_id").alias("next_file_id"))
    # The e-mail and the first insert stay as the first version has them.
    origin = numbered.where("version = 1").select("learner_id", F.col("email_canonical").alias("email"), F.coalesce("created_at", "updated_at").alias("created"))
    return (numbered.join(earlier, ["learner_id", "version"], "left").join(later, ["learner_id", "version"], "left").join(origin, "learner_id")
            .select("learner_id", "version", "file_id", F.col("email").alias("email_canonical"), "full_name_raw", F.col("created").alias("created_at"), "updated_at",
                    "source_file", F.col("landed_at").alias("valid_from"), "valid_to", "next_file_id",
                    (F.col("earlier_name").isNotNull() & (name != F.col("earlier_name"))).alias("name_changed")))


def identities_as_of(versions: DataFrame, landed_at: datetime, file_id: int) -> DataFrame:
    """The whole identity map as it was after the file that landed then."""
    batch = F.struct(timestamp_lit(landed_at).alias("t"), F.lit(file_id).cast("long").alias("f"))
    begun = F.col("valid_from").isNull() | (F.struct(F.col("valid_from").alias("t"), F.col("file_id").alias("f")) <= batch)
    ended = F.col("valid_to").isNotNull() & (F.struct(F.col("valid_to").alias("t"), F.col("next_file_id").alias("f")) <= batch)
    return versions.where(begun & ~ended).select("learner_id", "email_canonical", "full_name_raw", "created_at", "updated_at", "source_file")
