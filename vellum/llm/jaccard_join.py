"""Near-duplicate documents: an exact Jaccard join on word n-grams by grouped prefixes.

Two documents link when their sets of distinct 5-word shingles have a Jaccard
similarity of at least 0.8.  If two sets are that similar, then their prefixes
(the rarest fifth of each, in one order for the whole corpus) share a shingle.
Documents with the same prefix and set size form a group; only groups meet
under the shingles of their prefixes, filtered by size and by the places of the
shared shingle, then by how many they share.  What remains is expanded to members
and checked on whole sets.

Sets are kept as sorted 48-bit hashes of shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.llm.common import mix, slices, stored, table, text_bytes, word_hashes
from vellum.llm.components import linked_components

WIDTH = 5
SIMILARITY = Fraction(4, 5)
#: At most so many shingles count as frequent; each holds at least this share of all rows of all sets.
MOST_FREQUENT = 500_000
HASH_BYTES = 6
#: Bits of the filter that finds the sets which a step needs.
FILTER_BITS = 1 << 23


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, at = word_hashes(*text_bytes(batch.column("text")))
        grams = words.copy()
        for k in range(1, width):
            grams[:-k] = grams[:-k] * np.uint64(0x2545F4914F6CDD1D) + words[k:]
        grams = mix(grams) >> np.uint64(64 - 8 * HASH_BYTES)
        sizes, digests, sets = [], [], []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if 0 < b - a < width:  # fewer words: the whole sequence is one shingle
                tail = int.from_bytes(hashlib.blake2b(words[a:b].tobytes(), digest_size=HASH_BYTES).digest(), "little")
                own = np.array([tail], np.uint64)
            else:
                own = np.sort(grams[a:max(a, b - width + 1)])
                own = own[np.flatnonzero(np.diff(own, prepend=~own[:1]))] if len(own) else own
            raw = own.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
            sizes.append(len(own))
            digests.append(hashlib.blake2b(raw, digest_size=16).digest())
            sets.append(raw)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                               "digest": pa.array(digests, pa.binary()), "shingles": pa.array(sets, pa.binary())})


def _unpack(data: np.ndarray) -> np.ndarray:
    out = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = data.reshape(-1, HASH_BYTES)
    return out.view("<u8")[:, 0]


def shingle_sets(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, n_shingles, digest, shingles`` for every document."""
    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(lambda batches: _sets(batches, width), "doc_id long, n_shingles long, digest binary, shingles binary"))


def frequent_shingles(sets: DataFrame, total: int, most: int = MOST_FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that make up at least one part in ``most`` of all sets, and their counts.

    A shingle with that share of the whole has it in some slice of the data as
    well, so slices report only such shingles.  At most ``most`` can exist.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles", 1 << 22):
            own = _unpack(text_bytes(batch.column("shingles"))[0])
            own, n = np.unique(own, return_counts=True)
            keep = n >= max(2, n.sum() / most)
            yield pa.record_batch({"shingle": pa.array(own[keep].astype(np.int64)), "n": pa.array(n[keep].astype(np.int64))})

    rows = (sets.select("shingles").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= max(2, total / most)).toPandas().sort_values("shingle"))
    return rows["shingle"].to_numpy(np.uint64), rows["n"].to_numpy(np.int64)


def _prefixes(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, counts: np.ndarray, similarity: Fraction) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "shingles"):
        data, at = text_bytes(batch.column("shingles"))
        every = _unpack(data)
        order = np.zeros(len(every), np.int64)
        if len(frequent):
            spot = np.minimum(np.searchsorted(frequent, every), len(frequent) - 1)
            order = np.where(frequent[spot] == every, counts[spot], 0)
        tokens, groups, places = [], [], []
        for a, b in zip((at[:-1] // HASH_BYTES).tolist(), (at[1:] // HASH_BYTES).tolist(), strict=True):
            n = b - a
            size = n - -(-n * similarity.numerator // similarity.denominator) + 1 if n else 0
            own, rank = every[a:b], order[a:b]
            # Sets are sorted by hash; the frequent shingles go last, by count.
            rare = own[rank == 0][:size]
            if len(rare) < size:
                late = np.flatnonzero(rank)
                rare = np.concatenate([rare, own[late[np.argsort(rank[late], kind="stable")]][:size - len(rare)]])
            key = hashlib.blake2b(rare.tobytes() + n.to_bytes(8, "little"), digest_size=8).digest()
            groups.append(int.from_bytes(key, "little", signed=True))
            tokens.append(rare)
            places.append(size)
        size = np.array(places, np.int64)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n": pa.array((at[1:] - at[:-1]) // HASH_BYTES), "digest": batch.column("digest"), "family": pa.array(groups, pa.int64()),
            "prefix": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), pa.array(np.concatenate(tokens).astype(np.int64)))})


def _overlaps(batches: Iterator[pa.RecordBatch], similarity: Fraction) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, keep = batch.column("x"), batch.column("y"), []
        for k in range(batch.num_rows):
            x, y = (_unpack(np.frombuffer(v[k].as_buffer(), np.uint8)) for v in (a, b))
            both = np.sort(np.concatenate([x, y]), kind="stable")
            same = int((both[1:] == both[:-1]).sum())
            keep.append(similarity.denominator * same >= similarity.numerator * (len(both) - same))
        kept = pa.array(keep, pa.bool_())
        yield pa.record_batch({"a": batch.column("a").filter(kept), "b": batch.column("b").filter(kept)})


def needed(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``sets`` whose doc_id and digest are in ``ids``, and few others.

    A bitmap of fixed size holds the hashed names, so that the sets which no pair
    needs don't travel; a false hit costs time only.
    """
    bit = F.pmod(F.xxhash64("doc_id", "digest"), F.lit(FILTER_BITS))
    words = (ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("bits")))
    return (sets.withColumn("bit", bit).withColumn("word", F.shiftright("bit", 6)).join(F.broadcast(words), "word")
            .where(F.expr("(shiftrightunsigned(bits, CAST(bit & 63 AS INT)) & 1) = 1")).drop("word", "bit", "bits"))


def jaccard_components(documents: DataFrame, width: int = WIDTH, similarity: Fraction = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest doc_id that links reach.  Words are runs of
    characters other than white space, A-Z in lower case.  A text with fewer than
    ``width`` words is one shingle.  A null or blank text has no shingle and no
    link.  Rows whose doc_id is null keep a null component.  Other columns are
    ignored.
    """
    sets = stored(shingle_sets(documents, width), "shingle-sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    frequent, counts = frequent_shingles(sets, total)
    sent = documents.sparkSession.sparkContext.broadcast((frequent, counts))
    named = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    prefixes = named.mapInArrow(lambda batches: _prefixes(batches, *sent.value, similarity),
                                "doc_id long, n long, digest binary, family long, prefix array<long>")
    # Groups meet under the shingles of their prefixes; most shingles have one group.
    under = Window.partitionBy("key")
    shared = stored(prefixes.select("family", F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("place", "key"))
                    .withColumn("alone", F.min("family").over(under) == F.max("family").over(under))
                    .where("NOT alone").drop("alone").distinct(), "shared-shingles")
    # Members of a group: one document for each different set.
    classes = stored(prefixes.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("family").alias("family"), F.first("n").cast("int").alias("n")), "classes")
    several = classes.groupBy("family").agg(F.count("*").alias("m")).where("m > 1").select("family")
    within = classes.join(several, "family", "left_semi").select(F.col("family").alias("key"), "node", "n", F.lit(0).alias("place"), F.lit(1 << 40).alias("weight"))
    postings = stored(shared.join(classes.select("family", "node"), "family").select("key", "node", "n", "place", F.lit(1).cast("long").alias("weight")).unionByName(within), "postings")

    names = classes.select(F.col("node").alias("doc_id"), "digest")
    p, q = similarity.numerator, similarity.denominator
    # Similar sets share `both` shingles or more, all of them at or after the first shared one in
    # the common order.  So under that one, enough shingles must be left in each of the two sets.
    both = f"(({p} * (n + n2) + {p + q - 1}) div {p + q})"
    may_link = f"{q} * least(n, n2) >= {p} * greatest(n, n2) AND least(n - place, n2 - place2) >= {both}"

    # The prefix that ends first in the common order then has at least this many shingles in the other one too.
    least_shared = f"({both} + 1 - (({p} * greatest(n, n2) + {q - 1}) div {q}))"
    keys = postings.where("weight = 1").groupBy("node").agg(F.collect_list("key").alias("keys"))
    known = stored(classes.select("node", "family", "n").join(keys, "node"), "class-keys")

    def verify(pairs: DataFrame) -> DataFrame:
        # Prefixes are short, so they sort out most pairs before whole sets travel.  Groups are alike in all of theirs.
        one = classes.join(several, "family", "left_semi").select("node", "family")
        same = pairs.join(one.toDF("a", "family"), "a").join(one.toDF("b", "family2"), "b").where("family = family2").select("a", "b")
        near = (pairs.join(known.toDF("a", "family", "n", "keys"), "a").join(known.toDF("b", "family2", "n2", "keys2"), "b")
                .where(f"family <> family2 AND size(array_intersect(keys, keys2)) >= {least_shared}").select("a", "b"))
        pairs = stored(near.unionByName(same), "near-pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().join(names, "doc_id")
        own = needed(sets.select("doc_id", "digest", "shingles"), ids)
        x, y = own.toDF("a", "of_a", "x"), own.toDF("b", "of_b", "y")
        return (pairs.join(names.toDF("a", "of_a"), "a").join(names.toDF("b", "of_b"), "b").join(x, ["a", "of_a"]).join(y, ["b", "of_b"])
                .select("a", "b", "x", "y").mapInArrow(lambda batches: _overlaps(batches, similarity), "a long, b long"))

    links = linked_components(postings, may_link, verify, "held / n")
    of_set = classes.join(links, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return (sets.select("doc_id", "n_shingles", "digest").join(of_set, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document of the folder."""
    return jaccard_components(table(spark, folder, "documents"))
