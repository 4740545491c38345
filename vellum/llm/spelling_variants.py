"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  Such pairs are found with asymmetric chunks.  The shorter word is cut into two
disjoint chunks; one edit leaves one of them whole, so it stands in the longer word too,
at the same place or one further.  The rest is again a pair of words with one edit, so it
is cut likewise, ``DEPTH`` times in all.  The chunks that stay whole are one key.  As only
the last chunk differs, of one or two characters for most words, few words share a key,
however large the vocabulary is.

A word's form is its most frequent near word, if that is clearly more frequent.  Forms
lead from variant to variant up to a root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.common import slices, stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A form has at least so many times the occurrences of its variant.
RATIO = 2
DEPTH = 3
#: Different words that a task counts before it passes them on.
OPEN_WORDS = 400_000


def _count_words(batches: Iterator[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def rows() -> Iterator[pa.RecordBatch]:
        own = [w for w in counts if len(w) >= least_length]
        for at in range(0, len(own), 50_000):
            part = own[at:at + 50_000]
            yield pa.record_batch({"word": pa.array(part, pa.string()), "n": pa.array([counts[w] for w in part], pa.int64())})

    for batch in slices(batches, "text"):
        for text in batch.column("text").to_pylist():
            if text:
                counts.update(WORD.findall(text.encode().lower().decode()))  # bytes have only A-Z in two cases
        if len(counts) > OPEN_WORDS:
            yield from rows()
            counts.clear()
    yield from rows()


def count_words(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` for the words of ``documents(text)`` with enough characters and occurrences."""
    return (documents.select(F.col("text").cast("string")).mapInArrow(lambda batches: _count_words(batches, least_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _keys(shift: int) -> Column:
    """One key for each chunk that the edit may lie in: all of the word but this chunk.

    The chunks are those of a word shorter by ``shift``.
    """
    size, parts = F.length("word") - shift, 1 << DEPTH
    keys = []
    for k in range(parts):
        low, high = F.floor(size * k / parts).cast("int"), F.floor(size * (k + 1) / parts).cast("int")
        rest = F.substring(F.col("word"), high + shift + 1, F.length("word"))
        keys.append(F.when(low < high, F.xxhash64(size, F.lit(k), F.substring(F.col("word"), F.lit(1), low), rest)))
    return F.array_compact(F.array(*keys))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of different ``words(word, n)`` that one edit turns into each other, with ``n_a`` and ``n_b``.

    Each pair comes once, the shorter word first, and of equally long ones the smaller.
    The joins of this module ask for a sort-merge join: Spark takes the keys for as small as
    the words' compressed file, and would collect them all on the driver.
    """
    chunks = words.select(F.explode(_keys(0)).alias("key"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    grams = words.select(F.explode(F.concat(_keys(0), _keys(1))).alias("key"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    return (chunks.join(grams.hint("merge"), "key").where("(length(a) < length(b) OR (length(a) = length(b) AND a < b)) AND levenshtein(a, b, 1) = 1")
            .select("a", "b", "n_a", "n_b").distinct())


def group_variants(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """The words of ``documents(text)`` with their near words, forms and roots.

    Words are the longest runs of Latin letters, with A-Z as a-z.  Returns for each word
    with enough characters and occurrences: ``word``; ``form``, its near word with the most
    occurrences (of several the first in code-point order), if these are at least ``ratio``
    times its own; ``root``, the last word that forms lead to; and the numbers ``n`` of its
    occurrences, ``n_near`` of near words and ``form_n`` of the form's occurrences.  Null
    texts have no words.  Repeated rows count each time; other columns are ignored.
    """
    words = stored(count_words(documents, least_length, least_count), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b")))
    best = both.groupBy("a").agg(F.count("*").alias("n_near"), F.first("n_a").alias("n"), F.min(F.struct((-F.col("n_b")).alias("rank"), F.col("b").alias("word"))).alias("best"))
    fits = -F.col("best.rank") >= ratio * F.col("n")
    forms = stored(best.select(F.col("a").alias("word"), "n_near", F.when(fits, F.col("best.word")).alias("form"), F.when(fits, -F.col("best.rank")).alias("form_n")), "forms")
    # Each pass doubles the length of the way that is known; occurrences grow with each step, so it ends.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (words.join(forms.hint("merge"), "word", "left").join(roots.drop("moved").hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
