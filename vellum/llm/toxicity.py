"""Toxicity of texts: a small convolutional network over hashed words, trained in numpy.

Each word is the sum of two rows of an embedding table, picked by two hashes, so a
word that shares one row with a toxic word isn't taken for it.  Filters of several
widths slide over the words of the whole text; the largest response of each filter
feeds one output.  Thresholds are set for each language, which is guessed from the
most common function words of the text itself, and folded into the score: 0.5 is
always the threshold.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.common import slices, table, text_bytes, word_hashes

#: Rows of the table, numbers in a row, filters of each width.
ROWS, DEPTH, FILTERS, WIDTHS = 1 << 19, 8, 8, (1, 2, 3)
#: The network learns from at most so many labelled documents of each class, picked by a hash of their ids.
MOST_TOXIC, MOST_CLEAN = 4_000, 6_000
PASSES, STEP, SEED = 4, 0.1, 7
#: A small sample is passed over more often, until so many documents were seen.
LEAST_SEEN = 20_000
#: Outputs are counted in steps of one part in so many, which bounds the rows that set the thresholds.
FINENESS = 256
FUNCTION_WORDS = {
    "en": "the of and to in is that it was for with as this by are or", "de": "der die und das den von zu mit sich ist nicht ein eine auf im für",
    "fr": "le la les et des du une est que dans pour qui pas sur au avec", "es": "el los las y en que del por una con para es no se su lo",
}
#: Everything in ASCII but digits and letters separates words here.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(*text_bytes(column), SEPARATORS)


def _language_table() -> tuple[np.ndarray, np.ndarray]:
    words = [(word, k) for k, own in enumerate(FUNCTION_WORDS.values()) for word in own.split()]
    hashes, _ = _hashes(pa.array([word for word, _ in words]))
    order = np.argsort(hashes)
    return hashes[order], np.array([k for _, k in words])[order]


def guess_languages(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The language with the most function words in each text; the first one if there is none."""
    known, language = _language_table()
    spot = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = np.flatnonzero(known[spot] == hashes)
    text = np.searchsorted(at, hit, side="right") - 1
    n = len(FUNCTION_WORDS)
    return np.bincount(text * n + language[spot[hit]], minlength=(len(at) - 1) * n).reshape(-1, n).argmax(1)


class TextNetwork:
    """The network's numbers, its training and its scores."""

    def __init__(self, seed: int = SEED):
        dice = np.random.default_rng(seed)
        self.table = dice.normal(0, 0.02, (ROWS, DEPTH)).astype(np.float32)
        self.filters = [dice.normal(0, 0.5, (width, DEPTH, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.floor = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.out = dice.normal(0, 0.5, FILTERS * len(WIDTHS)).astype(np.float32)
        self.base = np.float32(0)
        self.thresholds = np.zeros(len(FUNCTION_WORDS), np.float32)

    @classmethod
    def without_examples(cls) -> TextNetwork:
        """With nothing to learn from, everything is clean."""
        network = cls()
        network.table[:], network.base = 0, np.float32(-5)
        return network

    def _rows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(ROWS - 1)
        return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) & mask).astype(np.int64)

    def _responses(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, the response of its filters from each word on; after the last word there are zeros."""
        for width, own in zip(WIDTHS, self.filters, strict=True):
            out = words @ own[0]
            for k in range(1, width):
                out[:-k] += words[k:] @ own[k]
            yield out

    def train(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Stochastic gradient descent with steps scaled by past gradients; both classes weigh the same."""
        weight = np.where(labels > 0, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
        past = {name: np.full_like(getattr(self, name), 1e-3) for name in ("table", "floor", "out")}
        past_filters = [np.full_like(own, 1e-3) for own in self.filters]
        dice = np.random.default_rng(SEED)

        def move(values: np.ndarray, past: np.ndarray, slope: np.ndarray, at: object = ...) -> None:
            past[at] += slope * slope
            values[at] -= STEP * slope / np.sqrt(past[at])

        for _ in range(max(PASSES, -(-LEAST_SEEN // len(texts)))):
            for k in dice.permutation(len(texts)):
                if not len(texts[k]):
                    continue
                first, second = self._rows(texts[k])
                words = self.table[first] + self.table[second]
                found = [(out.argmax(0), out.max(0)) for out in self._responses(words)]
                top = np.concatenate([m for _, m in found]) - self.floor
                live = np.maximum(top, 0)
                slope = np.float32(weight[k] * (1 / (1 + np.exp(-np.clip(live @ self.out + self.base, -30, 30))) - labels[k]))
                back = slope * self.out * (top > 0)
                move(self.out, past["out"], slope * live)
                move(self.floor, past["floor"], -back)
                self.base -= np.float32(0.01) * slope
                for j, (width, own) in enumerate(zip(WIDTHS, self.filters, strict=True)):
                    of, at = back[j * FILTERS:(j + 1) * FILTERS], found[j][0]
                    for i in range(width):
                        inside = np.flatnonzero((at + i < len(words)) & (of != 0))
                        place = at[inside] + i
                        change = np.zeros_like(own[i])
                        change[:, inside] = words[place].T * of[inside]
                        pull = own[i][:, inside].T * of[inside, None]
                        move(own, past_filters[j], change, i)
                        for rows in (first[place], second[place]):
                            each, where = np.unique(rows, return_inverse=True)
                            total = np.zeros((len(each), DEPTH), np.float32)
                            np.add.at(total, where, pull)
                            move(self.table, past["table"], total, each)

    def outputs(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The network's output for each text, before thresholds."""
        out = np.full(len(at) - 1, self.base, np.float64)
        full = np.flatnonzero(np.diff(at))
        if not len(full):
            return out
        # Two empty words after each text keep filters from reaching into the next.
        gap = max(WIDTHS) - 1
        words = np.zeros((len(hashes) + gap * len(full), DEPTH), np.float32)
        sizes = np.diff(at)[full]
        start = np.concatenate([[0], np.cumsum(sizes + gap)[:-1]])
        place = np.arange(len(hashes)) + np.repeat(np.arange(len(full)) * gap, sizes)
        first, second = self._rows(hashes)
        words[place] = self.table[first] + self.table[second]
        ends = np.stack([start, start + sizes], 1).ravel()
        top = np.concatenate([np.maximum.reduceat(response, ends, axis=0)[::2] for response in self._responses(words)], axis=1)
        out[full] += np.maximum(top - self.floor, 0) @ self.out
        return out

    def calibrate(self, language: np.ndarray, toxic: np.ndarray, fitted: np.ndarray, value: np.ndarray, count: np.ndarray) -> None:
        """For each language, the threshold with the fewest wrong documents, in the middle of equally good ones.

        ``count`` labelled documents have the output ``value / FINENESS``.  Those the
        network was fitted to look better than others do, so the others of their class
        stand for them.
        """
        for k in range(len(FUNCTION_WORDS)):
            own = language == k
            if min(count[own & ~fitted & (toxic == c)].sum() for c in (0, 1)) < 5:
                own = np.ones(len(count), bool)
            weight = np.zeros(len(count))
            for c in (0, 1):
                every = own & (toxic == c)
                new = every & ~fitted if (every & ~fitted).any() else every
                weight[new] = count[new] * (count[every].sum() / max(count[new].sum(), 1))
            each, at = np.unique(value[weight > 0], return_inverse=True)
            missed, false = (np.bincount(at, (weight * (toxic == c))[weight > 0], len(each)) for c in (1, 0))
            if len(each) < 2 or not missed.any() or not false.any():
                continue
            # Between each[i] and each[i + 1]: toxic ones below are missed, clean ones above are false.
            wrong = np.cumsum(missed)[:-1] + np.cumsum(false[::-1])[::-1][1:]
            best = np.flatnonzero(wrong <= wrong.min() + 1e-6)
            self.thresholds[k] = (each[best[0]] + each[best[-1] + 1]) / 2 / FINENESS

    def scores(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.outputs(hashes, at) - self.thresholds[guess_languages(hashes, at)], -500, 500)))


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("words")]
        labels += batch.column("toxic").to_pylist()
    network, toxic = TextNetwork(), np.array(labels, np.float64)
    if not 0 < toxic.sum() < len(toxic):
        return
    network.train(texts, toxic)
    data = pickle.dumps(network)
    for at in range(0, len(data), 1 << 22):
        yield pa.record_batch({"at": pa.array([at]), "part": pa.array([data[at:at + (1 << 22)]])})


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, at = _hashes(batch.column("text"))
        yield pa.record_batch({"toxic": batch.column("toxic"), "words": pa.array([hashes[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)], pa.binary())})


def train_network(documents: DataFrame, labels: DataFrame, held_out: bool = True) -> TextNetwork:
    """Learn from ``documents(doc_id, text)`` and ``labels(doc_id, toxic)``.

    With ``held_out``, documents whose ``crc32(doc_id) % 5`` is 0 aren't used.  The
    sample that the network is fitted to is bounded, so one task trains on it; all
    labelled documents count for the thresholds.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IN (0, 1)").distinct()
    documents = documents.select("doc_id", F.col("text").cast("string")).where("text IS NOT NULL")
    if held_out:
        used = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0
        known, documents = known.where(used), documents.where(used)
    order = F.xxhash64("doc_id")
    # A fifth is left for the thresholds alone, unless a class is then missing.
    for own in (known.where(F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(5)) > 0), known):
        sample = own.where("toxic = 1").orderBy(order).limit(MOST_TOXIC).unionByName(own.where("toxic = 0").orderBy(order).limit(MOST_CLEAN))
        parts = (documents.join(F.broadcast(sample), "doc_id").select("toxic", "text").mapInArrow(_words, "toxic int, words binary")
                 .repartition(1).sortWithinPartitions(F.xxhash64("words")).mapInArrow(_learn, "at long, part binary").collect())
        if parts:
            break
    else:
        return TextNetwork.without_examples()
    network = pickle.loads(b"".join(bytes(r["part"]) for r in sorted(parts, key=lambda r: r["at"])))
    sent = documents.sparkSession.sparkContext.broadcast(network)

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, at = _hashes(batch.column("text"))
            value = np.rint(sent.value.outputs(hashes, at) * FINENESS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(guess_languages(hashes, at), pa.int64()), pa.array(value)], ["doc_id", "language", "value"])

    # Outputs are made before the join, so that no text travels.
    schema = documents.select("doc_id", F.lit(0).cast("long").alias("language"), F.lit(0).cast("long").alias("value")).schema
    labelled = known.join(F.broadcast(sample.withColumn("fitted", F.lit(True))), ["doc_id", "toxic"], "left").withColumn("fitted", F.coalesce("fitted", F.lit(False)))
    counts = documents.mapInArrow(outputs, schema).join(labelled, "doc_id").groupBy("language", "toxic", "fitted", "value").count().toPandas()
    network.calibrate(*(counts[c].to_numpy() for c in ("language", "toxic", "fitted", "value", "count")))
    return network


def score_texts(documents: DataFrame, network: TextNetwork) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, toxic from 0.5 on); a null or empty text has the score of no words."""
    sent = documents.sparkSession.sparkContext.broadcast(network)
    rest = [c for c in documents.columns if c not in ("text", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = sent.value.scores(*_hashes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in (*rest, "text")] + [pa.array(values)], [*rest, "text", "score"])

    schema = documents.select(*rest, F.col("text").cast("string"), F.lit(0.0).alias("score")).schema
    return documents.select(*rest, F.col("text").cast("string")).mapInArrow(score, schema)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, learnt from the labelled ones that aren't held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    network = train_network(documents, table(spark, folder, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return score_texts(documents, network).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
