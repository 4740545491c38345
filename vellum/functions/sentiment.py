"""Sentiment scoring of free text with a pluggable scorer.

The default scorer is a word list evaluated as a column expression (no Python
on executors): score = (positive − negative) / (positive + negative) over the
words of the first 5,000 characters, 0 when neither occurs.  Any other
scorer is a function from a text column to a score column in [-1, 1], for
example a ``pandas_udf`` wrapping a model.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORED_CHARS = 5_000
POSITIVE_THRESHOLD = 0.25
NEGATIVE_THRESHOLD = -0.25
WORDLIST_VERSION = "wordlist-v1"

# English sentiment words of the default scorer.
POSITIVE_WORDS = [
    "good", "great", "excellent", "amazing", "helpful", "useful", "clear", "enjoyed", "enjoy",
    "love", "loved", "like", "liked", "best", "engaging", "interesting", "informative", "inspiring",
    "wonderful", "fantastic", "valuable", "insightful", "motivating", "supportive", "practical",
    "awesome", "happy", "thank", "thanks", "perfect", "nice", "recommend", "well",
]
NEGATIVE_WORDS = [
    "bad", "poor", "boring", "confusing", "unclear", "difficult", "hard", "slow", "late", "short",
    "long", "rushed", "disappointing", "disappointed", "waste", "worst", "hate", "problem",
    "problems", "issue", "issues", "noisy", "useless", "terrible", "awful", "lacking", "missing",
    "frustrating", "unhelpful", "not",
]

Scorer = Callable[[Column], Column]


def wordlist_score(text: Column) -> Column:
    words = F.split(F.lower(F.substring(text, 1, SCORED_CHARS)), r"[^\p{L}']+")
    pos = F.array(*[F.lit(w) for w in POSITIVE_WORDS])
    neg = F.array(*[F.lit(w) for w in NEGATIVE_WORDS])
    n_pos = F.size(F.filter(words, lambda w: F.array_contains(pos, w)))
    n_neg = F.size(F.filter(words, lambda w: F.array_contains(neg, w)))
    total = n_pos + n_neg
    return F.when(total > 0, (n_pos - n_neg).cast("double") / total).otherwise(F.lit(0.0))


def label_of(score: Column) -> Column:
    """Positive above 0.25, Negative below -0.25, else Neutral."""
    return (F.when(score > POSITIVE_THRESHOLD, F.lit("Positive"))
            .when(score < NEGATIVE_THRESHOLD, F.lit("Negative"))
            .when(score.isNotNull(), F.lit("Neutral")))


def score_unlabelled(feedback: DataFrame, scorer: Scorer = wordlist_score,
                     model_version: str = WORDLIST_VERSION) -> DataFrame:
    """Score rows with text and no supplied label; labelled rows are not rescored.

    The filter runs before the scorer, so an expensive scorer only sees the
    rows it must score.
    """
    todo = feedback.where(F.col("feedback_text").isNotNull() & F.col("sentiment_label").isNull())
    scored = todo.withColumn("sentiment_score", scorer(F.substring("feedback_text", 1, SCORED_CHARS)))
    return (scored.withColumn("sentiment_label", label_of(F.col("sentiment_score")))
            .withColumn("model_version", F.lit(model_version)))
