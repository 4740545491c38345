"""Spelling variants against brute force, on small made-up texts."""

import random
import re
from collections import Counter

from vellum.llm.common import stored
from vellum.llm.spelling_variants import group_variants, near_words

SCHEMA = "doc_id long, text string, word long, n string"  # clashing names must do no harm


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(texts: list[str | None]) -> dict[str, tuple]:
    count = Counter(w for text in texts if text for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    close = {w: sorted((v for v in count if near(w, v)), key=lambda v: (-count[v], v)) for w in count}
    form = {w: own[0] if own and count[own[0]] >= 2 * count[w] else None for w, own in close.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), count[w], len(close[w]), count[form[w]] if form[w] else None) for w in count}


def test_variants_equal_brute_force(spark):
    dice = random.Random(7)
    words = ["".join(dice.choices("abcÉé", k=dice.choice([4, 5, 6, 9, 17]))) for _ in range(60)] + ["x" * 5000, "x" * 5001, "x" * 4999 + "y"]
    words += ["chainaa", "chainab", "chainbb", "chainbbc"]
    for word in words[:60] * 3:
        at = dice.randrange(len(word))
        words.append(word[:at] + dice.choice(["", "a", "Z", word[at] * 2]) + word[at + 1:])
    texts = [" ".join([w] * dice.choice([1, 3, 4, 8, 30])) for w in words]
    texts += ["chainaa " * 3, "chainab " * 30, "chainbb " * 90, "chainbbc, " * 300, None, "", "12 - ×÷×÷×", "one, ONE; Tw0"]
    documents = spark.createDataFrame([(k, text, k, "n") for k, text in enumerate(texts)], SCHEMA)
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in group_variants(documents).collect()}
    assert got == plain(texts)


def test_variants_of_an_empty_table(spark):
    assert group_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_table_of_words_is_collected_on_the_driver(spark):
    words = stored(spark.createDataFrame([("apple", 9), ("aple", 3), ("apples", 4)], "word string, n long"), "few-words")
    documents = spark.createDataFrame([(1, "apples apple apple aples " * 3, 1, "n")], SCHEMA)
    for found, n in ((near_words(words), 2), (group_variants(documents), 3)):
        assert found.count() == n
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
