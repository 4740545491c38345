"""Changed copies of lines against brute force, on made-up lines of many lengths."""

import random

import pyarrow as pa

from vellum.llm import line_dedup
from vellum.llm.line_dedup import LONG, LONG_WIDTH, WIDTH, remove_repeated_lines


def alike(x: str, y: str) -> bool:
    width = WIDTH if min(len(x), len(y)) < LONG else LONG_WIDTH
    a, b = ({text[k:k + width] for k in range(max(1, len(text) - width + 1))} for text in (x, y))
    return 100 * len(a & b) >= 80 * len(a | b)


def test_nine_of_ten_changed_lines_go_and_no_other(spark):
    dice = random.Random(4)
    words = ["".join(dice.choices("abcdefghijklm", k=dice.randint(2, 8))) for _ in range(900)]
    lines, copies = [], []
    for k in range(400):
        line = " ".join(dice.choices(words, k=5 + k % 60))
        at = dice.randrange(len(line) - 5)
        lines.append(line)
        copies.append(line[:at] + "zzzzz"[:1 + k % 5] + line[at + 1 + k % 5:])
    rows = [(0, "\n".join(lines)), *((k + 1, own) for k, own in enumerate(copies))]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = {k for k in range(400) if alike(lines[k], copies[k])}
    gone = {k for k in range(400) if got[k + 1] == ""}
    assert got[0] == rows[0][1] and len(expected) > 300
    assert gone <= expected and len(gone) >= 0.9 * len(expected)


def test_a_group_of_copies_keeps_its_first_line_only(spark):
    dice = random.Random(5)
    line = " ".join("".join(dice.choices("abcdefgh", k=5)) for _ in range(30))
    rows = [(k, line[:k % 170] + "z" + line[k % 170 + 1:]) for k in range(600)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("text <> ''").collect()
    assert [r["doc_id"] for r in got] == [0]


def test_an_empty_table_stays_empty(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_half_alike_lines_are_not_compared_pair_by_pair(spark, monkeypatch):
    dice = random.Random(6)
    common = "".join(dice.choices("abcdefgh ", k=150))
    lines = [common + "".join(dice.choices("ijklmnop ", k=50)) for _ in range(300)]
    pairs, find = [], line_dedup.linked_components

    def counted(postings, may_link, verify):
        def count(candidates):
            pairs.append(candidates.count())
            return verify(candidates)
        return find(postings, may_link, count)

    monkeypatch.setattr(line_dedup, "linked_components", counted)
    rows = list(enumerate(lines))
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == lines
    assert sum(pairs) < len(lines)


def test_no_alike_pair_is_ruled_out_by_its_sketches():
    dice = random.Random(7)
    rows, texts = [], []
    for k in range(2000):
        line = "".join(dice.choices("abcdefghij é", k=3 + k % 400))
        at = dice.randrange(len(line))
        texts += [line, line[:at] + "xyz"[:k % 4] + line[at + k % 3:] or "x"]
    batch = pa.record_batch({"node": pa.array(range(len(texts)), pa.int64()), "line": texts})
    for part in line_dedup._sketches(iter([batch]), 80):
        rows += part.to_pylist()
    of = {(r["node"], r["kind"]): r for r in rows}
    checked = 0
    for k in range(0, len(texts), 2):
        for kind in (0, 1):
            x, y = of.get((k, kind)), of.get((k + 1, kind))
            if x and y and alike(texts[k], texts[k + 1]):
                bits = sum(((x[c] ^ y[c]) & (1 << 64) - 1).bit_count() for c in x if c.startswith("bits"))
                assert 180 * bits <= 20 * (x["room"] + y["room"])
                checked += 1
    assert checked > 1000
