"""Online packing: whole round trips on small made-up texts with odd rows."""

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from vellum.llm.online_packing import OpenWindows, pack_online

SCHEMA = "doc_id long, text string, sequence_id string, place long"  # clashing names must do no harm


def texts() -> list[str | None]:
    dice = random.Random(5)
    return [*(" ".join(dice.choices(["some", "words", "of", "texts", "naïve", "x1"], k=dice.choice([1, 5, 40, 300]))) for _ in range(200)), None, "", " ", "a " * 5000, "same", "same"]


@pytest.mark.parametrize("capacity, windows, parts", [(4096, 32, 3), (64, 4, 5), (64, 1, 1)])
def test_every_token_is_packed_once_without_padding(spark, capacity, windows, parts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = texts()
    documents = spark.createDataFrame([(k, text, "s", k) for k, text in enumerate(own)], SCHEMA).repartition(parts)
    pieces = pack_online(documents, path, capacity=capacity, windows=windows).collect()
    model = Tokenizer.from_file(path)
    want = {k: [*model.encode(text or "", add_special_tokens=False).ids, 2] for k, text in enumerate(own)}
    got: dict[int, list[int]] = {k: [] for k in want}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(got[r["doc_id"]]) and r["ids"] and r["doc_tokens"] == len(want[r["doc_id"]])
        got[r["doc_id"]] += array("I", bytes(r["ids"]))
    assert got == want
    ends: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + len(r["ids"]) // 4
    assert all(n <= capacity and n.bit_count() == 1 for n in ends.values())
    assert sum(n < capacity for n in ends.values()) < capacity.bit_length()


def test_a_document_fills_the_best_window_and_is_cut_only_without_room():
    windows = OpenWindows(capacity=8, most=2)
    assert not list(windows.add(1, bytes(4 * 5))) and not list(windows.add(2, bytes(4 * 6)))
    assert [[p[0] for p in full] for full in windows.add(3, bytes(4 * 2))] == [[2, 3]]
    assert not list(windows.add(4, bytes(4 * 4)))
    # No window has room for five tokens; the one of document 1 has the least room left.
    assert [[(p[0], p[1], len(p[2]) // 4) for p in full] for full in windows.add(5, bytes(4 * 5))] == [[(1, 0, 5), (5, 0, 3)]]


def test_packing_an_empty_table(spark):
    assert pack_online(spark.createDataFrame([], SCHEMA), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
