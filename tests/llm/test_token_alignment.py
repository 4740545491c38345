"""Token alignment against a plain one, on small made-up texts with odd rows."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vellum.llm.token_alignment import PairFunction, align_documents
from vellum.llm.word_encoding import BYTE_CHARS, VISIBLE

SCHEMA = "doc_id long, text string, groups string, pair long"  # clashing names must do no harm
TEXTS = ["Tokenizers disagree about unhappiness.", "Tokenizers  disagree,\n\tabout   it ", " It's naïve – 東京 🙂 x y", None, "", " ", "a▁b", "<s>unk</s> <|endoftext|> <0x41>",
         "x" * 3000, "ab " * 500, "line\r\nline end\x1c. z", "unhappiness unhappiness", "Tokenizers disagree about unhappiness."]


def plain(folder: str) -> dict[int, tuple]:
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    values = {chr(b): b for b in VISIBLE} | {chr(c): b for b, c in BYTE_CHARS.items()}
    documents = []
    for text in TEXTS:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(values[c] for c in first.id_to_token(k)) for k in a]
        b_bytes = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
        whole = f" {text}".encode() if text else b""
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a, b, a_bytes, b_bytes = [], [], [], []
        a_end, b_end = np.cumsum(list(map(len, a_bytes))), np.cumsum(list(map(len, b_bytes)))
        groups, i, j = [], 0, 0
        for end in sorted(set(a_end) & set(b_end)):
            k, m = int(np.searchsorted(a_end, end)) + 1, int(np.searchsorted(b_end, end)) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        documents.append((len(a), len(b), groups))
    links = [[(x, y) for a, b in groups for x in a for y in b] for _, _, groups in documents]
    count = Counter(pair for own in links for pair in set(own))
    best: dict[int, int] = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    spell = [";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups) for _, _, groups in documents]
    return {k: (a, b, len(groups), len(own), sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own), text)
            for k, ((a, b, groups), own, text) in enumerate(zip(documents, links, spell, strict=True))}


def test_alignment_equals_a_plain_one(spark):
    folder = os.environ["TOKENIZER_DIR"]
    documents = spark.createDataFrame([(k, text, "g", k) for k, text in enumerate(TEXTS)], SCHEMA).repartition(3)
    aligned = align_documents(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert {r[0]: tuple(r[1:]) for r in aligned.collect()} == plain(folder)


def test_counts_in_several_blocks_and_branches_are_the_same(spark, monkeypatch):
    import vellum.llm.token_alignment as module
    monkeypatch.setattr(module, "SHARD_PAIRS", 20)
    monkeypatch.setattr(module, "BLOCK_PAIRS", 60)
    monkeypatch.setattr(module, "BRANCHES", 2)
    folder = os.environ["TOKENIZER_DIR"]
    documents = spark.createDataFrame([(k, text, "g", k) for k, text in enumerate(TEXTS)], SCHEMA).repartition(7)
    aligned = align_documents(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert {r[0]: tuple(r[1:]) for r in aligned.collect()} == plain(folder)


def test_alignment_of_an_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    assert align_documents(spark.createDataFrame([], SCHEMA), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_each_pair_has_its_own_place(size):
    pairs = np.random.default_rng(size).choice(1 << 40, size, replace=False)
    places = PairFunction(size, PairFunction.levels_of(pairs)).find(pairs)
    assert sorted(places.tolist()) == list(range(size))
