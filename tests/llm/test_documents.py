"""Text operators against brute force, on small made-up texts with odd rows."""

import random
import re
import zlib
from array import array
from itertools import combinations

import pytest

from vellum.llm.jaccard_join import jaccard_components
from vellum.llm.license_scan import scan_licenses
from vellum.llm.line_dedup import remove_repeated_lines
from vellum.llm.url_filter import filter_urls

SCHEMA = "doc_id long, text string, key string, component long"  # clashing names must do no harm


def texts(seed: int = 3) -> list[str | None]:
    dice = random.Random(seed)
    words = ["".join(dice.choices("abcdefgh", k=4)) for _ in range(400)]
    base = [" ".join(dice.choices(words, k=dice.choice([6, 40, 200]))) for _ in range(30)]
    near = []
    for text in base:
        for edits in (0, 1, 2, 5):
            own = text.split()
            for _ in range(edits):
                own[dice.randrange(len(own))] = "changed"
            near.append(" ".join(own))
    return [*base, *near, None, "", " \n\t", "two words", "Two WORDS", "É two", "x" * 50_000, "a b c d e " * 9_000]


def frame(spark, own):
    return spark.createDataFrame([(k, text, "k", k) for k, text in enumerate(own)], SCHEMA)


def test_jaccard_components_equal_brute_force(spark):
    own = texts()
    sets = []
    for text in own:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(own)))
    for a, b in combinations(range(len(own)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if x == high else x for x in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(frame(spark, own)).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in range(len(own))}


def test_jaccard_components_of_an_empty_table(spark):
    assert jaccard_components(frame(spark, [])).count() == 0


def test_repeated_lines_go_and_others_stay(spark):
    long = "this line stands in several documents and is long enough to compare by its shingles"
    own = [f"first\n{long}\n\nend one", f"{long} \n\nsecond", long.replace("several", "seveRal") + "!", "first", None, "", "  ", "other words entirely in this one"]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(frame(spark, own)).collect()}
    assert got == {0: own[0], 1: "\nsecond", 2: "", 3: "", 4: None, 5: "", 6: "  ", 7: own[7]}


def test_short_lines_with_a_small_change_go(spark):
    short, longer = "the ferry leaves at noon from the old pier", "bring a warm coat and solid shoes, as the path along the cliffs is often wet and windy"
    own = [f"{short}\n{longer}", short.replace("noon", "noom") + "\nstays", longer.replace("solid", "heavy") + "\nstays too", "the train leaves at nine from the new hall"]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(frame(spark, own)).collect()}
    assert got == {0: own[0], 1: "stays", 2: "stays too", 3: own[3]}


def test_license_places_and_labels(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    own = ["Under the MIT License; under the mit-license", "cc  by\nnc", "cc by ncx", notice + " and its documentation files", None, "", "apache license version 2.0 cc by nc", "under the mİt license"]
    got = [tuple(r)[1:] for r in scan_licenses(frame(spark, own)).orderBy("doc_id").collect()]
    assert [r[:6] for r in got] == [(8, 2, 0, 4, "mit", "mit"), (3, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (3, 0, None, None, "", ""), (20, 0, None, None, "", "mit"),
                                    (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (8, 2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), (4, 0, None, None, "", "")]
    assert got[3][6] >= 0.8 and got[0][6] == 1 and got[4][6] == 0


def test_wrapped_license_notices(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    gpl = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by"
    own = [mit, "Notes\n\n" + bsd, gpl, bsd.replace("\n", "\r\n# "), "/* " + gpl.replace("\n", "\n *\n * "), mit.replace(" ", "\n"), bsd.replace("\n", "\n" + "other words " * 20 + "\n")]
    got = [r["labels"] for r in scan_licenses(frame(spark, own)).orderBy("doc_id").collect()]
    assert got == ["mit", "bsd", "gpl", "bsd", "gpl", "mit", ""]


def test_url_rules(spark):
    urls = ["http://A.Example.COM/en/x?q#f", "https://www.example.com/en/1", "http://x.com", "http://b.com/", "http://notcom/", "ftp://a.net/es/1", "a.net/es/1", None, "x://h.org/cgi-bin/a", "x://h.org/cgi-binary/a"]
    rows = filter_urls(spark.createDataFrame([(k, url, "r") for k, url in enumerate(urls)], "page_id long, url string, rule string")).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [
        ("a.example.com", "/en/x", "example.com/en/", "block"), ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("x.com", "", None, "allow"),
        ("b.com", "/", "com/", "allow"), ("notcom", "/", None, "allow"), ("a.net", "/es/1", "net/es/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("h.org", "/cgi-bin/a", None, "block"), ("h.org", "/cgi-binary/a", None, "allow")]


@pytest.fixture(scope="module")
def tokenizers():
    import os
    return os.environ["TOKENIZER_DIR"]


ODD = ["", " ", "  a  b", "a\n\n b \t c  ", "<|endoftext|> x<|endoftext|>", "he's it's 12 34's", "É ñ́ İI ΣΑΣ \x1c c\x85d", "漢字 한글 😀", "a   b \n c ", "(word), word. Word*** don't!"]


def plain(path: str):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    return lambda text: array("I", own.encode(text, add_special_tokens=False).ids)


def test_packing_holds_every_token_once(spark, tokenizers):
    from vellum.llm.packing import pack_documents
    path = f"{tokenizers}/byte_bpe_50k.json"
    own = [None, *ODD, "long text " * 1_500, *["same"] * 5]
    rows = pack_documents(frame(spark, own), path).collect()
    ids = {k: plain(path)(text or "") + array("I", [2]) for k, text in enumerate(own)}
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]])
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024


def test_dominance_keeps_the_best_number_of_sequences():
    from collections import Counter

    from vellum.llm.packing import _Stock, best_fit, reduce_by_dominance

    def fewest(sizes: tuple[int, ...], rooms: tuple[int, ...], most: int) -> int:
        if not sizes:
            return len(rooms)
        for k in {rooms.index(x) for x in set(rooms) if x >= sizes[0]}:
            most = min(most, fewest(sizes[1:], (*rooms[:k], rooms[k] - sizes[0], *rooms[k + 1:]), most))
        return min(most, fewest(sizes[1:], (*rooms, 12 - sizes[0]), most)) if len(rooms) + 1 < most else most

    dice = random.Random(5)
    for _ in range(150):
        sizes = tuple(sorted((dice.randint(1, 12) for _ in range(8)), reverse=True))
        stock = _Stock(Counter(sizes))
        fixed = reduce_by_dominance(stock, 12)
        left = tuple(sorted(Counter(stock.counts).elements(), reverse=True))
        assert sum(n for _, n in fixed) + fewest(left, (), 9) == fewest(sizes, (), 9)
        packed = fixed + best_fit(stock, 12)
        assert Counter(x for own, n in packed for x in own * n) == Counter(sizes)


def test_token_files_round_trip(spark, tokenizers, tmp_path):
    from vellum.llm.token_files import read_token_files, token_index, write_token_files
    path = f"{tokenizers}/word_bpe_49k.json"
    own = [None, *ODD, "many words " * 3_000]
    write_token_files(frame(spark, own), f"file://{tmp_path}/files", path)
    ids = {k: plain(path)(text or "") + array("I", [1]) for k, text in enumerate(own)}
    start = 0
    for r in token_index(spark, f"file://{tmp_path}/files").orderBy("doc_id").collect():
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids[r["doc_id"]]), zlib.crc32(ids[r["doc_id"]]))
        start += r["n_tokens"]
    assert bytes(read_token_files(spark, f"file://{tmp_path}/files", 5).first()["ids"]) == ids[5].tobytes()


def test_dictionary_sample_covers_the_table(spark, tokenizers, tmp_path, monkeypatch):
    from vellum.llm import token_files
    seen = []
    monkeypatch.setattr(token_files, "SAMPLE_DOCUMENTS", 40)
    monkeypatch.setattr(token_files, "train_dictionary", lambda samples: seen.extend(samples) or b"")
    token_files.write_token_files(frame(spark, ["first source"] * 400 + ["second source"] * 400), str(tmp_path / "files"), f"{tokenizers}/word_bpe_49k.json")
    assert len(seen) == 40 and len(set(seen)) == 2


def test_segmentations_equal_all_paths(spark, tokenizers):
    from vellum.llm.piece_lattice import SPACE, best_segmentations, decode_ids, lattice
    path = f"{tokenizers}/piece_bpe_32k.model"
    model, own = lattice(path), ["the cat, sat", "a  b   c.", "😀 hi\n\nyo", "under (it) !", " lead "]

    def paths(text: str) -> list[float]:
        found = [-x for x, at in [(0.0, 0)] if at == len(text)]
        todo = [(0.0, 0)]
        while todo:
            score, at = todo.pop()
            if at == len(text):
                found.append(score)
                continue
            todo += [(score + model.pieces[text[at:b]][0], b) for b in range(at + 1, len(text) + 1) if text[at:b] in model.pieces]
            if text[at] not in model.pieces:
                todo.append((score + model.worst, at + 1))
        return sorted(found, reverse=True)[:3]

    for text in own:
        assert [x.score for x in model.encode(text)] == pytest.approx(paths(SPACE + text.replace(" ", SPACE)))
    back = decode_ids(best_segmentations(frame(spark, [*own, None, ""]), path), path).collect()
    assert all(r["text"] == ([*own, "", ""][r["doc_id"]]) for r in back) and len({r["doc_id"] for r in back}) == 7


def test_a_long_repetition_has_its_best_segmentations_soon(tokenizers):
    import time

    from vellum.llm.piece_lattice import PieceLattice
    model, begin = PieceLattice(f"{tokenizers}/piece_bpe_32k.model"), time.process_time()
    found = model.encode("a" * 20_000)
    assert len(found) == 3 and all(model.decode(own.ids) == "a" * 20_000 for own in found) and found[0].score >= found[1].score >= found[2].score
    assert time.process_time() - begin < 10


def test_prose_on_one_line_is_no_licence(spark):
    filler = " and then we spoke about many other things in the garden for hours " * 3
    prose = filler.join("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license".split())
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."
    wrapped = notice.replace("redistribute ", "redistribute\n * ")
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in scan_licenses(frame(spark, [prose, filler + notice + filler, f"a\n{wrapped}\nb", ""])).collect()}
    assert got == {0: ("", 0.0), 1: ("gpl", 1.0), 2: ("gpl", 1.0), 3: ("", 0.0)}


def test_lines_with_other_line_ends_are_the_same_and_blank_ones_stay(spark):
    own = ["one line of the text\r\n\r\n\t\r\nthe end", "one line of the text\n\r\n\t\nanother end of it"]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(frame(spark, own)).collect()}
    assert got == {0: own[0], 1: "\r\n\t\nanother end of it"}


def test_toxicity_on_unseen_texts(spark):
    from vellum.llm.toxicity import score_texts, train_network
    dice = random.Random(1)
    words = ["".join(dice.choices("abcdefgh", k=5)) for _ in range(500)]
    # Made up for the test: "grobian" and "scoundrel" mark the texts to find.
    own = [" ".join([*dice.choices(words, k=30), *(["grobian", "scoundrel"][k % 8 // 4:][:1] if k % 4 == 0 else [])]) for k in range(800)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(800)], "doc_id long, toxic int")
    documents = frame(spark, own)
    got = {r["doc_id"]: r["score"] for r in score_texts(documents, train_network(documents, labels)).collect()}
    unseen = [k for k in range(800) if zlib.crc32(str(k).encode()) % 5 == 0]
    assert sum((got[k] >= 0.5) == (k % 4 == 0) for k in unseen) >= 0.95 * len(unseen)
    odd = score_texts(frame(spark, [None, "", "x" * 99_999]), train_network(frame(spark, []), labels.limit(0))).collect()
    assert len(odd) == 3 and all(0 <= r["score"] < 0.5 for r in odd)


def test_toxicity_thresholds_count_all_labels(spark, monkeypatch):
    from vellum.llm import toxicity
    monkeypatch.setattr(toxicity, "MOST_TOXIC", 150)
    monkeypatch.setattr(toxicity, "MOST_CLEAN", 150)
    dice = random.Random(2)
    words = ["".join(dice.choices("abcdefgh", k=5)) for _ in range(300)]
    # Made up for the test: "grobian" stands in all 200 toxic texts, but also in 600 of 3,800 clean ones.
    own = [" ".join([*dice.choices(words, k=12), *(["grobian"] if k % 5 == 0 else [])]) for k in range(4_000)]
    toxic = [int(k % 20 == 0) for k in range(4_000)]
    documents = frame(spark, own)
    network = toxicity.train_network(documents, spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int"), held_out=False)
    got = {r["doc_id"]: r["score"] >= 0.5 for r in toxicity.score_texts(documents, network).collect()}
    assert sum(got[k] != bool(toxic[k]) for k in range(4_000)) <= 250
