"""Piece encoding and packing against plain versions, on made-up texts."""

from __future__ import annotations

import bisect
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyclock.llm import packing, piece_encoding
from tallyclock.llm.pieces import Pieces, vocabulary_path


@pytest.fixture(scope="module")
def pieces():
    return Pieces.load(vocabulary_path())


def test_ids_are_those_of_the_best_scoring_cut(pieces):
    known = {s.decode(): (pieces.scores[i], i) for ids in pieces.ids.values() for i in ids.tolist() if (s := pieces.surfaces[i])}
    assert math.isclose(sum(math.exp(score) for score, _ in known.values()), 1)
    make = random.Random(3)
    words = [" ".join("".join(make.choice("adeinrst") for _ in range(make.randrange(1, 12))) for _ in range(30)), "das ist das Haus", "the of and", "  two  spaces", ""]
    longest = max(map(len, known))
    for text in words:
        want = []
        for word in text.split(" "):
            word, best = f" {word}", [(0.0, [])]
            for end in range(1, len(word) + 1):
                top = (best[end - 1][0] + piece_encoding.SPELLED, None)
                for n in range(1, min(end, longest) + 1):
                    if piece := known.get(word[end - n : end]):
                        score = best[end - n][0] + piece[0]
                        top = (score, best[end - n][1] + [piece[1]]) if score > top[0] else top
                best.append(top)
            want += best[-1][1]
        assert piece_encoding.encode_texts(pieces, pa.array([text]))[0].as_py() == want
    assert len(piece_encoding.encode_texts(pieces, pa.array(["das"]))[0]) == 1


def test_packing_places_each_part_in_the_fullest_row_that_has_room():
    make = random.Random(5)
    for _ in range(50):
        length = make.choice((5, 64))
        sizes = [make.randrange(1, length + 1) for _ in range(make.randrange(1, 80))]
        free = []
        for size in sorted(sizes, reverse=True):
            at = bisect.bisect_left(free, size)
            space = free.pop(at) if at < len(free) else length
            bisect.insort(free, space - size)
        rows = packing.best_fit(np.array(sizes), length)
        assert sorted(length - sum(sizes[p] for p in row) for row in rows) == free
        assert sorted(p for row in rows for p in row) == list(range(len(sizes)))


def test_packed_texts_come_back(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK_TOKENS", 500)
    texts = [None, "", "one", "the same", "the same", "Ünï 漢字 😀 " * 40, "word " * 900]
    encode = packing.byte_pair_encoder()
    want = {i: ids for i, ids in enumerate(encode(pa.array(texts)).to_pylist()) if ids}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(2)
    back = {}
    for r in packing.pack_texts(docs, 64).collect():
        cells = memoryview(r.ids).cast("i").tolist()
        for doc, offset, a, b in zip(r.doc_ids, r.offsets, r.cumulative_lengths, r.cumulative_lengths[1:]):
            back.setdefault(doc, {})[offset] = cells[a:b]
    assert {d: sum((p for _, p in sorted(parts.items())), []) for d, parts in back.items()} == want
