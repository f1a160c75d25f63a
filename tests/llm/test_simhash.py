"""SimHash groups against plain Python, on made-up texts."""

from __future__ import annotations

import random

import pytest
import xxhash
from plain import words

from tallyclock.llm import block_links, simhash


def plain_fingerprint(text):
    w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(text)]
    runs = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints):
    least = dict(zip(range(len(ids)), ids))
    links = [(i, j) for i in range(len(ids)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    for _ in range(len(ids)):
        before = dict(least)
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
        if least == before:
            break
    return [least[i] for i in range(len(ids))]


@pytest.mark.parametrize("tree", [256, 8])
def test_fingerprints_and_groups(spark, monkeypatch, tree):
    monkeypatch.setattr(simhash, "TREE", tree)
    monkeypatch.setattr(block_links, "PIVOTS", 2)
    make = random.Random(1)
    texts = [None, "", " \n", "One", "one", "one two", "A b\tC", "a b c d", "Ünï 漢字 😀 É b c d", "x" * 3000]
    for _ in range(12):
        base = [f"w{make.randrange(500)}" for _ in range(300)]
        for _ in range(12):
            copy = list(base)
            for _ in range(make.randrange(4)):
                copy[make.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    ids = make.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in zip(ids, texts)], "doc_id long, text string, node string").repartition(3)
    prints = [plain_fingerprint(t) for t in texts]
    want = {i: (p - (1 << 64) if p >> 63 else p, c) for i, p, c in zip(ids, prints, plain_groups(ids, prints))}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_by_fingerprint(docs).collect()}
    assert got == want and len({c for _, c in want.values()}) < len(texts) / 3


def test_buckets_hold_every_similar_pair():
    make = random.Random(2)
    for rows in (0, 10**6, 10**9, 10**12):
        masks = simhash.bucket_masks(rows, 4)
        for _ in range(300):
            one = make.getrandbits(64)
            other = one
            for bit in make.sample(range(64), 4):
                other ^= 1 << bit
            assert any(one & m % 2**64 == other & m % 2**64 for m in masks)


@pytest.mark.parametrize("cut", [None, lambda rows: rows])
def test_links_of_large_blocks_are_found_without_comparing_all_pairs(spark, monkeypatch, cut):
    """A chain whose links lie in one large block, and a dense group beside it."""
    monkeypatch.setattr(block_links, "MOST_SENT", 1)
    chain, value = [], 0
    for bit in range(0, 60):
        value ^= 1 << bit
        chain.append(value)
    dense = [(1 << 62) + (1 << 61) ^ (1 << a) ^ (1 << b) for a in range(30) for b in range(a)]
    far = [(1 << 62) + (1 << 60) + (0x155555555 << 20)]
    nodes = [*chain, *dense, *far]
    members = spark.createDataFrame([(n, 5, len(nodes)) for n in nodes], "node long, block long, size long")
    linked = {r.node: r.root for r in block_links.link_blocks(members, 16, simhash.search_trees(1), cut).collect()}
    want = plain_groups_at(nodes, 1)
    assert linked == {n: r for n, r in want.items() if list(want.values()).count(r) > 1}


def plain_groups_at(nodes, radius):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if (a ^ b).bit_count() <= radius and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_odd_tables(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e")], "doc_id long, text string")
    assert [r.component_id for r in simhash.group_by_fingerprint(docs).collect()] == [3] * 4
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert simhash.document_fingerprints(spark, str(tmp_path)).count() == 0
