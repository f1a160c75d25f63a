"""The filter audit against filtering the documents in every order, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from plain import words

from tallyclock.llm import filter_audit


def plain_audit(docs, labels):
    rows, least = [], {}
    for doc_id, text, _ in docs:
        least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    for doc_id, text, source in docs:
        text = text or ""
        w = words(text)
        failed = {
            "A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": least[text] < doc_id,
        }
        rows.append((source or "", {f for f, fails in failed.items() if fails}, *labels.get(doc_id, (None, None))))
    report, whole = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            every = list(left)
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                whole[part, name] += len(gone)
                report[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in r[1] for r in every) - len(gone), sum(r[1] == {name} for r in every),
                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone),
                ]
    return {key: (*row, whole[key[0], key[1][key[2] - 1]]) for key, row in report.items()}


def test_every_order_of_filters(spark, tmp_path):
    plain = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", " ", plain, plain, plain + " #", plain.upper(), "same " * 80, "SAME $ " * 80, "short", "SHORT | text", "Ünï 漢字 😀 É " * 30, "x" * 4000]
    docs = [(i, texts[i * 7 % len(texts)], [None, "", "a", "b"][i * i % 4]) for i in range(90)]
    labels = {i: (i % 2 if i % 5 else None, i % 3 == 0 or None) for i in range(0, 90, 2)}
    spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, source string, key string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rated = [(i, q, None if t is None else int(t)) for i, (q, t) in labels.items()]
    spark.createDataFrame(rated, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {(r[0], r[1], r[2]): tuple(r)[3:] for r in filter_audit.filter_interactions(spark, str(tmp_path)).collect()}
    assert got == plain_audit(docs, labels) and len(got) == 600 * len({d[2] or "" for d in docs})


def test_repeated_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a", None), (1, "a", None), (None, "b", None), (2, "b", None), (2, "a", None)], "doc_id long, text string, source string")
    counts = {r.mask: (r.docs, r.good) for r in filter_audit.failures(docs, labels).collect() if r.docs}
    assert counts == {1: (3, 2), 1 | filter_audit.COPY: (2, 0)}
    assert filter_audit.audit(filter_audit.failures(docs.limit(0), labels)).count() == 0
