"""Benchmark passages against a brute-force window search over made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from starshelf.llm.decontaminate import benchmark_overlap, remove_contaminated


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        body = words(body)
        n = min(13, len(body))
        for s in range(len(body) - n + 1 if n else 0):
            for p in range(len(doc) - n + 1):
                if doc[p : p + n] == body[s : s + n]:
                    hit.update(range(p, p + n))
                    found |= {str(item)} - {"None"}
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(doc)


def test_overlap_agrees_with_brute_force(spark, documents):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "b", "É", "the", "of"]) + rng.choice(["", "1"]) for _ in range(n))
    items = [(i, text(rng.choice([13, 14, 30]))) for i in range(8)]
    items += [(2, items[5][1]), (20, "only three words"), (21, ""), (22, None), (None, text(15)), (23, "A-b, the")]
    docs = [(i, text(rng.randint(0, 80))) for i in range(30)]
    docs += [(100 + i, f"{text(9)}. {(t or '').upper()} {text(400 * (i % 2))}") for i, (_, t) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "Only, THREE words"), (203, items[0][1] + " " + items[1][1] + " " + items[0][1])]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    for pass_words in (10_000, 20):
        rows = benchmark_overlap(documents(docs), benchmark, pass_words=pass_words).collect()
        got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows}
        assert len(rows) == len(docs)
        assert got == {i: brute_force(t, items) for i, t in docs}
    kept = {r.doc_id for r in remove_contaminated(documents(docs), benchmark).collect()}
    assert kept == {i for i, (*_, contaminated) in got.items() if not contaminated}


def test_empty_tables(spark, documents):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(documents([]), empty).collect() == []
    row = benchmark_overlap(documents([(1, "a b")]), empty).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
