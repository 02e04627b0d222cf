"""Fingerprints and groups against brute force over made-up texts."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from starshelf.llm.simhash import bucket_links, fingerprint, fingerprint_links, keep_one_of_each_group, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0


def plain_groups(values, radius=2):
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    ordered = sorted(group)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1 :]:
            if bin(a ^ b).count("1") <= radius:
                group[max(root(a), root(b))] = min(root(a), root(b))
    return {v: root(v) for v in values}


def near_values(rng, centres=40, around=12):
    found = set()
    for _ in range(centres):
        value = rng.getrandbits(64)
        for _ in range(around):
            found.add(value)
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << bit
    return sorted(found)


def same_groups(links, values):
    group = plain_groups(values, -1)
    for a, b in links:
        old, new = group[a], group[b]
        group = {v: new if g == old else g for v, g in group.items()}
    return {frozenset(v for v in values if group[v] == g) for g in set(group.values())}


def test_fingerprint_is_the_majority_of_shingle_bits():
    for text in ["", " \n", "One", "one two", "a b c", "A  b\tc d a b c é É", "x " * 300, None]:
        assert fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_bit_sliced_links_join_what_brute_force_joins():
    rng = random.Random(5)
    values = near_values(rng, around=30)
    fps = np.array(values, dtype=np.uint64).view(np.int64)
    a, b = bucket_links(np.zeros(len(fps), dtype=np.int64), fps, 2)
    links = list(zip(a.view(np.uint64).tolist(), b.view(np.uint64).tolist()))
    wanted = plain_groups(values)
    assert same_groups(links, values) == {frozenset(v for v in values if wanted[v] == g) for g in set(wanted.values())}
    assert all(bin(x ^ y).count("1") <= 2 for x, y in links)
    assert len(links) < len(values)


def test_no_fingerprints_have_no_links():
    none = np.empty(0, dtype=np.int64)
    a, b = bucket_links(none, none, 2)
    assert len(a) == len(b) == 0 and a.dtype == b.dtype == np.int64


def test_links_over_buckets_agree_with_brute_force_also_for_crowded_buckets(spark):
    values = near_values(random.Random(6))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    wanted = plain_groups(values)
    expected = {frozenset(v for v in values if wanted[v] == g) for g in set(wanted.values())}
    for limit in (4096, 3):
        rows = fingerprint_links(spark.createDataFrame(signed, "fp long"), bucket_limit=limit).collect()
        assert same_groups([(r.a % (1 << 64), r.b % (1 << 64)) for r in rows], values) == expected


def test_links_of_fewer_buckets_than_tasks(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = fingerprint_links(spark.createDataFrame([(5,), (7,)], "fp long")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert {(r.a, r.b) for r in rows} == {(5, 7)}


def test_groups_of_documents(documents):
    rng = random.Random(7)
    long = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 5) for _ in range(400)) for _ in range(3)]
    rows = [(1, long[0]), (2, long[0].upper()), (3, long[1]), (4, None), (5, ""), (6, " \t"), (7, long[0] + " end")]
    rows += [(20 + i, long[2]) for i in range(30)]
    docs = documents(rows)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    wanted = plain_groups(list(prints.values()))
    for i, _ in rows:
        assert int(got[i].fingerprint, 16) == prints[i]
        assert got[i].component_id == min(j for j, p in prints.items() if wanted[p] == wanted[prints[i]])
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in got.values()}


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []
