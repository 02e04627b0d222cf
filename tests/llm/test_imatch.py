"""Fingerprints of made-up texts and of their edited forms."""

from __future__ import annotations

import hashlib
import random

from starshelf.llm import imatch


def test_report(documents, monkeypatch):
    monkeypatch.setattr(imatch, "NEIGHBOURS", 7)
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefé", k=6)) for _ in range(3000)]
    rows = [(i * i - 50, " ".join(rng.choices(vocabulary, k=rng.choice([5, 100, 600])))) for i in range(150)]
    rows += [(-100, None), (-99, ""), (-98, "?!"), (-97, "only rare words here"), (40_000, rows[0][1]), (40_001, rows[0][1]), (99_999, "é")]
    got = {r.doc_id: r for r in imatch.edit_report(documents(rows)).collect()}
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for at, (i, text) in enumerate(ordered):
        following = ordered[(at + 1) % len(ordered)]
        third = len(text) // 3
        edited = text[: len(text) - third] + following[1][:third]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (got[i].near_edited == 1)
        if text == following[1]:
            assert got[i].near_next == 1
    long = [r for r in got.values() if r.n_chars > 500]
    assert sum(r.near_edited for r in long) > 5 * sum(r.near_next for r in long if r.near_next < 1)
    assert got[40_000].fingerprint == got[40_001].fingerprint == got[-50].fingerprint
    assert got[-100].fingerprint == got[-99].fingerprint != got[-97].fingerprint


def test_large_groups_of_copies_and_rare_languages(documents):
    rng = random.Random(9)
    words = lambda letters, n: ["".join(rng.choices(letters, k=7)) for _ in range(n)]
    common, rare, shared = words("abcdef", 4000), words("uvwxyz", 150), words("ghijkl", 200)
    rows = [(i, " ".join(rng.choices(common, k=120))) for i in range(1200)]
    rows += [(i, " ".join(shared)) for i in range(2000, 2300)]
    rows += [(i, " ".join(shared[: i % 100] + ["new"] + shared[i % 100 + 1 :])) for i in range(3000, 3500)]
    # Two texts of a language of their own, apart from each other.
    rows += [(i, " ".join(rng.sample(rare, 120))) for i in (500_000, -1)]
    got = {r.doc_id: r for r in imatch.edit_report(documents(rows)).collect()}
    near = [got[i].near_next for i in range(3001, 3500)]
    assert sum(near) / len(near) > 0.7
    assert min(got[i].near_edited for i in (500_000, -1, 2000, 3000)) > 0.1
    unlike = [got[i].near_next for i in range(1, 1200)]
    assert sum(unlike) / len(unlike) < 0.1


def test_small_tables(documents):
    assert imatch.edit_report(documents([])).collect() == []
    row = imatch.edit_report(documents([(5, "abc def")])).first()
    assert row.edited_sha256 == hashlib.sha256(b"abc dab").hexdigest() and row.near_next == 1
