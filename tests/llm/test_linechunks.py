"""Passages cut from made-up documents, against runs of lines compared in plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starshelf.llm.linechunks import clean_lines, remove_repeated_chunks


def made_up():
    rng = random.Random(4)
    line = lambda n: " ".join("".join(rng.choices("abcdeé", k=4)) for _ in range(n))
    passage, verse = line(60), "\n".join(line(9) for _ in range(12))
    rows = [(i, "\n".join(line(rng.choice([1, 5, 30])) for _ in range(rng.randint(1, 12)))) for i in range(20)]
    rows += [(100 + i, f"{line(8)}\n{line(30 * (i % 2))}\n{passage}\n{line(4)}") for i in range(4)]
    rows += [(200 + i, f"{line(9)}\n{verse}\n{line(9)}\n{line(9)}") for i in range(4)]
    rows += [(300, None), (301, ""), (302, "\n\n"), (303, rows[3][1]), (304, f"{passage}\n{passage}"), (305, "short\nlines"), (306, "short\nlines"), (307, "\n" * 30)]
    rows += [(308, f"{rows[0][1]}\n{verse[verse.index(chr(10)) + 1 :]}\n{passage}\n{line(3)}")]
    return rows, passage, verse


def without_repeats(rows):
    """Drop every line that lies in a run of lines with 20 words or more that stands earlier, too."""
    seen, wanted = {}, {}
    for i, text in sorted(rows):
        lines, gone = (text or "").split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if sum(line.count(" ") + 1 for line in run) >= 20:
                    doc, at = seen.setdefault(run, (i, start))
                    if doc != i or start >= at + len(run):
                        gone.update(range(start, end))
        wanted[i] = None if text is None else "\n".join(line for at, line in enumerate(lines) if at not in gone)
    return wanted


def test_repeats_are_removed_and_nothing_else(documents):
    rows, passage, verse = made_up()
    got = {r.doc_id: r for r in remove_repeated_chunks(documents(rows)).collect()}
    assert {i: r.text for i, r in got.items()} == without_repeats(rows)
    texts = dict(rows)
    for i, r in got.items():
        assert (r.removed_chunks > 0) == (r.text != texts[i]) == (r.first_docs is not None)
        assert r.n_chars == (None if r.text is None else len(r.text)) and r.key == "k"
    assert got[201].first_docs == [200] and got[303].first_docs == [3]
    assert [i for i, r in got.items() if r.text and passage in r.text] == [100]
    held = [sum(line in (r.text or "") for line in verse.split("\n")) for i, r in got.items() if 200 < i < 300]
    assert max(held) == 0


@pytest.mark.parametrize(("lines", "words"), [(5, 11), (6, 10), (8, 12), (12, 9), (2, 19), (20, 1)])
def test_whole_passages_of_short_lines_go(documents, lines, words):
    rng = random.Random(lines)
    line = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    passage = "\n".join(line(words) for _ in range(lines))
    around = [(line(7), line(12)) for _ in range(10)]
    docs = documents([(i, f"{before}\n{passage}\n{after}") for i, (before, after) in enumerate(around)])
    got = {r.doc_id: r.text for r in clean_lines(docs).collect()}
    assert got == {i: f"{b}\n{passage}\n{a}" if i == 0 else f"{b}\n{a}" for i, (b, a) in enumerate(around)}


def test_columns_and_empty_table(documents):
    docs = documents([])
    assert clean_lines(docs).collect() == [] and clean_lines(docs).columns == docs.columns


def test_passages_without_blanks_go(documents):
    passage = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(120))
    got = {r.doc_id: r.text for r in clean_lines(documents([(i, f"{i}\n{passage}") for i in range(3)])).collect()}
    assert got == {0: f"0\n{passage}", 1: "1", 2: "2"}


def test_columns_named_like_results(documents):
    passage = " ".join(map(str, range(30)))
    names = ["removed_chunks", "first_docs", "lines", "gone", "new_text", "doc", "a.b"]
    docs = documents([(1, passage), (2, f"x\n{passage}")])
    for name in names:
        docs = docs.withColumn(name, F.lit("own"))
    cleaned = clean_lines(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: (r.text, *(r[n] for n in names)) for r in cleaned.collect()} == {1: (passage, *["own"] * 7), 2: ("x", *["own"] * 7)}
    assert {r.doc_id: r.removed_chunks for r in remove_repeated_chunks(docs).collect()} == {1: 0, 2: 1}


def test_very_long_text_of_short_lines(documents):
    words = [f"w{i}" for i in range(60_000)]
    got = {r.doc_id: r.text for r in clean_lines(documents([(1, "\n".join(words)), (2, "\n".join(["new", *words[30_000:], "end"]))])).collect()}
    assert got == {1: "\n".join(words), 2: "new\nend"}
