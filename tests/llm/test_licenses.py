"""Licence notices against a plain phrase count, and licence expressions worked out by hand."""

from __future__ import annotations

import re

import pytest

from starshelf.llm.licenses import BASE_PHRASES, evaluate, license_report, to_postfix


def brute_force(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, l) for p, l in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    labels = ",".join(sorted({l for _, l in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), labels


TEXTS = [
    None,
    "",
    " -- ",
    "MIT License",
    "the MIT license, mit-license; Apache License MIT License",
    "CC BY-NC 4.0. cc by cc by",
    "xmit license mit licenses éapache license",
    "GNU General Public License " * 50 + "end",
    "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0 */\nmit license",
]


def test_places_of_base_phrases(documents):
    rows = license_report(documents(list(enumerate(TEXTS)))).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute_force(TEXTS[r.doc_id])
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
    assert rows[8].labels == "apache,gpl,mit" and rows[8].permissive and rows[8].expressions == "MIT GPL-2.0-only or Apache-2.0 and"
    assert rows[5].labels == "cc-by,cc-by-nc" and not rows[5].permissive


def test_empty_table(documents):
    assert license_report(documents([])).collect() == []


@pytest.mark.parametrize(
    ("expression", "postfix", "named", "permissive"),
    [
        ("MIT", "MIT", {"mit"}, True),
        ("GPL-3.0-only OR MIT AND BSD-3-Clause", "GPL-3.0-only MIT BSD-3-Clause and or", {"gpl", "mit", "bsd"}, True),
        ("(GPL-3.0-only OR MIT) AND MPL-2.0", "GPL-3.0-only MIT or MPL-2.0 and", {"gpl", "mit", "mpl"}, False),
        ("GPL-2.0+ WITH Classpath-exception-2.0 -->", "GPL-2.0+ Classpath-exception-2.0 with", {"gpl"}, False),
        ("MIT and some words", "MIT some and", {"mit", "some"}, False),
    ],
)
def test_expressions(expression, postfix, named, permissive):
    assert " ".join(to_postfix(expression)) == postfix
    assert evaluate(to_postfix(expression)) == (named, permissive)


@pytest.mark.parametrize("malformed", ["", "OR MIT", "MIT AND", "(MIT", "MIT)", "()", "MIT (BSD)"])
def test_malformed_expressions(malformed):
    assert to_postfix(malformed) == []
