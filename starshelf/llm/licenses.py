"""Find licence notices and SPDX tags in documents, and evaluate the tags' licence expressions.

One Aho-Corasick automaton finds every notice phrase and identifier tag in a single pass over a
text's words. The expression behind a tag, such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``,
is turned into postfix order by a shunting-yard parser and evaluated: "or" leaves the choice to the
user, "and" binds to both sides, "with" adds an exception to the licence before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.llm.common import plain_words

# Phrases whose places are counted, and the licence they name.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further notices that only add labels.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG_PHRASE = "spdx license identifier"
TAG = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
# Identifier prefixes and the licence family they belong to; the first that fits counts.
FAMILIES = "agpl lgpl gpl apache mit bsd mpl isc cc-by-nc cc-by-nd cc-by-sa cc-by cc0 unlicense".split()
PERMISSIVE = {"apache", "mit", "bsd", "isc", "cc-by", "cc0", "unlicense", "public-domain"}
BINDING = {"or": 1, "and": 2, "with": 3}

_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, expressions string, permissive boolean"
)


@dataclass(frozen=True)
class Phrase:
    label: str | None
    words: int
    base: bool


def build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    phrases = [(p, label, False) for p, label in MORE_PHRASES.items()] + [(TAG_PHRASE, None, False)]
    for text, label, base in [*phrases, *((p, label, True) for p, label in BASE_PHRASES.items())]:
        automaton.add_word(f" {text} ", Phrase(label, text.count(" ") + 1, base))
    automaton.make_automaton()
    return automaton


def family(identifier: str) -> str:
    name = identifier.lower()
    return next((f for f in FAMILIES if name == f or name.startswith(f"{f}-")), name)


def to_postfix(expression: str) -> list[str]:
    """Postfix order of the licence expression that ``expression`` starts with; empty if it is malformed.

    The expression ends at the first character that cannot belong to one (such as the end of a comment),
    or where a new word follows a complete expression.
    """
    output: list[str] = []
    waiting: list[str] = []
    wants_licence, at = True, 0
    while token := TOKEN.match(expression, at):
        word, at = token[1], token.end()
        if wants_licence and word.lower() not in BINDING and word != ")":
            if word == "(":
                waiting.append(word)
            else:
                output.append(word)
                wants_licence = False
        elif not wants_licence and word.lower() in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[word.lower()]:
                output.append(waiting.pop())
            waiting.append(word.lower())
            wants_licence = True
        elif not wants_licence and word == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif not wants_licence and word not in "()":
            break
        else:
            return []
    if wants_licence or "(" in waiting:
        return []
    return output + waiting[::-1]


def evaluate(postfix: list[str]) -> tuple[set[str], bool]:
    """The licence families an expression names, and whether its terms can be met by permissive ones."""
    stack: list[tuple[set[str], bool]] = []
    for token in postfix:
        if token not in BINDING:
            stack.append(({family(token)}, family(token) in PERMISSIVE))
            continue
        (right, right_free), (left, left_free) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, left_free))
        else:
            stack.append((left | right, left_free or right_free if token == "or" else left_free and right_free))
    return stack[0]


def scan(text: bytes | None, automaton: ahocorasick.Automaton) -> tuple:
    """All columns of ``license_report`` but ``doc_id``, for one text."""
    words = plain_words(text)
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    starts, base_labels, labels, free = [], set(), set(), []
    places = word = seen = 0
    tagged = False
    for end, phrase in automaton.iter(line):
        word += line.count(" ", seen, end)
        seen = end
        if phrase.label is None:
            tagged = True
            continue
        places += 1
        labels.add(phrase.label)
        free.append(phrase.label in PERMISSIVE)
        if phrase.base:
            starts.append(word - phrase.words)
            base_labels.add(phrase.label)
    expressions = []
    for found in TAG.finditer(text.decode("utf-8", "replace")) if tagged else ():
        if postfix := to_postfix(found[1]):
            named, permissive = evaluate(postfix)
            labels |= named
            free.append(permissive)
            expressions.append(" ".join(postfix))
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted(labels)),
        1.0 if expressions else 1 - 0.5**places,
        "; ".join(expressions) or None,
        all(free) if free else None,
    )


def license_report(docs: DataFrame) -> DataFrame:
    """Licence statements of every document's whole ``text``; other columns than ``doc_id`` are ignored.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased. Per document:
    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for the places of the base
    phrases; ``labels`` with those of the other notices and of SPDX tags; ``score``, how certain it is that
    a licence is stated (1 for a valid tag, else 1 - 0.5^notices); ``expressions``, the tags' licence
    expressions in postfix order; ``permissive``, whether every statement can be met by a permissive
    licence. Without any statement, labels are empty, the score is 0 and the other columns null;
    so it is for null and empty texts. Malformed expressions count as no tag.
    """
    names = [part.split(" ")[0] for part in _SCHEMA.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_()}
    kinds = [types[part.split(" ")[1]] for part in _SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for batch in batches:
            rows = [scan(text.as_py(), automaton) for text in batch["text"]]
            columns = zip(*rows) if rows else [()] * (len(names) - 1)
            found = [pa.array(column, kind) for column, kind in zip(columns, kinds[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, _SCHEMA)
