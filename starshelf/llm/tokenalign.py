"""Line up the tokens that two tokenizers make of the same text.

The first tokenizer is a byte-level one of the ``tokenizers`` library, the second a ``sentencepiece`` model. Both give
the place of each token in the text by characters. These places are exact but for tokens that are only a part of a
character, whose ends follow from the bytes they stand for. Where tokens of both end together, the text is cut into
groups, and the two tokens that end there are linked.

Texts are cut where both tokenizers always start a new token, so each distinct word is aligned only once in a worker
and then looked up.
"""

from __future__ import annotations

import gc
import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starshelf.llm.common import staged

# Before a blank or line end between two other characters, and between a letter and a mark.
CUT = re.compile(r"(?<=\S)(?=[ \n]\S)|(?<=[^\W\d_²])(?=[.,!?;%$#&*|])")
# Two generations of so many parts are kept; parts that are met again move to the newer one.
CACHED_PARTS = 240_000
CACHED_LENGTH = 64
# Texts of about so many characters are aligned together, which bounds what a task holds.
GROUP_CHARS = 1 << 18
# A text's links are kept in rows of at most so many, as Spark hands rows to tasks by number, whatever their size.
ROW_LINKS = 256
SCORED_ROWS = 1024
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


# An aligned part of a text: its numbers of tokens and groups in one integer (so that they can be added up together),
# the groups written out, and the linked id pairs.
Part = tuple[int, str, bytes]
COUNT_BITS = 40


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, then from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_ends(places: list[tuple[int, int]], tokens: list[bytes], at: list[int]) -> list[int]:
    """The bytes at which tokens end.

    ``places`` holds the characters each token covers and ``at`` the byte at which each character starts. A token that
    is a part of a character shares its place with the other parts, or has an empty place; there the bytes of the
    tokens are added up.
    """
    ends, done = [], 0
    for (begin, end), token in zip(places, tokens):
        done = at[end] if at[end] - at[begin] == len(token) and at[begin] == done else done + len(token)
        ends.append(done)
    return ends


class Aligner:
    """Aligns texts under a byte-level ``tokenizers`` definition and a ``sentencepiece`` model."""

    def __init__(self, definition: str, model: bytes):
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.first_bytes = {i: spell(token) for token, i in self.first.get_vocab(with_added_tokens=False).items()}
        pieces = map(self.second.id_to_piece, range(len(self.second)))
        self.second_bytes = [self._piece_bytes(piece) for piece in pieces]
        # A token that reaches over a cut would be lost, so such vocabularies get their texts whole.
        # A byte-level vocabulary with all bytes and no normalizer gives back any text, which need not be checked.
        self.faithful = self.first.normalizer is None and set(letters) <= self.first.get_vocab(with_added_tokens=False).keys()
        vocabulary = [*self.first_bytes.values(), *self.second_bytes]
        self.cuts = not any(CUT.search(token.decode(errors="ignore")) for token in vocabulary)
        self.known: dict[str, Part | None] = {}
        self.older: dict[str, Part | None] = {}
        self.altered: set[str] = set()

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def learn(self, parts: list[str]) -> None:
        """Align parts; those that a tokenizer alters are noted."""
        # The model puts a blank before every text. Parts without one follow a line end, which stands alone.
        fed = [part[1:] if part[0] == " " else f"\n{part}" for part in parts]
        lefts = self.first.encode_batch(parts, add_special_tokens=False)
        rights = self.second.encode(fed, return_type="offset_mapping", num_threads=1)
        # The many short lists below hold no cycles, so looking for those would only take time.
        collecting = gc.isenabled()
        gc.disable()
        try:
            for part, left, right in zip(parts, lefts, rights):
                skip = 0 if part[0] == " " else 2
                self.known[part] = self._aligned(part, left.ids, left.offsets, right["ids"][skip:], right["offsets"][skip:], skip)
                if self.known[part] is None:
                    self.altered.add(part)
        finally:
            if collecting:
                gc.enable()

    def _aligned(self, part: str, a: list[int], a_at: list, b: list[int], b_at: list, skip: int) -> Part | None:
        b_bytes, raw = list(map(self.second_bytes.__getitem__, b)), part.encode()
        if b"".join(b_bytes) != raw:
            return None
        plain = len(raw) == len(part)
        a_bytes = [] if plain and self.faithful else list(map(self.first_bytes.__getitem__, a))
        if not self.faithful and b"".join(a_bytes) != raw:
            return None
        # The model counts characters after its own blank, or with the line end before the part.
        shift = -1 if skip else 1
        if plain:
            a_ends, b_ends = [end for _, end in a_at], [end + shift for _, end in b_at]
        else:
            at = [0, *accumulate([1 if c < "\x80" else len(c.encode()) for c in part])]
            b_at = [(begin + shift, end + shift) for begin, end in b_at]
            if not skip:
                b_at[0] = 0, b_at[0][1]
            a_ends, b_ends = token_ends(a_at, a_bytes, at), token_ends(b_at, b_bytes, at)
        b_index = dict(zip(b_ends, range(len(b))))
        a_names, b_names = list(map(str, a)), list(map(str, b))
        groups, pairs, i, j = [], [], 0, 0
        for k, end in enumerate(a_ends):
            m = b_index.get(end)
            if m is not None:
                groups.append(f"{','.join(a_names[i : k + 1])}|{','.join(b_names[j : m + 1])}")
                pairs.append(a[k] << 32 | b[m])
                i, j = k + 1, m + 1
        counts = len(a) << 2 * COUNT_BITS | len(b) << COUNT_BITS | len(groups)
        return counts, ";".join(groups), array("q", pairs).tobytes()

    def align(self, texts: list[str | None]) -> Iterator[list[Part]]:
        """The aligned parts of each text; none for null and empty ones and those that a tokenizer alters."""
        known = self.known
        split = [(CUT.split(f" {text}") if self.cuts else [f" {text}"]) if text else [] for text in texts]
        fresh = []
        for part in set(chain.from_iterable(split)).difference(known):
            if part in self.older:
                known[part] = self.older[part]
            else:
                fresh.append(part)
        if fresh:
            self.learn(fresh)
        for parts in split:
            yield list(map(known.__getitem__, parts)) if self.altered.isdisjoint(parts) else []
        for part in fresh:
            if len(part) > CACHED_LENGTH or part in self.altered:
                del known[part]
        self.altered.clear()
        if len(known) > CACHED_PARTS:
            self.older, self.known = known, {}


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of this Python worker, kept from task to task."""
    return Aligner(definition, model)


def _groups_of_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str | None]]]:
    """The texts of a batch in groups of bounded length, each with the row it starts at."""
    start, group, size = 0, [], 0
    for row, value in enumerate(batch["text"]):
        group.append(value.as_py())
        size += len(group[-1] or "")
        if size >= GROUP_CHARS:
            yield start, group
            start, group, size = row + 1, [], 0
    if group:
        yield start, group


def aligned_texts(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Each whole text's numbers of tokens and groups, the digest of its groups, and its links as id pairs.

    A link is one number: the first tokenizer's id times 2^32, plus the second one's. A text with many links takes
    several rows with the same ``text_row``, of which only the first holds the other values.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(definition, model)
        for batch in batches:
            for start, texts in _groups_of_texts(batch):
                counts, digests, links = [], [], []
                for parts in known.align(texts):
                    numbers, groups, pairs = zip(*parts) if parts else ((), (), ())
                    total, most = sum(numbers), (1 << COUNT_BITS) - 1
                    counts.append((total >> 2 * COUNT_BITS, total >> COUNT_BITS & most, total & most))
                    digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if parts else "")
                    links.append(b"".join(pairs))
                ends, every, first = [0], [], []
                for text, x in enumerate(links):
                    end = ends[-1] + len(x) // 8
                    cuts = [*range(ends[-1] + ROW_LINKS, end, ROW_LINKS), end]
                    ends += cuts
                    every += [text] * len(cuts)
                    first += [text] + [None] * (len(cuts) - 1)
                pairs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(links), dtype="<i8")))
                once = [batch["doc_id"].slice(start, len(texts)), *(pa.array(c) for c in zip(*counts)), pa.array(digests)]
                text_row = batch["text_row"].slice(start, len(texts)).take(pa.array(every, pa.int32()))
                columns = [text_row, *(c.take(pa.array(first, pa.int32())) for c in once), pairs]
                yield pa.RecordBatch.from_arrays(columns, ["text_row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    number = F.monotonically_increasing_id().alias("text_row")
    rows = docs.select(number, F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "text_row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>"
    return rows.mapInArrow(run, schema)


class LinkCounts:
    """The corpus-wide counts of id pairs, sorted for lookup, and whether a pair is the most frequent of its second id."""

    def __init__(self, pairs: np.ndarray, n: np.ndarray):
        order = np.argsort(pairs)
        self.pairs, self.n = pairs[order], n[order]
        second = self.pairs & 0xFFFFFFFF
        most = np.zeros(int(second.max()) + 1 if len(second) else 0, dtype=np.int64)
        np.maximum.at(most, second, self.n)
        self.best = self.n == most[second]

    def score(self, pairs: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each run of links between ``ends``: how many are their second id's most frequent, and their counts' sum."""
        at = np.searchsorted(self.pairs, pairs)
        sums = (np.cumsum(np.r_[0, x[at]], dtype=np.int64) for x in (self.best, self.n))
        return tuple(np.diff(x[ends]) for x in sums)


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Align the tokens of every whole text and measure how usual its links are in the corpus.

    ``definition`` is a byte-level ``tokenizers`` file's text, ``model`` a ``sentencepiece`` model's bytes. ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored and equal texts give equal rows. The first tokenizer reads
    the text after a blank, which the second one adds itself. Returns per document the numbers of tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links that are the most frequent one of their second id, ties
    included), ``count_sum`` (of the links' corpus-wide counts), and ``groups_sha256``, the digest of all groups
    written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that a tokenizer alters, have no tokens: zeros
    and an empty digest. Long texts are aligned whole. An empty table gives an empty result.

    The counts go to every task. Linked tokens end together, so the shorter one's bytes end the longer one: a token has
    few partners for each of its own endings, and the counts are no more than the bytes of both vocabularies allow,
    however many texts there are.
    """
    rows = staged(aligned_texts(docs, definition, model), "aligned")
    table = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(LinkCounts(table["pair"].to_numpy(), table["n"].to_numpy()))
    plain = ["text_row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # All texts are aligned by now, and the worker's known parts take much memory.
        for batch in batches:
            for start in range(0, batch.num_rows, SCORED_ROWS):  # The links of a whole batch would take much memory.
                some = batch.slice(start, SCORED_ROWS)
                ends = some["pairs"].offsets.to_numpy()
                best, total = shared.value.score(some["pairs"].values.to_numpy()[ends[0] : ends[-1]], ends - ends[0])
                columns = [*(some[c] for c in plain), pa.array(best), pa.array(total)]
                yield pa.RecordBatch.from_arrays(columns, [*plain, "n_best", "count_sum"])

    schema = "text_row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long"
    total = lambda name: F.sum(name).alias(name)
    texts = rows.mapInArrow(run, schema).groupBy("text_row").agg(
        F.max("doc_id").alias("doc_id"),
        *map(total, ["n_a", "n_b", "n_groups"]),
        F.sum("n_groups").alias("n_links"),
        *map(total, ["n_best", "count_sum"]),
        F.max("groups_sha256").alias("groups_sha256"),
    )
    return texts.drop("text_row")


def read_piece_model(path: str) -> bytes:
    """A ``sentencepiece`` model file as bytes, which tasks get along with their code."""
    return Path(path).read_bytes()
