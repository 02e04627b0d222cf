"""Cached encoding, token files and packing: exact round trips over made-up texts."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starshelf.llm.encoding import WordCache, read_tokenizer
from starshelf.llm.packing import best_fit_decreasing, pack_documents
from starshelf.llm.tokenfiles import TokenFile, TokenFileWriter, token_round_trip

ODD = [
    None, "", " ", "\n", "a  b", "a\n b \n\n c", " a b ", "x\ty z  q", "don't DON'T we'll x's", "É é ß ǅ 日本 語", "e ́a",
    "one<|endoftext|> two <|endoftext|>, <|startoftext|>", "x1 22 3.14, (a) [b]. c|> d", "a b  c", "w" * 5000, "GİTTİ. Gİ, İ! İ gitti.",
]  # made up


def definition(name):
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def texts():
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeothnrsÉ'") for _ in range(rng.randint(1, 9))) + rng.choice(["", "", ".", ",", "!?"])
    return ODD + [rng.choice([" ", " ", "\n", "  "]).join(word() for _ in range(rng.choice([3, 40, 900]))) for _ in range(60)]


def whole(name, end):
    tokenizer = Tokenizer.from_str(definition(name))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for i, t in enumerate(texts())}


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_ids_of_the_whole_text(name):
    words = WordCache(definition(name))
    wanted = [array("I", ids[:-1]).tobytes() for ids in whole(name, 0).values()]
    assert list(words.encode(texts())) == wanted
    assert list(words.encode(texts())) == wanted


def test_file_returns_ids_and_any_range(tmp_path):
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 1 << k, n).astype("<u4") for k, n in [(1, 5), (16, 3000), (32, 2000), (6, 1), (9, 0), (17, 5000)]]
    docs.append(np.full(2048, 7, dtype="<u4"))
    docs[1][::50] = 4_000_000_000
    with pa.OSFile(str(tmp_path / "ids"), "wb") as sink:
        writer = TokenFileWriter(sink)
        for i, ids in enumerate(docs):
            writer.add(i, ids.tobytes())
        writer.close()
    file, every = TokenFile(pa.memory_map(str(tmp_path / "ids"))), np.concatenate(docs)
    assert [(d, i.tolist()) for d, _, i in file.documents()] == [(i, ids.tolist()) for i, ids in enumerate(docs)]
    for first, count in [(0, len(every)), (1023, 2), (1024, 1024), (5000, 0), (len(every) - 1, 1)]:
        assert file.ids(first, count).tolist() == every[first : first + count].tolist()


def test_documents_survive_the_files(documents):
    wanted, start = {}, 0
    for i, ids in whole("byte_bpe_50k.json", 0).items():
        wanted[i] = (start, len(ids), crc(ids))
        start += len(ids)
    rows = token_round_trip(documents(list(enumerate(texts()))[::-1]), definition("byte_bpe_50k.json")).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows} == wanted and len(rows) == len(wanted)


def test_each_piece_takes_the_tightest_window():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, 101, 300), np.full(20, 100), np.full(7, 40), np.empty(0, dtype=np.int64)):
        windows, offsets = best_fit_decreasing(lengths, 100)
        rooms: list[int] = []
        for p in np.argsort(-lengths, kind="stable"):
            fitting = [r for r in rooms if r >= lengths[p]]
            room = min(fitting) if fitting else 100
            assert offsets[p] == 100 - room
            if fitting:
                rooms.remove(room)
            rooms.append(room - int(lengths[p]))
        assert len(set(windows.tolist())) == len(rooms)


def test_packed_pieces_hold_every_token_once(documents):
    wanted = whole("word_bpe_49k.json", 2)
    rows = pack_documents(documents(list(enumerate(texts()))), definition("word_bpe_49k.json"), capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == crc(wanted[r.doc_id][r.start : r.start + r.length]) and r.doc_tokens == len(wanted[r.doc_id])
    for doc, ids in wanted.items():
        pieces = sorted((r.start, r.length) for r in by_doc[doc])
        assert [s for s, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) == len(ids)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(r.length for r in pieces[:i]) for i in range(len(pieces))]
        assert sum(r.length for r in pieces) <= 256
    # Best-fit decreasing never needs more than 11/9 of the fewest possible windows, plus one.
    assert len(by_sequence) <= 11 / 9 * sum(map(len, wanted.values())) / 256 + 1


def test_empty_table(documents):
    assert token_round_trip(documents([]), definition("byte_bpe_50k.json")).collect() == []
    assert pack_documents(documents([]), definition("word_bpe_49k.json")).collect() == []
