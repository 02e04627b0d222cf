"""Aligned tokens against an alignment of whole texts by their bytes alone, over made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starshelf.llm.encoding import read_tokenizer
from starshelf.llm.tokenalign import ROW_LINKS, align_tokens, aligned_texts, byte_letters, read_piece_model

FIELDS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ODD = [
    None, "", " ", "\n", "a  b", " \n a", "a\nb\n\nc\r\n d", "x\ty  ", "Ünï 日本語 ﬁ Ⅳ 😀👍🏽 é", "a▁b ▁ c", "▁", "it's DON'T 1234,5",
    "one<|endoftext|> <s> </s> <unk> <0x41>", "a\x00b", "w" * 9000, "😀\n😀 😀", "\nab", " \nab .x . x², x2. e\u0301. ç.", "﻿bom ​ zero width", "कि कि ۱۲",
]  # made up


def model_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeothnrsÉ'語😀.0") for _ in range(rng.randint(1, 8)))
    return ODD + [rng.choice([" ", "\n", "  ", " \n"]).join(word() for _ in range(rng.choice([2, 30, 400]))) for _ in range(80)]


def expected(rows):
    """Align the whole texts: every pair of tokens that end at the same byte."""
    first = Tokenizer.from_file(model_path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second, letters = SentencePieceProcessor(model_file=model_path("piece_bpe_32k.model")), byte_letters()

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    found = {}
    for key, text in rows.items():
        if not text:
            continue
        a = first.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, piece_bytes(i)) for i in second.encode(text)]
        raw = f" {text}".encode()
        if b"".join(x for _, x in a) != raw or b"".join(x for _, x in b) != raw:
            continue
        ends = [{sum(len(x) for _, x in side[: k + 1]): k for k in range(len(side))} if len(side) < 3000 else None for side in (a, b)]
        for at, side in enumerate((a, b)):
            if ends[at] is None:
                total, ends[at] = 0, {}
                for k, (_, x) in enumerate(side):
                    total += len(x)
                    ends[at][total] = k
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            k, m = ends[0][end], ends[1][end]
            groups.append(",".join(str(x) for x, _ in a[i : k + 1]) + "|" + ",".join(str(x) for x, _ in b[j : m + 1]))
            links.append((a[k][0], b[m][0]))
            i, j = k + 1, m + 1
        found[key] = len(a), len(b), groups, links
    count = Counter(link for *_, links in found.values() for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    out = {key: (0, 0, 0, 0, 0, 0, "") for key in rows}
    for key, (n_a, n_b, groups, links) in found.items():
        best, total = sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links)
        out[key] = n_a, n_b, len(groups), len(links), best, total, hashlib.sha256(";".join(groups).encode()).hexdigest()
    return out


def aligned(docs):
    found = align_tokens(docs, read_tokenizer(model_path("byte_bpe_50k.json")), read_piece_model(model_path("piece_bpe_32k.model")))
    return {row.doc_id: tuple(row[f] for f in FIELDS) for row in found.collect()}


def test_alignment_equals_that_of_whole_texts(documents):
    rows = dict(enumerate([*texts(), *texts()[-5:]]))
    wanted = expected(rows)
    assert sum(w[0] > 0 for w in wanted.values()) > 80
    assert aligned(documents(list(rows.items()))) == wanted


def test_no_documents_give_no_rows(documents):
    assert aligned(documents([])) == {}
    assert aligned(documents([(1, None), (2, "▁")])) == {1: (0, 0, 0, 0, 0, 0, ""), 2: (0, 0, 0, 0, 0, 0, "")}


def test_links_of_long_texts_take_rows_of_bounded_size(documents):
    rows = {1: "some made-up words, " * 2000, 2: None, 3: "short", 4: "more words " * 700}
    tokenizers = read_tokenizer(model_path("byte_bpe_50k.json")), read_piece_model(model_path("piece_bpe_32k.model"))
    kept = aligned_texts(documents(list(rows.items())), *tokenizers).collect()
    assert max(len(row.pairs) for row in kept) <= ROW_LINKS
    links = Counter()
    for row in kept:
        links[row.text_row] += len(row.pairs)
    assert {row.doc_id: links[row.text_row] for row in kept if row.doc_id} == {row.doc_id: row.n_groups for row in kept if row.doc_id}
    assert aligned(documents(list(rows.items()))) == expected(rows)
