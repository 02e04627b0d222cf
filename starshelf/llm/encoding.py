"""Token ids of long texts, with the ids of words that were seen before taken from a cache."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

from tokenizers import Tokenizer

# A blank between two other characters always starts a new token, so texts can be cut there.
CUT = re.compile(r"(?<=\S) (?=\S)")
# White space other than blanks and line ends, for which texts are cut the careful way.
RARE_SPACE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Between a letter and one of these marks a token always ends.
MARKS = ".,!?;:%$#&*|"
# In lower case this letter ends in a combining dot, which forms a token with the marks after it.
DOTTED_I = "\u0130"
CACHED_WORDS = 800_000
CACHED_LENGTH = 48
BATCH_WORDS = 4096
# Texts of about so many characters are encoded together.
GROUP_CHARS = 1 << 20


def read_tokenizer(path: str) -> str:
    """The tokenizer definition as text, which tasks get along with their code."""
    return Path(path).read_text(encoding="utf-8")


def cut(text: str) -> list[str]:
    """Cut ``text`` at blanks that start a new token, dropping them, and before line ends that stand alone."""
    if "  " in text or " \n" in text or "\n " in text or "\n\n" in text or text[:1].isspace() or text[-1:].isspace() or RARE_SPACE.search(text):
        return CUT.split(text)
    return text.replace("\n", " \n").split(" ")


class Spelling(dict):
    """How the vocabulary writes a letter, by code point; looked up in the tokenizer once per letter."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        self[letter] = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(letter)))
        return self[letter]


class WordCache:
    """Encode texts with a ``tokenizers`` definition that starts words at their leading blank.

    The ids are those of encoding the whole text without added special tokens, given as
    little-endian unsigned 32-bit integers in one bytes object per text. The cache keeps the words it
    met first when it is full, since frequent words come early; very long words are not kept.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.plain_prefix, self.line_end = self._plain_prefix(), self._ids(["\n"])[0]
        self.spelling = Spelling(self.tokenizer)

    def _normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def _plain_prefix(self) -> str | None:
        """What the vocabulary writes for the blank before a word of ASCII letters; None if it alters letters."""
        if not self.tokenizer.pre_tokenizer:
            return None
        split, word = self.tokenizer.pre_tokenizer.pre_tokenize_str, self._normal("Word")
        led, alone = split(self._normal(" Word")), split(word)
        if len(led) == 1 and led[0][0].endswith(word) and [part for part, _ in alone] == [word]:
            return led[0][0].removesuffix(word)
        return None

    def _ids(self, parts: list[str]) -> list[bytes]:
        found = []
        for start in range(0, len(parts), BATCH_WORDS):
            batch = self.tokenizer.encode_batch_fast(parts[start : start + BATCH_WORDS], add_special_tokens=False)
            found += [array("I", e.ids).tobytes() for e in batch]
        return found

    def _learn(self, words: Iterable[str]) -> None:
        """Encode words with the blank before them, or with the line end that they start with."""
        fresh = [w for w in words if w not in self.known]
        if self.plain_prefix is not None:
            # A word of letters is one piece, so the vocabulary's merges can be applied to it directly.
            merge, spelling = self.tokenizer.model.tokenize, self.spelling
            plain = [w for w in fresh if w.isalpha() or w[0] == "\n" and w[1:].isalpha()]
            fresh = [w for w in fresh if not (w.isalpha() or w[0] == "\n" and w[1:].isalpha())]
            for word, normal in zip(plain, self._normal(" ".join(w.lstrip("\n") for w in plain)).split(" ")):
                if not normal.isalpha():
                    fresh.append(word)
                    continue
                spelled = normal if normal.isascii() else normal.translate(spelling)
                if word[0] == "\n":
                    self.known[word] = self.line_end + array("I", [t.id for t in merge(spelled)]).tobytes()
                else:
                    self.known[word] = array("I", [t.id for t in merge(self.plain_prefix + spelled)]).tobytes()
        if fresh:
            self.known.update(zip(fresh, self._ids([w if w[0] == "\n" else f" {w}" for w in fresh])))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; nothing for null and empty ones."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append(cut(text or ""))
            size += len(text or "")
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> list[bytes]:
        """Unknown words of many texts are encoded together, as each call of the tokenizer has a price."""
        firsts = self._ids([words[0] for words in group])
        found = [list(map(self.known.get, words)) for words in group]
        for first, ids in zip(firsts, found):
            ids[0] = first
        fresh = {w for words, ids in zip(group, found) for w, i in zip(words, ids) if i is None}
        stems = {w: w.rstrip(MARKS) for w in fresh}
        marked = [(w, s, w[len(s) :]) for w, s in stems.items() if len(s) < len(w) and s[-1:].isalpha() and s[-1] != DOTTED_I]
        marks = list({m for _, _, m in marked})
        ends = dict(zip(marks, self._ids(marks)))
        self._learn({s for _, s, _ in marked})
        self.known.update((w, self.known[s] + ends[m]) for w, s, m in marked)
        self._learn(fresh)
        out = []
        for words, ids in zip(group, found):
            out.append(b"".join([self.known[w] if i is None else i for w, i in zip(words, ids)]))
        for word in fresh.union(stems.values()):
            if len(word) > CACHED_LENGTH:
                self.known.pop(word, None)
        if len(self.known) > CACHED_WORDS:
            self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))
        return out


@lru_cache(maxsize=2)
def word_cache(definition: str) -> WordCache:
    """The cache of this Python worker for a tokenizer, kept from task to task."""
    return WordCache(definition)
