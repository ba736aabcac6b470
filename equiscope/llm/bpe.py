"""Exact ids for byte-pair vocabularies kept as ``tokenizers`` JSON files.

The merges run in ``tiktoken``, several times faster than the library that
the files belong to. A merge table becomes ``tiktoken`` ranks as it is: ids
follow merge order. Characters outside a plain set of Latin letters, digits
and punctuation, about whose class or lower case two Unicode versions could
disagree, and texts that hold a special token go through ``tokenizers``
itself, so ids are always that library's.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# Marks for the end of a word and for a cut. Lower-cased text never holds them.
WORD_END, CUT = "A", "B"
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
BYTE_PATTERN = CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_PLAIN_RANGES = ((0x20, 0x7E), (0xA1, 0x12F), (0x131, 0x17F), (0x2010, 0x2027), (0x20AC, 0x20AC))
PLAIN = "\t\n\r" + "".join(chr(c) for a, b in _PLAIN_RANGES for c in range(a, b + 1))


def _of_category(first: str) -> str:
    return re.escape("".join(c for c in PLAIN if unicodedata.category(c)[0] == first))


_UNUSUAL = re.compile(f"[^{re.escape(PLAIN)}]")
_WORDS = re.compile(
    f"{CONTRACTIONS}|[{_of_category('L')}]+|[{_of_category('N')}]"
    f"|[^\\s{_of_category('L')}{_of_category('N')}]+"
)


def byte_of_char() -> dict[str, int]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_json(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=4)
def byte_bpe(source: str) -> "ByteBpe":
    return ByteBpe(source)


@lru_cache(maxsize=4)
def word_bpe(source: str) -> "WordBpe":
    return WordBpe(source)


def _library(source: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ByteBpe:
    """Token counts under a byte-level vocabulary."""

    def __init__(self, source: str):
        self.library = _library(source)
        spec = json.loads(source)
        self.special = [t["content"] for t in spec["added_tokens"]]
        to_byte = byte_of_char()
        ranks = {
            bytes(to_byte[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in self.special
        }
        self.fast = tiktoken.Encoding(
            "byte", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def count(self, text: str) -> int:
        if _UNUSUAL.search(text) or any(s in text for s in self.special):
            return len(self.library.encode(text, add_special_tokens=False))
        return len(self.fast.encode_ordinary(text))


class WordBpe:
    """Ids under a vocabulary of lower-case words with marked word ends."""

    def __init__(self, source: str, end: str = "</w>"):
        self.library = _library(source)
        spec = json.loads(source)
        self.special = [t["content"] for t in spec["added_tokens"]]
        to_byte = byte_of_char()
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token in self.special:
                continue
            word = token.removesuffix(end) if token != end else token
            mark = WORD_END.encode() if word != token else b""
            ranks.setdefault(bytes(to_byte[c] for c in word) + mark, i)
        self.fast = tiktoken.Encoding(
            "word",
            pat_str=f"[^{WORD_END}{CUT}]+{WORD_END}?",
            mergeable_ranks=ranks,
            special_tokens={},
        )
        #: Whether an id closes a word.
        self.closes = np.zeros(self.library.get_vocab_size(), bool)
        self.closes[[i for token, i in ranks.items() if token.endswith(WORD_END.encode())]] = True
        #: Whether one byte directly follows another inside any token.
        self.joined = np.zeros((256, 256), bool)
        for token in ranks:
            codes = np.frombuffer(token, np.uint8)
            self.joined[codes[:-1], codes[1:]] = True
        #: The text of each id, as decoding writes it.
        self.names = [self.library.id_to_token(i) or "" for i in range(self.library.get_vocab_size())]

    def marked(self, text: str) -> str | None:
        """The words of a plain text, each with its end mark; None for other texts."""
        if _UNUSUAL.search(text) or any(s in text for s in self.special):
            return None
        return WORD_END.join([*_WORDS.findall(text.lower()), ""])

    def library_ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)

    def ids(self, text: str) -> np.ndarray:
        marked = self.marked(text)
        if marked is None:
            return self.library_ids(text)
        return self.fast.encode_to_numpy(marked, disallowed_special=())

    def batch_ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of many texts at once; a word that they repeat is encoded once."""
        plain = [not _UNUSUAL.search(t) and not any(s in t for s in self.special) for t in texts]
        words = [_WORDS.findall(t.lower()) if p else [] for t, p in zip(texts, plain)]
        coded = pa.array(list(chain.from_iterable(words)), pa.string()).dictionary_encode()
        marked = WORD_END.join([*coded.dictionary.to_pylist(), ""])
        vocabulary = self.fast.encode_to_numpy(marked, disallowed_special=())
        ends = np.flatnonzero(self.closes[vocabulary]) + 1
        sizes = np.diff(ends, prepend=0)
        word = coded.indices.to_numpy()
        # Token k of the batch sits at its word's start plus its place in the word.
        stops = np.concatenate([[0], np.cumsum(sizes[word])])
        shift = (ends - sizes)[word] - stops[:-1]
        ids = vocabulary[np.repeat(shift, sizes[word]) + np.arange(stops[-1])]
        bounds = stops[np.cumsum([0, *map(len, words)])]
        return [
            ids[bounds[i] : bounds[i + 1]] if p else self.library_ids(texts[i])
            for i, p in enumerate(plain)
        ]
