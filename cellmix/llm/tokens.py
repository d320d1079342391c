"""Byte pair encoding of whole text columns: each batch's distinct words are encoded once and put back by position."""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from cellmix.llm.text import _SPACE

#: How a byte-level vocabulary writes the 256 byte values: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
#: Stands for the end of a word in vocabularies that mark it.
_END = "\0"
_BLANKS = " \t\n\v\f\r"
#: So many words are remembered from one batch to the next in each Python worker.
_REMEMBERED = 150_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin if each takes the white space before it along.

    No pre-token crosses such a place, so words can be encoded one by one. Where a character outside ASCII that
    may itself be white space stands before a space, the two words stay together, which is as right.
    """
    begins = _SPACE[data]
    begins[1:] &= ~_SPACE[data[:-1]]
    at = np.flatnonzero(begins)
    begins[at[(data[at - 2] == 0xC2) | (data[at - 3] - np.uint8(0xE1) < 3)]] = False
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(begins)


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.StringArray, np.ndarray]:
    """The words of several texts as codes into their distinct words, and each text's range of codes."""
    starts = word_starts(data, offsets)
    ends = np.append(starts, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, np.searchsorted(starts, offsets)


def by_position(values: list[bytes] | pa.Array, codes: np.ndarray, bounds: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """Put the words' values back in text order: all bytes in one buffer, and where each text begins in it."""
    values = values if isinstance(values, pa.Array) else pa.array(values, pa.large_binary())
    taken = values.take(pa.array(codes))
    _, offsets, data = taken.buffers()
    return memoryview(data if data is not None else b""), np.frombuffer(offsets, np.int64)[bounds] if len(codes) else np.zeros(len(bounds), np.int64)


class WordEncoder:
    """Encodes words as the given tokenizer file says, with added special tokens recognised and none put in."""

    def __init__(self, path: str):
        spec = json.load(open(path, encoding="utf-8"))
        self.exact = Tokenizer.from_file(path)
        self.exact.no_truncation()
        self.exact.no_padding()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        suffix = spec["model"]["end_of_word_suffix"]
        self.ranks, self.size = {}, 1 + max(*spec["model"]["vocab"].values(), *self.special.values())
        for token, number in spec["model"]["vocab"].items():
            if token not in self.special:
                end = bool(suffix) and token.endswith(suffix)
                self.ranks[bytes(_BYTE_OF[c] for c in (token[: -len(suffix)] if end else token)) + b"\0" * end] = number
        self.split = None
        if suffix:
            self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
            pattern = "[^\0]+\0"
        else:
            pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
        self.known: dict[str, bytes] = {}
        self.pairs = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    def ids(self, word: str) -> list[int]:
        if _END in word or "<|" in word and any(s in word for s in self.special):
            return self.exact.encode(word, add_special_tokens=False).ids
        if self.split:
            word = word.strip(_BLANKS)
            if not word.isascii():
                # Python may know fewer characters than the tokenizer; those it lacks count as not printable.
                if not word.isprintable():
                    return self.exact.encode(word, add_special_tokens=False).ids
                word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
            word = word.lower()
            if word.isalpha():
                word += _END
            elif word[:-1].isalpha() and word[-1] in ".,;:!?":
                word = f"{word[:-1]}{_END}{word[-1]}{_END}"
            else:
                word = "".join([piece + _END for piece in self.split(word)])
        return self.pairs.encode_ordinary(word)

    def coded(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        known, out = self.known, []
        for word in words:
            if (ids := known.get(word)) is None:
                ids = known[word] = struct.pack(f"<{len(found := self.ids(word))}I", *found)
            out.append(ids)
        return out

    def pieces(self) -> list[bytes]:
        """The bytes of each id, for decoding."""
        pieces = [b""] * self.size
        for piece, number in self.ranks.items():
            pieces[number] = piece
        for content, number in self.special.items():
            pieces[number] = content.encode()
        return pieces


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python worker."""
    return WordEncoder(path)


def encoded_texts(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[memoryview, np.ndarray]:
    """Ids of several texts as little-endian unsigned 32-bit integers in one buffer, and where each text begins in it."""
    codes, words, bounds = distinct_words(data, offsets)
    return by_position(encoder(path).coded(words.to_pylist()), codes, bounds)
