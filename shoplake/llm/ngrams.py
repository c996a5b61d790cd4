"""Character n-grams of many texts at once, as numpy arrays."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

#: Characters handled at once; a longer text is cut behind the next character that is no letter, so never within a word.
BATCH_CHARS = 1 << 20
_BETWEEN_WORDS = re.compile(r"[\W\d_]")


@cache
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for i in range(sys.maxunicode + 1):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


@dataclass
class Words:
    """Words (runs of letters) of a batch of texts."""

    chars: np.ndarray  # lower-case letters, 0 elsewhere, with a 0 at both ends
    word_of: np.ndarray  # for each character, the number of its word
    start: np.ndarray  # first character of each word
    size: np.ndarray  # letters of each word
    text: np.ndarray  # number of each word's text
    place: np.ndarray  # number of each word within its whole text, from 0
    goes_on: bool = False  # whether this is a part of a long text, and the next batch continues it


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, str, bool]]:
    """(number of the text, piece, whether the text goes on); a piece that has a successor fills a batch."""
    for i, text in enumerate(texts):
        at, text = 0, text or ""
        while len(text) - at > BATCH_CHARS and (gap := _BETWEEN_WORDS.search(text, at + BATCH_CHARS - 1)):
            yield i, text[at : gap.end()], gap.end() < len(text)
            at = gap.end()
        yield i, text[at:], False


def batches(texts: list[str | None]) -> Iterator[Words]:
    """All words of ``texts`` in order, in batches of about ``BATCH_CHARS`` characters; a long text may span several."""
    held: list[tuple[int, str, bool]] = []
    chars, last, done = 0, -1, 0  # words of text ``last`` in earlier batches
    for piece in [*_pieces(texts), None]:
        if held and (piece is None or chars + len(piece[1]) > BATCH_CHARS):
            words = _words(held)
            words.goes_on = held[-1][2]
            words.place[words.text == last] += done
            if len(words.text):
                last, done = int(words.text[-1]), int(words.place[-1]) + 1
            yield words
            held, chars = [], 0
        if piece is not None:
            held.append(piece)
            chars += len(piece[1])


def _words(pieces: list[tuple[int, str, bool]]) -> Words:
    joined = " " + " ".join(text for _, text, _ in pieces) + " "
    chars = letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    inside = chars > 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    ends_of_pieces = np.cumsum([len(text) + 1 for _, text, _ in pieces])
    piece = np.searchsorted(ends_of_pieces, starts, side="right")
    word_of = np.cumsum(np.bincount(starts, minlength=len(chars))) - 1
    text = np.array([i for i, _, _ in pieces])[piece] if len(starts) else np.zeros(0, int)
    return Words(chars, word_of, starts, ends - starts, text, np.arange(len(text)) - np.searchsorted(text, text))


def grams(words: Words, n: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word) of every n-gram; a word's edges count as a character, so short words have n-grams too.

    ``n`` is 3 or more and ``buckets`` a power of two.
    """
    chars = words.chars.astype(np.uint64)
    count = len(chars) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    valid = np.ones(count, bool)
    hashed = np.full(count, n, np.uint64)
    for i in range(n):
        hashed = (hashed ^ chars[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
        if 0 < i < n - 1:
            valid &= words.chars[i : i + count] > 0
    at = np.flatnonzero(valid)
    return (hashed[at] & np.uint64(buckets - 1)).astype(np.int64), words.word_of[at + 1]
