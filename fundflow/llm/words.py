"""How the corpus operators cut texts into words and hash them.

Words are runs of characters other than ASCII white space (space and the
control characters tab to carriage return), unless an operator gives its own
set of separators.  ``hash_words`` handles many texts at once: they become one
array of bytes, over which running sums of byte values times powers of an odd
number give the hash of any stretch by a subtraction.  No Python object is made
per word.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space as a Java regular expression class.
SPACE = r"[\x20\x09-\x0D]"

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
#: For each byte of UTF-8 whether it belongs to a word.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
#: The same where words are made of letters, digits and non-ASCII characters.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])

_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def word_array(text: Column) -> Column:
    """The words of ``text`` as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def unit_hash(*cols: Column) -> Column:
    """A number in 0 .. 2^63 - 1 that depends on the given columns only."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 1)


def lower_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes with A-Z lower-cased; a null text has none."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2^64."""
    up, down = np.full(length, _STEP, np.uint64), np.full(length, pow(_STEP, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class HashedWords:
    """The words of several texts, with A-Z lower-cased, in one sequence.

    ``data`` holds the bytes of all texts, ``starts`` and ``ends`` the places of
    the words in it, ``offsets`` those of the texts, and ``first`` the number of
    the first word of each text, with the number of all words at its end.
    """

    def __init__(self, texts: Iterable[str | None], word_bytes: np.ndarray = NOT_SPACE):
        encoded = [text.encode("utf-8", "surrogatepass") if text else b"" for text in texts]
        joined = b"\n".join([*encoded, b""]).translate(_LOWER)
        self.data = np.frombuffer(joined, np.uint8)
        inside = np.concatenate([[False], word_bytes[self.data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self.first = np.searchsorted(self.starts, self.offsets)
        length = max(1 << 16, 1 << len(joined).bit_length())
        self._up, self._down = _powers(length)
        self._sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * self._up[: len(joined)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of the words, or of the stretches between the given places."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        mixed = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(_STEP)
        mixed ^= mixed >> np.uint64(29)
        return mixed

    def owners(self) -> np.ndarray:
        """The number of its text for every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` consecutive word hashes."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out += words[k : k + n]
        out *= np.uint64(_STEP)
        out ^= out >> np.uint64(31)
    return out


def in_chunks(texts: Iterable[str | None], characters: int = 1 << 20) -> Iterator[list[str | None]]:
    """The texts in lists of about that many characters; a longer text is a list of its own."""
    chunk, size = [], 0
    for text in texts:
        length = len(text) if text else 0
        if chunk and size + length > characters:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += length
    if chunk:
        yield chunk
