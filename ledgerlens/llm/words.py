"""Hashes of the words of whole Arrow text columns, computed with numpy.

A batch of texts is one byte buffer with offsets.  Words are found and hashed
for the whole buffer at once, a bounded piece at a time, so that neither many
short texts nor one very long text needs much memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PIECE = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit words in which every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a sequence of numbers."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(codes) + 1)[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_UNBASE, len(codes) + 1)[starts])


class WordHasher:
    """Hashes the words of texts.

    ``separators`` are the byte values between words.  A-Z count as a-z.
    ``heads`` adds, beside each whole word, hashes of its first so many bytes.
    """

    def __init__(self, separators: bytes, heads: tuple[int, ...] = ()):
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[np.frombuffer(separators, dtype=np.uint8)] = False
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        values[65:91] = values[97:123]
        self.values = values
        self.heads = heads
        self.up, self.down = _powers(_BASE, _PIECE + 1), _powers(_UNBASE, _PIECE + 1)

    def _grow(self, n: int) -> None:
        if n >= len(self.up):
            self.up, self.down = _powers(_BASE, n + 1), _powers(_UNBASE, n + 1)

    def texts(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (first, last, hashes, bounds, lengths) for runs of texts.

        The words of text ``first + i`` are ``hashes[bounds[i]:bounds[i + 1]]``, in
        order, one row per word: the whole word, then its heads.  ``lengths`` has the
        bytes of each word.  NULL counts as an empty text.
        """
        column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
        if column.null_count:
            column = column.fill_null("")
        n = len(column)
        if not n:
            return
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + _PIECE, side="right")) - 1)
            at, hashes, lengths = self._run(raw[ends[first]:ends[last]], ends[first:last] - ends[first])
            bounds = np.searchsorted(at, ends[first:last + 1] - ends[first])
            yield first, last, hashes, bounds, lengths
            first = last

    def _run(self, raw: np.ndarray, text_starts: np.ndarray):
        """Word positions, hashes and lengths of a buffer, a piece at a time; a piece ends
        between two words."""
        parts, lo = [], 0
        while lo < len(raw):
            hi = min(len(raw), lo + _PIECE)
            while hi < len(raw):
                gap = np.flatnonzero(~self.is_word[raw[lo:hi]])
                if len(gap):
                    hi = lo + int(gap[-1]) + 1
                    break
                hi = min(len(raw), hi + _PIECE)
            a, b = np.searchsorted(text_starts, (lo, hi))
            parts.append((lo, *self._piece(raw[lo:hi], text_starts[a:b] - lo)))
            lo = hi
        if not parts:
            return np.zeros(0, np.int64), np.zeros((0, 1 + len(self.heads)), np.uint64), np.zeros(0, np.int64)
        return (np.concatenate([lo + s for lo, s, _, _ in parts]),
                np.concatenate([h for _, _, h, _ in parts]), np.concatenate([n for *_, n in parts]))

    def _piece(self, raw: np.ndarray, cuts: np.ndarray):
        word = self.is_word[raw]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        inner = cuts[cuts > 0]
        opens[cuts[cuts < len(raw)]] = word[cuts[cuts < len(raw)]]
        closes[inner - 1] = word[inner - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self._grow(len(raw))
        total = np.empty(len(raw) + 1, dtype=np.uint64)
        total[0] = 0
        np.multiply(self.values[raw], self.up[:len(raw)], out=total[1:])
        np.cumsum(total, out=total)
        out = np.empty((len(start), 1 + len(self.heads)), dtype=np.uint64)
        for k, head in enumerate((None, *self.heads)):
            stop = end if head is None else np.minimum(end, start + head)
            out[:, k] = mix((total[stop] - total[start]) * self.down[start] + np.uint64(k))
        return start, out, end - start


#: Space and the control characters from tab to carriage return.
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def shingle_sets(column: pa.Array, hasher: WordHasher, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one shingle, the whole sequence; one without words
    has none.
    """
    up = [np.uint64(pow(_BASE, 2 * k + 1, 1 << 64)) for k in range(width)]
    for first, last, hashes, bounds, _ in hasher.texts(column):
        words = hashes[:, 0]
        runs = np.full(max(0, len(words) - width + 1), np.uint64(width))
        for k in range(width):
            runs += words[k:k + len(runs)] * up[k]
        runs = mix(runs)
        for i in range(last - first):
            lo, hi = bounds[i], bounds[i + 1]
            if hi - lo >= width:
                yield np.unique(runs[lo:hi - width + 1])
            elif hi > lo:
                short = sum((int(w) * int(u) for w, u in zip(words[lo:hi], up)), int(hi - lo)) & _MASK
                yield mix(np.array([short], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
