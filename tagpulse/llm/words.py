"""Words and word n-grams of many texts as 64-bit hashes, computed on whole Arrow batches.

A word's hash depends on its bytes alone, so equal words agree between tasks,
runs and machines.  Texts are worked through in blocks that end between
words: memory follows the block size, not the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Finds the words of UTF-8 texts: runs of bytes outside ``separators``.

    ``fold_case`` treats A-Z as a-z.  Bytes from 0x80 up never separate.
    """

    def __init__(self, separators: bytes = b" \t\n\x0b\x0c\r", fold_case: bool = False):
        self.codes = mix(np.arange(1, 257, dtype=np.uint64))
        self.separates = np.zeros(256, bool)
        self.separates[list(separators)] = True
        if fold_case:
            self.codes[65:91] = self.codes[97:123]
            self.separates[65:91] = self.separates[97:123]
        self.up, self.down = _powers(BASE, BLOCK + 1), _powers(_INVERSE, BLOCK + 1)

    def _block(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(data) + 1 > len(self.up):  # one word longer than a block
            self.up, self.down = _powers(BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~self.separates[data]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts]), starts, ends

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, start and end bytes of the words of one text."""
        if len(data) <= BLOCK:
            return self._block(data)
        parts, at = [], 0
        while at < len(data):
            end = min(at + BLOCK, len(data))
            while end < len(data) and not self.separates[data[end]]:
                gaps = np.flatnonzero(self.separates[data[at:end]])
                if len(gaps) and gaps[-1] > 0:
                    end = at + int(gaps[-1])
                    break
                end = min(end + BLOCK, len(data))
            h, s, e = self._block(data[at:end])
            parts.append((h, s + at, e + at))
            at = end
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    def texts(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Row number, bytes, hashes, starts and ends for every text; null counts as empty."""
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        store = column.buffers()[2]
        data = np.frombuffer(store, np.uint8) if store is not None and store.size else np.empty(0, np.uint8)
        nulls = column.is_null().to_numpy(zero_copy_only=False)
        at = 0
        while at < len(column):
            # Short texts share a block: a gap of one separator keeps their words apart.
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK // 2, side="right")) - 1)
            to = min(to, at + BLOCK // 4)
            if to == at + 1:
                own = data[offsets[at] : offsets[to]] if not nulls[at] else data[:0]
                yield at, own, *self.words(own)
                at = to
                continue
            lengths = np.where(nulls[at:to], 0, np.diff(offsets[at : to + 1]))
            begins = np.concatenate(([0], np.cumsum(lengths + 1)))
            joined = np.full(int(begins[-1]), self._gap(), np.uint8)
            if not nulls[at:to].any():
                keep = np.ones(len(joined), bool)
                keep[begins[1:] - 1] = False
                joined[keep] = data[offsets[at] : offsets[to]]
            else:
                for i in np.flatnonzero(lengths):
                    joined[begins[i] : begins[i] + lengths[i]] = data[offsets[at + i] : offsets[at + i + 1]]
            h, s, e = self._block(joined)
            cut = np.searchsorted(s, begins)
            for i in range(to - at):
                a, b, o = cut[i], cut[i + 1], begins[i]
                yield at + i, joined[o : o + lengths[i]], h[a:b], s[a:b] - o, e[a:b] - o
            at = to

    def _gap(self) -> int:
        return int(np.flatnonzero(self.separates)[0])


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; none if there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return words[:0]
    out = np.zeros(count, np.uint64)
    for j in range(n):
        out = out * np.uint64(BASE) + words[j : j + count]
    return mix(out + np.uint64(n))


def sequence(words: np.ndarray) -> np.uint64:
    """One hash for the whole sequence of words."""
    weights = np.cumprod(np.full(len(words), BASE, np.uint64))
    return mix(np.array([(words * weights).sum(dtype=np.uint64) + np.uint64(len(words))]))[0]


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Marks the positions below ``size`` inside any run of ``n`` that begins at ``starts``."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + n, size), -1)
    return np.cumsum(edge[:-1]) > 0


class Members:
    """A set of hashes to look whole arrays up in; ``None`` holds everything."""

    def __init__(self, values: np.ndarray | None):
        self.values = None if values is None else np.unique(values.astype(np.uint64, copy=False))
        if self.values is not None:
            bits = max(16, int(16 * len(self.values)).bit_length())
            self.mask = np.uint64((1 << bits) - 1)
            self.maybe = np.zeros(1 << bits, bool)
            self.maybe[self.values & self.mask] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Positions in ``hashes`` of the values that the set holds."""
        if self.values is None:
            return np.arange(len(hashes))
        if not len(self.values):
            return np.empty(0, np.int64)
        found = np.flatnonzero(self.maybe[hashes & self.mask])
        near = np.minimum(np.searchsorted(self.values, hashes[found]), len(self.values) - 1)
        return found[self.values[near] == hashes[found]]
