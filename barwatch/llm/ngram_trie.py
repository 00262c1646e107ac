"""A compact n-gram trie in memory-mapped levels.

An n-gram is stored as the path of its words. The nodes of a level stand ordered by
parent and word, so ``parent * span + word`` rises from node to node, with a span above
all word numbers. That sequence in Elias-Fano form is the whole level. A child is found
by searching for its value, and its place is the parent number for the next level.

All queries take arrays and are answered without a Python loop over elements.
"""

from __future__ import annotations

import json
import tempfile

import numpy as np

#: Steps of a quantised log probability; 16 bits then reach down to 10 ** -16.
LOG_STEPS = 4096
#: N-grams that are looked up together.
BLOCK = 1 << 17


def quantise(log10: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-log10 * LOG_STEPS), 0, 65535).astype(np.uint16)


def restore(quantised: np.ndarray) -> np.ndarray:
    return quantised.astype(np.float64) / -LOG_STEPS


class EliasFano:
    """A sequence of integers that never falls: low bits as they are, high bits in unary."""

    PARTS = ("low", "high", "zeros")

    def __init__(self, parts: dict[str, np.ndarray], low_bits: int):
        self.low, self.high, self.zeros = (parts[p] for p in self.PARTS)
        self.low_bits = low_bits

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        low_bits = max(0, ((int(values[-1]) + 1) // n).bit_length() - 1) if n else 0
        mask = (1 << low_bits) - 1
        place = (values >> low_bits) + np.arange(n)
        bits = np.zeros(((int(place[-1]) if n else 0) // 64 + 2) * 64, np.uint8)
        bits[place] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.append(0, np.cumsum(64 - np.bitwise_count(high).astype(np.int64)))
        return cls({"low": (values & mask).astype(np.min_scalar_type(mask)), "high": high, "zeros": zeros}, low_bits)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value, or -1; decodes the elements from the smallest value to the largest, so these should be close."""
        if not len(values):
            return np.zeros(0, np.int64)
        # An element has as many zeros before it as its high bits say.
        begin = max(0, int(np.searchsorted(self.zeros, int(values.min()) >> self.low_bits)) - 1)
        end = int(np.searchsorted(self.zeros, int(values.max()) >> self.low_bits, "right"))
        place = np.flatnonzero(np.unpackbits(self.high[begin:end].view(np.uint8), bitorder="little").view(bool))
        zeros = int(self.zeros[begin])
        first = begin * 64 - zeros
        elements = ((place + zeros - np.arange(len(place))) << self.low_bits) + self.low[first : first + len(place)].astype(np.int64)
        if not len(elements):
            return np.full(len(values), -1)
        at = np.minimum(np.searchsorted(elements, values), len(elements) - 1)
        return np.where(elements[at] == values, at + first, -1)


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before."""
    return np.append(True, values[1:] != values[:-1])


class Trie:
    """Counts of n-grams of one length."""

    def __init__(self, arrays: dict[str, np.ndarray], low_bits: list[int]):
        self.arrays, self.low_bits = arrays, low_bits
        self.counts, self._span = arrays["counts"], int(arrays["span"][0])
        self._levels = [EliasFano({p: arrays[f"{k}.{p}"] for p in EliasFano.PARTS}, bits) for k, bits in enumerate(low_bits)]

    @classmethod
    def build(cls, path: list[np.ndarray], counts: np.ndarray) -> Trie:
        """From distinct n-grams in rising order, given as one array of word numbers for each step of their paths."""
        span = 1 + max(int(step.max(initial=0)) for step in path)
        levels, parent, new = [], np.zeros(len(counts), np.int64), np.zeros(len(counts), bool)
        new[:1] = True
        for step in path:
            new[1:] |= step[1:] != step[:-1]
            levels.append(EliasFano.encode(parent[new] * span + step[new]))
            parent = np.cumsum(new) - 1
        arrays = {f"{k}.{part}": getattr(level, part) for k, level in enumerate(levels) for part in EliasFano.PARTS}
        return cls(arrays | {"span": np.array([span]), "counts": counts}, [level.low_bits for level in levels])

    def find(self, path: list[np.ndarray]) -> np.ndarray:
        """The place of each n-gram among those of the trie, or -1; fastest if they come in rising order."""
        places = [self._find([step[at : at + BLOCK] for step in path]) for at in range(0, len(path[0]), BLOCK)]
        return np.concatenate([np.zeros(0, np.int64), *places])

    def _find(self, path: list[np.ndarray]) -> np.ndarray:
        found, ask, node = np.full(len(path[0]), -1), np.arange(len(path[0])), np.zeros(len(path[0]), np.int64)
        for level, step in zip(self._levels, path):
            value = node * self._span + step[ask]
            new = _changes(value)
            node = np.where(step[ask] < self._span, level.find(value[new])[np.cumsum(new) - 1], -1)
            ask, node = ask[node >= 0], node[node >= 0]
            if not len(ask):
                return found
        found[ask] = node
        return found

    def to_bytes(self) -> bytes:
        """All levels as one block that ``open_trie`` can read."""
        places, at = {}, 0
        for name, array in self.arrays.items():
            places[name] = [at, len(array), array.dtype.str]
            at += -(-array.nbytes // 64) * 64
        head = json.dumps({"low_bits": self.low_bits, "arrays": places}).encode()
        head += b" " * (-(len(head) + 8) % 64)
        body = [np.ascontiguousarray(a).tobytes().ljust(-(-a.nbytes // 64) * 64, b"\0") for a in self.arrays.values()]
        return len(head).to_bytes(8, "little") + head + b"".join(body)

    def mapped(self) -> Trie:
        """The same trie in a file without a name, which goes with the last use of it."""
        with tempfile.TemporaryFile() as file:
            file.write(self.to_bytes())
            file.flush()
            return open_trie(np.memmap(file, np.uint8, "r"))


def open_trie(data: np.ndarray) -> Trie:
    """A trie over the bytes of ``to_bytes``, none of which are copied."""
    size = 8 + int.from_bytes(data[:8].tobytes(), "little")
    head = json.loads(data[8:size].tobytes())
    view = lambda at, n, kind: data[size + at : size + at + n * np.dtype(kind).itemsize].view(kind)
    return Trie({name: view(*place) for name, place in head["arrays"].items()}, head["low_bits"])
