"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are polynomials over the bytes modulo 2^64,
so that the hash of any word follows from two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes of text whose running sums are held at once; one longer text is taken whole.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to ``length``."""
    if len(_powers.get("up", ())) < length:
        size = max(length, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def slices(texts: pa.BinaryArray) -> Iterator[tuple[int, pa.BinaryArray]]:
    """Cut a column into runs of rows of bounded size, with the first row of each."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, int(offsets[first]) + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def hashed_words(texts: pa.BinaryArray, fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text and the row it is in, in reading order.

    ``fold`` maps each byte to the one that stands for it, such as a capital to
    its small letter or a punctuation mark to a space. A null text has no words.
    """
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    begin, end = int(offsets[0]), int(offsets[-1])
    if begin == end:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[begin:end]
    if fold is not None:
        data = fold[data]
    offsets = offsets - begin
    space = _IS_SPACE[data]
    opens, closes = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
    opens[1:], closes[:-1] = space[:-1], space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner], closes[inner - 1] = True, True
    starts = np.flatnonzero(opens & ~space)
    ends = np.flatnonzero(closes & ~space) + 1

    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; the result has ``n - 1`` fewer."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(size, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[i : i + size]
    return mixed(total)


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every ``n`` consecutive values."""
    size = len(values) - n + 1
    if size <= 0:
        return values[:0]
    width, least = 1, values
    while 2 * width <= n:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:size], least[n - width : n - width + size])
