"""Words and shingles of whole texts as hashes, computed on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTES = np.arange(256)
_BLANK = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_RANDOM = np.random.default_rng(20_240_611)
_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_CODE[_BLANK] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(n: int) -> np.ndarray:
    """``_BASE`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), _BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, and each text's offsets in them; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if texts.offset:
        texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    view = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return view[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts have about ``size`` bytes, to bound memory."""
    _, offsets = byte_view(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased (A-Z) word, and each text's offsets in them."""
    data, offsets = byte_view(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_BLANK[data]
    fresh = np.empty(len(data), bool)
    fresh[0] = True
    fresh[1:] = ~solid[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(solid & fresh)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    length = np.diff(np.r_[starts, len(data)])
    place = np.arange(starts[0], len(data)) - np.repeat(starts, length)
    codes = _CODE[data[starts[0] :]] * powers(int(length.max()))[place]
    return mix(np.add.reduceat(codes, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` consecutive words.

    A text of fewer words has the whole sequence as its one shingle; a text
    without words has none.
    """
    hashes, offsets = word_hashes(texts)
    weight = powers(size + 1)[1:]
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        rolled += hashes[k : k + len(rolled)] * weight[k]
    rolled = mix(rolled)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if b - a >= size:
            yield np.unique(rolled[a : b - size + 1])
        elif b > a:
            yield mix(np.sum(hashes[a:b] * weight[: b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield hashes[:0]


def array_slices(texts: pa.Array, size: int = 4_000_000) -> Iterator[pa.Array]:
    """A string array in runs of about ``size`` bytes."""
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", size):
        yield part.column("text")
