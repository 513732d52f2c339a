"""Vectorised hashing of the tokens and shingles of many texts at once.

A batch of texts is one byte buffer.  Runs of bytes of one class are tokens,
and a running polynomial sum gives every token's hash without a Python step
per token.  Hashes depend on the token alone, never on its place or batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, WORD, PUNCTUATION = 0, 1, 2
# Bytes up to 32 separate words; everything else belongs to one.
WORDS = np.where(np.arange(256) <= 32, SPACE, WORD).astype(np.uint8)
# Here runs of ASCII punctuation are tokens of their own.
WORDS_AND_PUNCTUATION = np.array(
    [SPACE if b <= 32 else WORD if b >= 128 or chr(b).isalnum() else PUNCTUATION for b in range(256)], np.uint8
)

PIECE = 1 << 20  # bytes hashed at once
CHUNK = 1 << 20  # bytes of text handled at once; a longer text is handled alone
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(name: str, base: int) -> np.ndarray:
    if name not in _POWERS:
        x = np.full(PIECE + 1, base, np.uint64)
        x[0] = 1
        _POWERS[name] = np.cumprod(x, dtype=np.uint64)
    return _POWERS[name]


def chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of consecutive rows holding about ``CHUNK`` bytes, with their first row."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + CHUNK, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def spans(texts: pa.Array, classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of ``texts``, then the start, end and row of each token in them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[0] == offsets[-1]:
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint8), none, none, none
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    kind = classes[data]
    edge = np.empty(len(data), bool)
    edge[0] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    starts_of_rows = offsets[:-1] - offsets[0]
    edge[starts_of_rows[starts_of_rows < len(data)]] = True
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], len(data))
    filled = kind[starts] != SPACE
    starts, ends = starts[filled], ends[filled]
    return data, starts, ends, np.searchsorted(offsets[1:] - offsets[0], starts, "right")


def tokens(texts: pa.Array, classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in order, and the row that each belongs to."""
    data, starts, ends, rows = spans(texts, classes)
    return hashes(data, starts, ends), rows


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each slice of ``data``, by its bytes alone."""
    up, down = _powers("up", _BASE), _powers("down", pow(_BASE, -1, 1 << 64))
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = int(np.searchsorted(ends, at + PIECE, "right"))
        if j <= i:  # one token longer than a piece
            out[i] = int.from_bytes(hashlib.blake2b(data[at : ends[i]].tobytes(), digest_size=8).digest(), "little")
            i += 1
            continue
        part = data[at : ends[j - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        a, b = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a row, and the rows.

    A row with fewer words has one shingle of all its words.
    """
    if not len(words):
        return words, rows
    base = np.uint64(_BASE)
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    counts = np.diff(np.append(first, len(rows)))
    short = first[counts < size]
    length = counts[counts < size]
    brief = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        inside = k < length
        brief[inside] = brief[inside] * base + words[short[inside] + k]
    n = max(0, len(words) - size + 1)
    full = np.zeros(n, np.uint64)
    for k in range(size):
        full = full * base + words[k : k + n]
    whole = rows[:n] == rows[size - 1 : size - 1 + n]
    found = np.concatenate([full[whole], brief])
    where = np.concatenate([rows[:n][whole], rows[short]])
    order = np.argsort(where, kind="stable")
    return mix(found[order]), where[order]


def lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.ListArray:
    """Values grouped by ascending row, as one list for each of ``n`` rows."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
