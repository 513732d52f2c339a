"""Minimal perfect hashes of a vocabulary, in shards, looked up for many tokens at once.

Every key of a shard has a slot of its own, and no slot is free.  Keys fall into small
buckets; a bucket's pilot is a number that sends its keys to slots not yet taken, and
the last buckets, of one key each, name their slot.  A perfect hash gives unknown keys a
slot too, so the keys are stored and each hit is compared with its key byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momentum_spark.llm.hashing import hashes, mix

SHARD_KEYS = 1 << 15  # keys in a shard, about
BUCKET_KEYS = 2  # keys in a bucket, on average
TRIES = 64  # pilots tried at once

SHARD = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("pilots", T.ArrayType(T.LongType())),
    ]
)


def _slot(found: np.ndarray, pilot: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    spread = mix(pilot.astype(np.uint64) + np.uint64(1))
    return (mix(found ^ spread) % np.asarray(size).astype(np.uint64)).astype(np.int64)


def _bucket(found: np.ndarray, buckets: np.ndarray | int) -> np.ndarray:
    return ((mix(found) >> np.uint64(32)) % np.asarray(buckets).astype(np.uint64)).astype(np.int64)


def place(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pilot of each bucket and the slot of each key, for distinct hashes."""
    size, buckets = len(found), max(1, len(found) // BUCKET_KEYS)
    bucket = _bucket(found, buckets)
    members = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=buckets)
    starts = np.concatenate([[0], np.cumsum(counts)])
    pilots, slots, taken = np.zeros(buckets, np.int64), np.zeros(size, np.int64), np.zeros(size, bool)
    order = np.argsort(-counts, kind="stable")
    for b in order[counts[order] > 1].tolist():
        keys, first = members[starts[b] : starts[b + 1]], 0
        while True:
            tried = _slot(found[keys], np.arange(first, first + TRIES)[:, None], size)
            sorted_slots = np.sort(tried, axis=1)
            good = np.flatnonzero(~taken[tried].any(axis=1) & (sorted_slots[:, 1:] != sorted_slots[:, :-1]).all(axis=1))
            if len(good):
                break
            first += TRIES
        pilots[b], slots[keys] = first + good[0], tried[good[0]]
        taken[tried[good[0]]] = True
    alone = order[counts[order] == 1]
    free = np.flatnonzero(~taken)
    pilots[alone], slots[members[starts[alone]]] = -1 - free, free
    return pilots, slots


def same_bytes(a: np.ndarray, a_starts: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Whether each slice of ``a`` equals the slice of ``b`` beside it."""
    same = a_ends - a_starts == b_ends - b_starts
    at = np.flatnonzero(same)
    lengths = (a_ends - a_starts)[at]
    for width in range(16):  # the next byte of all slices that are still alike and not at their end
        at, lengths = at[lengths > width], lengths[lengths > width]
        alike = a[a_starts[at] + width] == b[b_starts[at] + width]
        same[at[~alike]] = False
        at, lengths = at[alike], lengths[alike]
    for i in at[lengths > 16].tolist():
        same[i] = np.array_equal(a[a_starts[i] : a_ends[i]], b[b_starts[i] : b_ends[i]])
    return same


@dataclass
class Vocabulary:
    """Keys in slot order, shard after shard, with what a look-up needs."""

    shards: list[tuple[list[str], np.ndarray]]
    keys: pa.LargeStringArray = field(init=False)

    def __post_init__(self) -> None:
        keys = pa.array([k for names, _ in self.shards for k in names], pa.large_string())
        self.keys = keys
        self.sizes = np.array([len(names) for names, _ in self.shards], np.int64)
        self.buckets = np.array([len(pilots) for _, pilots in self.shards], np.int64)
        self.first_slot = np.cumsum(self.sizes) - self.sizes
        self.first_bucket = np.cumsum(self.buckets) - self.buckets
        self.pilots = np.concatenate([pilots for _, pilots in self.shards] or [np.empty(0, np.int64)])
        self.offsets = np.frombuffer(keys.buffers()[1], np.int64) if len(keys) else np.zeros(1, np.int64)
        self.data = np.frombuffer(keys.buffers()[2], np.uint8) if len(keys) and self.offsets[-1] else np.empty(0, np.uint8)
        self.hashes = hashes(self.data, self.offsets[:-1], self.offsets[1:])
        # Keys whose hash another key has too are compared one by one.
        order = np.argsort(self.hashes, kind="stable")
        again = self.hashes[order[1:]] == self.hashes[order[:-1]]
        twins = np.union1d(order[1:][again], order[:-1][again]).tolist()
        self.twins = {keys[i].as_py().encode("utf-8", "surrogatepass"): i for i in twins}
        shard_of = np.searchsorted(self.first_slot + self.sizes, order[1:][again], "right")
        self.sizes = self.sizes - np.bincount(shard_of, minlength=len(self.sizes))  # without keys that have no slot of their own

    def __reduce__(self):
        return Vocabulary, (self.shards,)

    def slots(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The slot of each slice of ``data``, or -1 where it is no key."""
        out = np.full(len(starts), -1, np.int64)
        if not len(self.hashes) or not len(starts):
            return out
        found = hashes(data, starts, ends)
        shard = (found % np.uint64(len(self.shards))).astype(np.int64)
        filled = np.flatnonzero(self.sizes[shard] > 0)
        shard, some = shard[filled], found[filled]
        pilot = self.pilots[self.first_bucket[shard] + _bucket(some, self.buckets[shard])]
        slot = self.first_slot[shard] + np.where(pilot < 0, -1 - pilot, _slot(some, np.maximum(pilot, 0), self.sizes[shard]))
        hit = self.hashes[slot] == some
        filled, slot = filled[hit], slot[hit]
        same = same_bytes(data, starts[filled], ends[filled], self.data, self.offsets[slot], self.offsets[slot + 1])
        out[filled[same]] = slot[same]
        if self.twins:
            for i in np.flatnonzero(np.isin(found, self.hashes[list(self.twins.values())])).tolist():
                out[i] = self.twins.get(data[starts[i] : ends[i]].tobytes(), -1)
        return out


def _hash_strings(keys: pa.Array) -> np.ndarray:
    keys = keys.cast(pa.large_string())
    offsets = np.frombuffer(keys.buffers()[1], np.int64)[keys.offset : keys.offset + len(keys) + 1]
    data = np.frombuffer(keys.buffers()[2], np.uint8) if offsets[-1] else np.empty(0, np.uint8)
    return hashes(data, offsets[:-1], offsets[1:])


def _build(table: pa.Table) -> pa.Table:
    keys = table.column("key").combine_chunks()
    found = _hash_strings(keys)
    # A key that shares its hash goes to the end of the shard; look-ups find it by name.
    _, first = np.unique(found, return_index=True)
    pilots, slots = place(found[first])
    order = np.concatenate([first[np.argsort(slots)], np.setdiff1d(np.arange(len(found)), first)])
    return pa.table([[table.column("shard")[0].as_py()], [keys.take(pa.array(order)).to_pylist()], [pilots.tolist()]], pa.schema([("shard", pa.int32()), ("keys", pa.list_(pa.string())), ("pilots", pa.list_(pa.int64()))]))


def build_vocabulary(keys: DataFrame, size: int) -> Vocabulary:
    """Perfect hashes of the distinct strings in column ``key``, of which there are ``size``.

    Shards are built in parallel and gathered on the driver, so callers bound ``size``.
    """
    shards = size // SHARD_KEYS + 1
    number = F.arrow_udf(lambda k: pa.array((_hash_strings(k) % np.uint64(shards)).astype(np.int32)), T.IntegerType())
    built = {r["shard"]: r for r in keys.select("key", number("key").alias("shard")).groupBy("shard").applyInArrow(_build, SHARD).collect()}
    empty: tuple[list[str], np.ndarray] = ([], np.empty(0, np.int64))
    return Vocabulary([(built[n]["keys"], np.array(built[n]["pilots"], np.int64)) if n in built else empty for n in range(shards)])
