"""Document fingerprints that stay alike when a text is edited.

A fingerprint weighs the window of bytes at every place of a text, keeps those whose
entropy is most unusual for text among their neighbours, and marks them in a chain of
small Bloom filters.  Common passages of two texts mark the same bits, so the
overlap of bits, less what chance gives, tells how much of the text they share.
"""

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from station_climate.llm.arrays import blocks, mix, text_buffer

#: Bytes of a window.
WINDOW = 32
#: A window is kept if none that starts within so many bytes of it is more unusual.
REACH = 30
#: In texts of fewer bytes the reach is smaller, as too few windows would be kept.
SHORT = 400
SHORT_REACH = 2
#: Places that are weighed at a time.
WEIGHED = 100_000
#: Bits of entropy that a window of prose has most often.
USUAL_ENTROPY = 3.6
#: Bits of a Bloom filter, bits set per feature, and features before the next filter starts.
FILTER_BITS = 2048
FEATURE_BITS = 4
FILTER_FEATURES = 128

#: What a byte that stands so many times in a window adds to the sum behind its entropy,
#: in whole numbers, so that the sum is the same wherever the window stands.
_COUNTED = np.rint(np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1)) * 2**20).astype(np.int64)
_STEP = np.diff(_COUNTED)


def _entropies(data: np.ndarray) -> np.ndarray:
    """The entropy of the window at every place, from that of the window before it."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = data[k:] == data[:-k]
        before[k:] += same
        after[:-k] += same
    sums = np.empty(len(data) - WINDOW + 1, np.int64)
    sums[0] = _COUNTED[np.bincount(data[:WINDOW])].sum()
    sums[1:] = _STEP[before[WINDOW:]] - _STEP[after[:-WINDOW]]
    return np.log2(WINDOW) - np.cumsum(sums) / (WINDOW * 2**20)


def _hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the window at every place."""
    eights = np.lib.stride_tricks.sliding_window_view(data, 8)
    parts = mix(np.ascontiguousarray(eights).view(np.uint64)[:, 0])
    count = len(data) - WINDOW + 1
    return mix(sum(parts[8 * k : 8 * k + count] * np.uint64(2 * k + 1) for k in range(WINDOW // 8)))


def _highest_near(values: np.ndarray, reach: int) -> np.ndarray:
    """The highest value within ``reach`` places of each."""
    out = np.pad(values, reach, constant_values=-1)
    width, wanted = 1, 2 * reach + 1
    while width < wanted:
        step = min(width, wanted - width)
        out = np.maximum(out[:-step], out[step:])
        width += step
    return out


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the most improbable windows of each text, and their rows."""
    kept, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    sizes, total = np.diff(offsets), len(data) - WINDOW + 1
    for start in range(0, total, WEIGHED):
        low, high = max(start - REACH, 0), min(start + WEIGHED + REACH, total)
        some = data[low : high + WINDOW - 1]
        hashes = _hashes(some)
        rarity = np.abs(_entropies(some) - USUAL_ENTROPY) + (hashes >> np.uint64(40)) * 1e-12
        # Windows that reach into the next text don't count, and keep the texts apart.
        for end in offsets[np.searchsorted(offsets, low, side="right") : np.searchsorted(offsets, high + WINDOW - 1)] - low:
            rarity[max(end - WINDOW + 1, 0) : end] = -1
        places = np.flatnonzero((rarity >= _highest_near(rarity, SHORT_REACH)) & (rarity >= 0))
        places = places[(places >= start - low) & (places < start - low + WEIGHED)]
        row = np.searchsorted(offsets, places + low, side="right") - 1
        best = (rarity >= _highest_near(rarity, REACH))[places] | (sizes[row] < SHORT)
        kept.append(hashes[places[best]])
        rows.append(row[best])
    # A text too short for any window is one feature as a whole.
    for number in np.flatnonzero((np.bincount(np.concatenate(rows), minlength=len(offsets) - 1) == 0) & (np.diff(offsets) > 0)):
        text = data[offsets[number] : offsets[number + 1]].astype(np.uint64)
        kept.append(mix(np.array([(mix(text + np.arange(len(text), dtype=np.uint64) * np.uint64(257))).sum()])))
        rows.append(np.array([number]))
    features, rows = np.concatenate(kept), np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return features[order], rows[order]


def digest(texts: pa.Array) -> list[bytes]:
    """The chained Bloom filters of each text; none for a null or empty one."""
    out = []
    for block in blocks(pa.RecordBatch.from_arrays([texts], ["text"]), limit=2_000_000):
        data, offsets = text_buffer(block.column("text"))
        features, rows = _features(data, offsets)
        count = np.bincount(rows, minlength=len(offsets) - 1)
        filters = -(-count // FILTER_FEATURES)
        edges = np.concatenate([[0], np.cumsum(filters)])
        number = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
        target = edges[rows] + number // FILTER_FEATURES
        bits = np.zeros((edges[-1], FILTER_BITS), bool)
        for k in range(FEATURE_BITS):
            bits[target, (features >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
        packed = np.packbits(bits, axis=1)
        out += [packed[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
    return out


def overlap(one: bytes, other: bytes) -> float:
    """How alike two digests are, 0 to 1: every filter of the shorter chain counts its
    best match in the longer one.  Two empty digests are alike, one is like no other."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(value, np.uint64).reshape(-1, FILTER_BITS // 64) for value in sorted((one, other), key=len))
    size_a, size_b = (np.bitwise_count(bits).sum(axis=1, dtype=np.int64) for bits in (a, b))
    best = []
    for bits, size in zip(a, size_a):
        common = np.bitwise_count(bits & b).sum(axis=1, dtype=np.int64)
        chance = size * size_b / FILTER_BITS
        best.append(((common - chance) / np.maximum(np.minimum(size, size_b) - chance, 1)).max())
    return float(np.clip(np.average(best, weights=size_a), 0, 1))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as base64; equal texts have equal ones, and a null or
    empty text has an empty one."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(one) for one in digest(pa.array(texts, pa.string()))], dtype=object)

    return run(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, 0 to 1; null if either is."""

    @F.pandas_udf("double")
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(
            [None if a is None or b is None else overlap(base64.b64decode(a), base64.b64decode(b)) for a, b in zip(left, right)],
            dtype=float,
        )

    return run(one, other)


def encode(filters: bytes) -> str:
    return base64.b64encode(filters).decode()
