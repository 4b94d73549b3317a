"""Vectorised hashing of the words of whole Arrow text columns.

A text column reaches a task as one byte buffer with offsets.  The functions
here hash every word and every run of consecutive words of that buffer with
numpy, without making a Python string per word.
"""

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD = np.ones(256, bool)
_IS_WORD[np.frombuffer(SPACES, np.uint8)] = False
_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range (a bijection)."""
    out = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    out = (out ^ (out >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


def places_of_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``starts[k], starts[k] + 1, ...`` of all runs, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the row offsets into them; a
    null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[rows[0] : rows[-1]], rows - rows[0]


def blocks(batch: pa.RecordBatch, name: str = "text", limit: int = 500_000, rows: int = 500):
    """Cut a batch into runs of at most ``rows`` rows and about ``limit`` text
    bytes, so that the working memory of array code stays bounded; one longer
    text is a block of its own."""
    _, offsets = text_buffer(batch.column(name))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), start + rows, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end
    # Other tasks of the executor can use what this one has freed.
    pa.default_memory_pool().release_unused()


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, letters_only: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash per word with A-Z folded to lower case, the byte at which
    each word starts, and the row offsets into the words.  Words end at ASCII
    white space, and with ``letters_only`` at ASCII punctuation, too."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = (_IS_LETTER if letters_only else _IS_WORD)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first[rows] = inside[rows]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(offsets), np.int64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data), dtype=np.int64)
    place[starts[0] :] -= np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()) + int(starts[0]) + 1, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    values = _FOLDED_VALUES[data] * inside
    values *= powers[place]
    return mix(np.add.reduceat(values, starts)), starts, np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words, by its first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * _BASE + words[k : k + count]
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int = 5) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its ``length``-word shingles; the
    whole sequence is the one shingle of a shorter text, and a text without
    words has none."""
    words, _, rows = word_hashes(data, offsets)
    runs = run_hashes(words, length)
    out = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= length:
            own = np.sort(runs[a : b - length + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        else:
            out.append(run_hashes(words[a:b], b - a) if b > a else runs[:0])
    return out
