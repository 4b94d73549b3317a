"""Pack tokenized documents into training sequences of a fixed length.

Only documents longer than a sequence are cut.  Everything shorter is placed by
best fit, largest first, and a local search then exchanges documents between
underfull sequences so that some of them run empty.
"""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.llm.arrays import blocks
from station_climate.llm.tokens import read_vocabulary, tokenizer
from station_climate.session import checkpoint_root

#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048
#: Pieces that one task packs together; each such group leaves about one sequence underfull.
GROUP_PIECES = 16_384
#: Bytes of text that a task tokenizes at a time; words that repeat there are encoded once.
TEXT_BYTES = 1_000_000

PIECE = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}


def cut_documents(
    documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, separator: int = 0
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``) and cut those that are longer
    than ``capacity``.

    A document is its token ids and the ``separator`` id.  Returns one row per
    piece: its number, first token, length and the CRC-32 of its ids as
    little-endian 32-bit numbers.  A null or empty text is the separator alone;
    repeated rows give repeated pieces, and a null ``doc_id`` is kept.
    """
    end = separator.to_bytes(4, "little")

    def cut(batches):
        encoder = tokenizer(vocabulary)
        for batch in batches:
            for some in blocks(batch, limit=TEXT_BYTES, rows=10_000):
                rows = []
                texts = some.column("text").fill_null("").to_pylist()
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), PIECE.values())], list(PIECE)
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs ``length`` (1 to ``capacity``); its other columns stay.  The
    pieces of a sequence follow each other from 0 without gaps.  Pieces are dealt
    out evenly to groups that are packed on their own, whatever their documents.
    """
    checkpoint_root(pieces.sparkSession)
    rows = pieces.withColumn("sequence_id", F.monotonically_increasing_id()).checkpoint()
    groups = -(-rows.where(F.col("length") < capacity).count() // group) or 1

    def pack(some: pd.DataFrame) -> pd.DataFrame:
        number = int(some["sequence_id"].iloc[0]) % groups
        bins = pack_lengths(some["length"].to_numpy(), capacity)
        some = some.assign(sequence_id=bins * groups + number).sort_values("sequence_id", kind="stable")
        before = some["length"].cumsum() - some["length"]
        return some.assign(offset=before - before.groupby(some["sequence_id"]).transform("min"))

    short = rows.where(F.col("length") < capacity)
    short = short.groupBy((F.col("sequence_id") % groups).alias("group")).applyInPandas(
        pack, rows.withColumn("offset", F.lit(0).cast("long")).schema
    )
    full = rows.where(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col("sequence_id"), "offset": F.lit(0).cast("long")}
    )
    return short.unionByName(full)


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each length such that no bin exceeds ``capacity``, in few bins."""
    bins, fill = _best_fit(lengths, capacity)
    _empty_bins(lengths, bins, fill, capacity)
    return np.unique(bins, return_inverse=True)[1]


def _best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best fit, largest first: each item goes where it leaves the least room."""
    bins, room = np.zeros(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            target = by_room[free].pop()
            if not by_room[free]:
                rooms ^= 1 << free
        else:
            free, target = capacity, len(room)
            room.append(capacity)
        bins[item] = target
        room[target] = free - length
        by_room[free - length].append(target)
        rooms |= 1 << (free - length)
    return bins, capacity - np.array(room, np.int64)


def _empty_bins(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, capacity: int, patience: int = 20) -> None:
    """Local search on underfull bins.

    Items leave the emptiest bin by a move, by an exchange with one smaller item
    of another bin, or two of its items by an exchange with one smaller than both
    together.  Every step makes a fuller bin fuller and so raises the sum of
    squared fills; a bin without items is gone.  The search ends when as few bins
    are left as the total allows, or ``patience`` bins in a row can't be emptied.
    """
    least = -(-int(lengths.sum()) // capacity)
    stuck: set[int] = set()
    while np.count_nonzero(fill) > least and len(stuck) < patience:
        source = int(np.argmin(np.where((fill == 0) | np.isin(np.arange(len(fill)), list(stuck)), capacity + 1, fill)))
        while fill[source] and _step(lengths, bins, fill, capacity, source):
            pass
        if fill[source]:
            stuck.add(source)


def _step(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, capacity: int, source: int) -> bool:
    """Take the best single move or exchange out of ``source``; False if there is none."""
    own = np.flatnonzero(bins == source)
    room = np.where(fill > 0, capacity - fill, 0)
    room[source] = 0
    for item in own[np.argsort(-lengths[own])]:
        if room.max() >= lengths[item]:
            target = int(np.argmin(np.where(room >= lengths[item], room, capacity + 1)))
            _shift(lengths, bins, fill, [item], target)
            return True
    slack = room[bins]
    for pair in [(item,) for item in own] + [(a, b) for k, a in enumerate(own[:8]) for b in own[:k]]:
        size = int(lengths[list(pair)].sum())
        gain = np.where((lengths < size) & (lengths + slack >= size) & (bins != source), size - lengths, 0)
        other = int(np.argmax(gain))
        if gain[other] > 0 and fill[bins[other]] + gain[other] > fill[source]:
            target = int(bins[other])
            _shift(lengths, bins, fill, [other], source)
            _shift(lengths, bins, fill, list(pair), target)
            return True
    return False


def _shift(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, items: list[int], target: int) -> None:
    for item in items:
        fill[bins[item]] -= lengths[item]
        fill[target] += lengths[item]
        bins[item] = target


def packed_documents(spark, tables: str) -> DataFrame:
    """All documents as training sequences: which piece goes where, with a
    checksum of its ids."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_pieces(cut_documents(documents, read_vocabulary(spark)))
