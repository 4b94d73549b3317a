"""Remove passages that documents share, found as content-defined runs of lines.

Long lines are first folded after words that a hash chooses.  A rolling hash over the
hashes of neighbouring lines then decides where a chunk of lines ends.  The same words
are therefore cut the same way wherever they stand, also in the middle of a line and
however much is inserted before them.  Chunks that several documents hold are removed
from all but the first.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.llm.arrays import blocks, mix, text_buffer, word_hashes

#: Long lines are folded into lines of so many words, on average.
LINE_WORDS = 3
#: A run of repeated chunks with fewer words stays.
PASSAGE_WORDS = 24
#: Bits of the map that tells most chunks that don't repeat from those that do: 16 MB,
#: whatever the size of the collection.  A full map costs time and disk but no result.
MAP_BITS = 1 << 27


class Chunks(NamedTuple):
    """The chunks of some texts: hash and words of each, and where it starts and ends in
    the texts' bytes.  Those of text k are numbered from ``rows[k]`` to ``rows[k + 1]``."""

    numbers: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: bytes

    def content(self, place: int) -> bytes:
        return self.data[self.starts[place] : self.ends[place]].strip()


def cut_lines(texts: pa.Array) -> Chunks:
    """Cut every text into chunks of about three lines.  Joined, the chunks are the text;
    a text without words has none.  White space around a chunk does not count for its
    hash."""
    data, offsets = text_buffer(texts)
    words, starts, rows = word_hashes(data, offsets)
    if not len(words):
        none = np.zeros(0, np.int64)
        return Chunks(none, none, none, none, np.zeros(len(texts) + 1, np.int64), b"")
    # The last word of every line; index -1 is the last word of all.
    ends = words % np.uint64(LINE_WORDS) == 0
    ends[np.searchsorted(starts, np.flatnonzero(data == ord("\n"))) - 1] = True
    openings = np.zeros(len(words), bool)
    openings[rows[:-1][rows[:-1] < rows[1:]]] = True
    ends[np.flatnonzero(openings) - 1] = True
    last = np.flatnonzero(ends)
    first = np.append(0, last[:-1] + 1)
    lines = mix(np.add.reduceat(words, first))

    # A chunk ends where the hash of two lines is lower than at both neighbours.
    opens = openings[first]
    closes = np.roll(opens, -1)
    rolling = mix(lines * np.uint64(31) + np.where(opens, np.uint64(0), np.roll(lines, 1)))
    highest = np.uint64(2**64 - 1)
    low = rolling < np.where(opens, highest, np.roll(rolling, 1))
    low &= rolling < np.where(closes, highest, np.roll(rolling, -1))
    bounds = np.append(0, last[low | closes] + 1)

    begins = starts[bounds[:-1]]
    ends = np.append(begins[1:], 0)
    places = np.searchsorted(bounds[:-1], rows)
    cut = places[:-1] < places[1:]
    begins[places[:-1][cut]] = offsets[:-1][cut]
    ends[places[1:][cut] - 1] = offsets[1:][cut]
    raw, digest = data.tobytes(), xxhash.xxh3_64_intdigest
    numbers = [digest(raw[a:b].strip()) for a, b in zip(begins.tolist(), ends.tolist())]
    return Chunks(np.array(numbers, np.uint64).view(np.int64), np.diff(bounds), begins, ends, places, raw)


def line_chunks(texts: pa.Array) -> Iterator[list[tuple[int, int, bytes]]]:
    """Hash, words and bytes of the chunks of each text."""
    cut = cut_lines(texts)
    columns = [column.tolist() for column in (cut.numbers, cut.words, cut.starts, cut.ends)]
    chunks = [(number, words, cut.data[a:b]) for number, words, a, b in zip(*columns)]
    rows = cut.rows.tolist()
    yield from (chunks[a:b] for a, b in zip(rows, rows[1:]))


def _chunk_rows(documents: DataFrame, content: bool = False, among: Broadcast | None = None) -> DataFrame:
    """One row for every chunk of every document, with its bytes if ``content``, and only
    for those that the map ``among`` holds, if given."""

    def cut(batches):
        for batch in batches:
            for some in blocks(batch):
                chunks = cut_lines(some.column("text"))
                held = np.arange(len(chunks.numbers))
                if among is not None:
                    places = chunks.numbers % MAP_BITS
                    held = np.flatnonzero(among.value[places >> 3] >> (places & 7).astype(np.uint8) & 1)
                ids = np.repeat(some.column("id").to_numpy(), np.diff(chunks.rows))[held]
                columns = [pa.array(ids), pa.array(chunks.numbers[held])]
                if content:
                    columns.append(pa.array(map(chunks.content, held.tolist()), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["id", "chunk", "content"][: len(columns)])

    rows = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return rows.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(
        cut, "id long, chunk long" + ", content binary" * content
    )


def _chunk_map(chunks: DataFrame) -> Broadcast:
    """A map of fixed size with a bit set for every one of the ``chunks``."""
    place = F.pmod("chunk", F.lit(MAP_BITS)) + 1  # bits and parts are counted from 1
    parts = chunks.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    whole = np.zeros(MAP_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        whole[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return chunks.sparkSession.sparkContext.broadcast(whole)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Take passages that already stand elsewhere out of the texts.

    ``documents`` needs ``doc_id`` and ``text``; its other columns and all rows
    stay, and ``removed_words`` is added.  A chunk counts as repeated when it stands
    more than once, compared by its bytes; its first place in the document with the
    smallest ``doc_id`` keeps it.  Neighbouring repeated chunks form a passage, which
    goes if it has at least ``PASSAGE_WORDS`` words, so short common lines stay.

    The later copies of a whole document end up with an empty text.  Rows with the
    same ``doc_id`` are one document, rows with a null ``doc_id`` or text stay as they
    are, and an empty table gives an empty result.
    """
    # Hashes alone tell which chunks may repeat, so that only their bytes are compared.
    places = _chunk_rows(documents).groupBy("chunk").agg(F.count("*").alias("places"))
    among = _chunk_map(places.where("places > 1"))
    # Equal bytes are one group; a hash that two different chunks share removes nothing.
    chunks = _chunk_rows(documents, True, among).groupBy("chunk", "content").agg(
        F.count("*").alias("places"), F.min("id").alias("keeper")
    )
    repeated = (
        chunks.groupBy("chunk")
        .agg(F.count("*").alias("contents"), F.max("places").alias("places"), F.min("keeper").alias("keeper"))
        .where("contents = 1 and places > 1")
    )
    found = _chunk_rows(documents, among=among).join(repeated, "chunk")
    marks = found.groupBy(F.col("id").alias("__id")).agg(
        F.collect_set(F.when(F.col("id") != F.col("keeper"), F.col("chunk"))).alias("__elsewhere"),
        F.collect_set(F.when(F.col("id") == F.col("keeper"), F.col("chunk"))).alias("__here"),
    )

    @F.arrow_udf("text string, removed_words long")
    def strip(text: pa.Array, elsewhere: pa.Array, here: pa.Array) -> pa.Array:
        return pa.concat_arrays([_strip_texts(*some.columns) for some in blocks(pa.record_batch([text, elsewhere, here], ["text", "elsewhere", "here"]))])

    joined = documents.join(marks, documents["doc_id"].cast("long") == marks["__id"], "left")
    done = joined.withColumn("__done", strip("text", "__elsewhere", "__here"))
    return done.select(
        *[F.col("__done.text").alias("text") if name == "text" else documents[name] for name in documents.columns if name != "removed_words"],
        F.col("__done.removed_words").alias("removed_words"),
    )


def _strip_texts(texts: pa.Array, elsewhere: pa.Array, here: pa.Array) -> pa.Array:
    """Text and number of removed words of each document; those without repeated chunks
    stay in Arrow's buffers."""
    marked = elsewhere.is_valid()
    sets = (map(set, column.filter(marked).to_pylist()) for column in (elsewhere, here))
    done = [_strip(*row) for row in zip(line_chunks(texts.filter(marked)), *sets)]
    stripped = pa.array([text for text, _ in done], texts.type)
    removed = pa.array([words for _, words in done], pa.int64())
    none = pa.array(np.zeros(len(texts), np.int64))
    columns = [pc.replace_with_mask(texts, marked, stripped), pc.replace_with_mask(none, marked, removed)]
    return pa.StructArray.from_arrays(columns, ["text", "removed_words"])


def _strip(chunks: list[tuple[int, int, bytes]], elsewhere: set[int], here: set[int]) -> tuple[str, int]:
    """The text of ``chunks`` without its repeated passages, and the number of words
    taken out."""
    kept, run, run_words, removed, seen = [], [], 0, 0, set()
    for number, words, chunk in [*chunks, (None, 0, b"")]:
        if number in elsewhere or number in seen:
            run.append(chunk)
            run_words += words
            continue
        if run_words >= PASSAGE_WORDS:
            removed += run_words
        else:
            kept += run
        run, run_words = [], 0
        kept.append(chunk)
        if number in here:
            seen.add(number)
    return b"".join(kept).decode(), removed


def deduplicated_documents(spark, tables: str) -> DataFrame:
    """All documents without the passages that an earlier one holds."""
    return remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
