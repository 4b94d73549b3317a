"""Token ids of documents in files of framed records.

A record is framed as tensor records are: its length in 8 bytes, the masked CRC-32C of
that length, the ids, and the masked CRC-32C of the ids.  Beside each file lies an index
that says where every record is and which document it holds, so that records can be read
in any order.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from station_climate.llm.arrays import blocks
from station_climate.llm.checksums import masked_crc32c
from station_climate.llm.token_files import open_storage
from station_climate.llm.tokens import read_vocabulary, tokenizer
from station_climate.session import checkpoint_root, scratch_path
from station_climate.sources.tables import split_sized_partitions

DEFAULT_FILE = "byte_bpe_50k.json"
#: Bytes of text that a task encodes, and bytes of records that it reads, at a time.
BLOCK_BYTES = 8_000_000
#: An index entry: where the ids start, how many they are, and the document's id, if any.
ENTRY = np.dtype([("offset", "<i8"), ("tokens", "<i8"), ("doc_id", "<i8"), ("has_id", "<i8")])
HEADER, FOOTER = 12, 4

FILES = "part int, path string, width int, documents long, tokens long"


def write_token_records(
    documents: DataFrame, folder: str, vocabulary: str, separator: int = 0, partitions: int | None = None
) -> DataFrame:
    """Write the token ids of ``documents`` (``doc_id``, ``text``) in ascending order of
    ``doc_id`` to ``partitions`` files, and return one row per file.

    A document is its ids and the ``separator`` id, written in two bytes each if the
    vocabulary's ids fit, else in four (``width``).  A null or empty text is the separator
    alone.  Rows without a ``doc_id`` come first; rows that share one follow each other in
    an order that their texts fix, and may lie in several files.  Each attempt of a task
    writes files of its own, and only those named here are complete.
    """
    checkpoint_root(documents.sparkSession)
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spread = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)

    def write(batches):
        encoder = tokenizer(vocabulary)
        width = 2 if max(len(encoder.covered) - 1, separator) < 1 << 16 else 4
        end = separator.to_bytes(width, "little")
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        path = f"{folder}/{part:06d}-{attempt}.records"
        system, name = open_storage(path)
        system.create_dir(name.rsplit("/", 1)[0])
        documents = tokens = place = 0
        with system.open_output_stream(name) as file, system.open_output_stream(name + ".index") as index:
            for batch in batches:
                for some in blocks(batch, limit=BLOCK_BYTES, rows=10_000):
                    texts = some.column("text").fill_null("").to_pylist()
                    records = [np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes() + end for ids in encoder.encode(texts)]
                    sizes = np.array([len(record) for record in records], "<u8")
                    heads = [size.tobytes() for size in sizes]
                    frames = zip(heads, masked_crc32c(heads), records, masked_crc32c(records))
                    file.write(b"".join([part for a, b, c, d in frames for part in (a, b.tobytes(), c, d.tobytes())]))
                    entries = np.zeros(len(records), ENTRY)
                    ends = place + np.cumsum(sizes.astype(np.int64) + HEADER + FOOTER)
                    entries["tokens"] = sizes // width
                    entries["offset"] = ends - FOOTER - sizes.astype(np.int64)
                    entries["doc_id"] = some.column("doc_id").fill_null(0).to_numpy()
                    entries["has_id"] = some.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
                    index.write(entries.tobytes())
                    documents, tokens, place = documents + len(records), tokens + int(entries["tokens"].sum()), int(ends[-1])
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "path": path, "width": width, "documents": documents, "tokens": tokens}],
            pa.schema([("part", pa.int32()), ("path", pa.string()), ("width", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]),
        )

    return spread.sortWithinPartitions(*order).mapInArrow(write, FILES).checkpoint()


def read_records(path: str, width: int, seed: int | None = None):
    """Yield the records of a file in blocks: their numbers in the file, their index
    entries and their ids.

    They come in file order, or, with a ``seed``, in a random order that it fixes.
    Raises ``ValueError`` for a record whose length or checksums don't fit.
    """
    system, name = open_storage(path)
    with system.open_input_file(name + ".index") as file:
        index = np.frombuffer(file.read(), ENTRY)
    order = np.arange(len(index)) if seed is None else np.random.default_rng(seed).permutation(len(index))
    sizes = index["tokens"] * width
    block = np.cumsum(sizes[order]) // BLOCK_BYTES
    with system.open_input_file(name) as file:
        for numbers in np.split(order, np.flatnonzero(np.diff(block)) + 1) if len(order) else ():
            # Records that lie side by side are read at once.
            frames = []
            for run in np.split(numbers, np.flatnonzero(np.diff(numbers) != 1) + 1):
                first = int(index["offset"][run[0]]) - HEADER
                data = file.read_at(int(index["offset"][run[-1]] + sizes[run[-1]]) + FOOTER - first, first)
                places = (index["offset"][run] - HEADER - first).tolist()
                frames += [data[a : a + HEADER + size + FOOTER] for a, size in zip(places, sizes[run].tolist())]
            heads, bodies = [frame[:8] for frame in frames], [frame[HEADER:-FOOTER] for frame in frames]
            stored = np.frombuffer(b"".join([frame[8:HEADER] + frame[-FOOTER:] for frame in frames]), "<u4").reshape(-1, 2)
            right = (stored[:, 0] == masked_crc32c(heads)) & (stored[:, 1] == masked_crc32c(bodies))
            right &= np.frombuffer(b"".join(heads), "<u8") == sizes[numbers]
            if not right.all():
                raise ValueError(f"damaged record {numbers[~right][0]} in {path}")
            yield numbers, index[numbers], [np.frombuffer(body, f"<u{width}") for body in bodies]


def _ids(entries: np.ndarray) -> pa.Array:
    return pa.array(entries["doc_id"], mask=entries["has_id"] == 0)


def read_token_records(files: DataFrame, seed: int | None = None) -> DataFrame:
    """The documents of token files with their ``ids``: ``part``, ``number`` in the file,
    ``doc_id`` and ``ids``.  With a ``seed``, each file is read in a random order."""

    def read(batches):
        for batch in batches:
            for part, path, width in zip(*(batch.column(name).to_pylist() for name in ("part", "path", "width"))):
                for numbers, entries, ids in read_records(path, width, None if seed is None else seed + part):
                    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    arrays = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                    parts = pa.array(np.full(len(ids), part, np.int32))
                    yield pa.RecordBatch.from_arrays([parts, pa.array(numbers), _ids(entries), arrays], ["part", "number", "doc_id", "ids"])

    return files.mapInArrow(read, "part int, number long, doc_id long, ids array<int>")


def summarize_token_records(files: DataFrame) -> DataFrame:
    """Per document of token files: ``doc_id``, ``start`` (the tokens of all documents
    before it, in this file and those before), ``n_tokens`` and ``ids_crc32``, the CRC-32
    of its ids as little-endian 32-bit numbers."""

    def read(batches):
        for batch in batches:
            for part, path, width in zip(*(batch.column(name).to_pylist() for name in ("part", "path", "width"))):
                before = 0
                for _, entries, ids in read_records(path, width):
                    tokens = entries["tokens"]
                    crcs = [zlib.crc32(own.astype("<u4").tobytes()) for own in ids]
                    columns = [
                        pa.array(np.full(len(ids), part, np.int32)), _ids(entries),
                        pa.array(before + np.cumsum(tokens) - tokens), pa.array(tokens), pa.array(crcs, pa.int64()),
                    ]
                    before += int(tokens.sum())
                    yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "place", "n_tokens", "ids_crc32"])

    rows = files.mapInArrow(read, "part int, doc_id long, place long, n_tokens long, ids_crc32 long")
    # One row per file, so this order is a small one.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    return rows.join(starts, "part").select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def documents_in_token_records(spark: SparkSession, tables: str, vocabulary_file: str | None = None) -> DataFrame:
    """All documents written as token records and read back: where each one's ids are
    and their checksum."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    vocabulary = read_vocabulary(spark, vocabulary_file, DEFAULT_FILE)
    folder = scratch_path(spark, "token-records")
    files = write_token_records(documents, folder, vocabulary, partitions=split_sized_partitions(documents))
    return summarize_token_records(files)
