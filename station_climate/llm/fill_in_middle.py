"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut at two places and written as prefix, suffix, middle (``psm``) or suffix,
prefix, middle (``spm``), each part behind its marker.

Cuts are found in the bytes of whole blocks of texts.  A sparse index holds only the
characters of several bytes: where each is and how many bytes it has beyond one.  Between
them, places in bytes and in characters differ by a constant.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from station_climate.llm.arrays import SPACES, blocks, text_buffer

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text that a task rearranges at a time.
BLOCK_BYTES = 8_000_000

COLUMNS = {
    "doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(),
    "output": pa.string(),
}
_IS_SPACE = np.isin(np.arange(256), list(SPACES))


class CharacterIndex:
    """Converts places in UTF-8 data between bytes and characters."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64))])
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        """The characters before places between characters, given in bytes."""
        return places - self.excess[np.searchsorted(self.bytes, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """The bytes before places given in characters."""
        return places + self.excess[np.searchsorted(self.characters, places)]


def word_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ends of all words with the white space before them, and the offsets of each
    text into them.  White space at the end of a text is a last word."""
    space = _IS_SPACE[data]
    last = np.zeros(len(data), bool)
    last[:-1] = ~space[:-1] & space[1:]
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    return ends, np.searchsorted(ends, offsets, side="right")


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest, ">u4")[:4].astype(np.int64).tolist()


def fill_in_middle(
    documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, unit: str = "word"
) -> DataFrame:
    """Rearrange about ``percent`` of the ``documents`` (``doc_id``, ``text``),
    ``suffix_first`` percent of these as ``spm`` and the others as ``psm``.

    The two cuts fall behind any number of a text's ``n`` units, which are words with the
    white space before them, or characters with ``unit="character"``.  They and the form
    follow from a hash of ``seed`` and ``doc_id``, so rows with one id are cut alike, as
    are all without an id.  Returns per row ``doc_id``, ``n``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The form is ``plain``, the output the text itself
    and the lengths null if the row isn't chosen, its text is null (as if empty) or empty,
    or a marker stands in the text.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unknown unit {unit!r}")

    def arrange(batches):
        for batch in batches:
            for some in blocks(batch, limit=BLOCK_BYTES, rows=10_000):
                data, offsets = text_buffer(some.column("text"))
                index = CharacterIndex(data)
                ids = some.column("doc_id").to_pylist()
                draws = np.array([_draws(doc_id, seed) for doc_id in ids], np.int64)
                if unit == "word":
                    ends, rows = word_ends(data, offsets)
                else:
                    rows = index.to_characters(offsets)
                n = np.diff(rows)
                cuts = rows[:-1, None] + np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
                if unit == "word":
                    # A cut behind no word of a text is at its start.
                    behind = np.concatenate([[0], ends])[cuts]
                    cuts = np.where(cuts == rows[:-1, None], offsets[:-1, None], behind)
                else:
                    cuts = index.to_bytes(cuts)
                chars = index.to_characters(np.column_stack([offsets[:-1], cuts]))
                out, raw = [], data.tobytes()
                for k, (start, end, (a, b)) in enumerate(zip(offsets.tolist(), offsets[1:].tolist(), cuts.tolist())):
                    text = raw[start:end]
                    marked = any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE))
                    if not text or marked or draws[k, 2] % 100 >= percent:
                        out.append((ids[k], n[k], "plain", None, None, text.decode()))
                        continue
                    prefix, middle, suffix = (part.decode() for part in (raw[start:a], raw[a:b], raw[b:end]))
                    first = draws[k, 3] % 100 < suffix_first
                    parts = (SUFFIX, suffix, PREFIX, prefix) if first else (PREFIX, prefix, SUFFIX, suffix)
                    sizes = np.diff(chars[k])
                    out.append((ids[k], n[k], "spm" if first else "psm", *sizes, "".join((*parts, MIDDLE, middle))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), COLUMNS.values())], list(COLUMNS)
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(
        arrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(parts: Column, output: Column, form: Column) -> Column:
    """The text before it was rearranged, from an ``output``, the ``parts`` between its
    markers (see ``marked_parts``) and its ``form``."""
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def marked_parts(output: Column, form: Column) -> Column:
    """What stands behind the three markers of an output, in the places 1 to 3."""
    return F.when(form != "plain", F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}"))


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents rearranged, with checksums of the outputs and of the texts that
    these are turned back into."""
    output, form = F.col("output"), F.col("form")
    rows = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet"))
    rows = rows.withColumn("parts", marked_parts(output, form))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("parts"), output, form), 256).alias("restored_sha256"),
    )
