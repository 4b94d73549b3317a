"""Count the tokens of each document in flat token files.

Such a file is token ids of a fixed width, one document after the other, each ended by
a separator id, with no index.  Blocks of all files are searched for separators in
parallel.  What a block can't know, the number of documents before it and the length of
a document that began earlier, is a prefix sum over one small row per block.
"""

import numpy as np
import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from station_climate.session import checkpoint_root

#: Tokens that are read and searched at a time.
BLOCK_TOKENS = 4_000_000

BLOCK = "path string, block long, ends long, head long, tail long, inner array<long>"


def open_storage(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes them, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def count_document_tokens(files: DataFrame, separator: int, width: int = 2, block: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: ``path``, its number in the file (``document``, from 0)
    and its ``tokens`` without the separator.

    ``files`` has ``path`` and ``bytes``, one row per file of little-endian ids of
    ``width`` bytes.  Separators in a row are documents without tokens.  Tokens after
    the last separator are a document, too; an empty file has none.  Repeated paths are
    read once, and rows with a null path are ignored.
    """
    checkpoint_root(files.sparkSession)
    step = block * width
    starts = F.sequence(F.lit(0).cast("long"), (F.col("bytes") - 1).cast("long"), F.lit(step).cast("long"))
    places = files.where("path is not null and bytes > 0").groupBy("path").agg(F.max("bytes").alias("bytes"))
    places = places.select("path", F.explode(starts).alias("start"))

    def search(batches):
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                system, name = open_storage(path)
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(step, start), f"<u{width}")
                ends = np.flatnonzero(ids == separator)
                if len(ends):
                    row = (path, start // step, len(ends), ends[0], len(ids) - 1 - ends[-1], np.diff(ends) - 1)
                else:
                    row = (path, start // step, 0, 0, len(ids), np.zeros(0, np.int64))
                yield pd.DataFrame([row], columns=["path", "block", "ends", "head", "tail", "inner"])

    spread = places.repartition("path", "start")
    found = spread.mapInPandas(search, BLOCK).checkpoint()

    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select("path", "block", "ends", "tail")
    scan = scan.withColumns(
        {
            "first": F.coalesce(F.sum("ends").over(before), F.lit(0)),
            "sum": F.coalesce(F.sum("tail").over(before), F.lit(0)),
            "next": F.lead("block").over(order),
        }
    )
    # Tokens since the last separator: what has been summed since the block that held it.
    scan = scan.withColumn("open", F.col("sum") - F.coalesce(F.max(F.when(F.col("ends") > 0, F.col("sum"))).over(before), F.lit(0)))
    joined = found.join(scan.select("path", "block", "first", "open"), ["path", "block"])
    whole = F.concat(F.array(F.col("open") + F.col("head")), "inner")
    done = joined.where("ends > 0").select("path", "first", F.posexplode(whole).alias("place", "tokens"))
    done = done.select("path", (F.col("first") + F.col("place")).alias("document"), "tokens")
    left = F.col("tail") + F.when(F.col("ends") > 0, 0).otherwise(F.col("open"))
    last = scan.where("next is null").select("path", (F.col("first") + F.col("ends")).alias("document"), left.alias("tokens"))
    return done.union(last.where("tokens > 0"))
