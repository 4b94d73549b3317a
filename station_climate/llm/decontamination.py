"""Find documents that hold benchmark passages, in whatever order.

Greedy string tiling covers a benchmark item with passages of a document: the
longest common run of words that is still free in both is marked again and again
until no run of the minimum length is left.  As the tiles may stand anywhere, an
item whose sentences were reordered is covered as well as a plain copy.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.llm.arrays import blocks, mix, places_of_runs, run_hashes, text_buffer, word_hashes

#: Shortest run of words that counts as copied.
TILE_WORDS = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.5
#: Benchmark text that is held against the documents at a time.
BLOCK_BYTES = 16_000_000

#: Stand in a document and in an item where no run may go on.
_DOCUMENT_BREAK, _ITEM_BREAK = mix(np.arange(1, 3, dtype=np.uint64))

OVERLAP = "doc_id long, item_id long, covered_words int, item_words int"


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, tile: int = TILE_WORDS
) -> DataFrame:
    """The documents that hold at least ``coverage`` of a benchmark item.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  Words are runs of letters and digits, A-Z lower-cased.  Returns one row
    per document and item: ``doc_id, item_id, covered_words, item_words``.  Items
    shorter than ``tile`` words count only as a whole; null and wordless texts match
    nothing.  Repeated documents give repeated rows, and a null ``doc_id`` is kept.
    Memory grows with the length of a text, however often it repeats itself.

    The benchmark is a query set: it goes to the tasks in blocks of bounded size,
    each of which is held against all documents in one pass without a shuffle.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    found, block, size = [], [], 0
    for row in items.toLocalIterator():
        block.append(row)
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            found.append(_block_overlaps(documents, block, coverage, tile))
            block, size = [], 0
    found.append(_block_overlaps(documents, block, coverage, tile))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def _block_overlaps(documents: DataFrame, items: list, coverage: float, tile: int) -> DataFrame:
    words, _, rows = word_hashes(*text_buffer(pa.array([row["text"] for row in items], pa.string())), letters_only=True)
    ids = [row["item_id"] for row in items]
    texts = [words[a:b] for a, b in zip(rows[:-1], rows[1:])]
    # Seeds by length: a run of words, the item and the place it stands at.
    seeds = {}
    for length in sorted({min(tile, len(own)) for own in texts if len(own)}):
        own = [(run_hashes(text, length), item) for item, text in enumerate(texts) if min(tile, len(text)) == length]
        runs = np.concatenate([run for run, _ in own])
        owner = np.concatenate([np.full(len(run), item) for run, item in own])
        place = np.concatenate([np.arange(len(run)) for run, _ in own])
        order = np.argsort(runs, kind="stable")
        seeds[length] = runs[order], owner[order], place[order]
    shared = documents.sparkSession.sparkContext.broadcast((ids, texts, seeds))

    def scan(batches):
        ids, texts, seeds = shared.value
        for batch in batches:
            rows = []
            for block in blocks(batch):
                words, _, edges = word_hashes(*text_buffer(block.column("text")), letters_only=True)
                for length, known in seeds.items():
                    runs, own = known[0], run_hashes(words, length)
                    low = np.searchsorted(runs, own)
                    hits = np.flatnonzero(runs[np.minimum(low, len(runs) - 1)] == own)
                    row = np.searchsorted(edges, hits, side="right") - 1
                    inside = hits + length <= edges[row + 1]
                    hits, row = hits[inside], row[inside]
                    for number in np.unique(row):
                        at = hits[row == number] - edges[number]
                        text = words[edges[number] : edges[number + 1]]
                        doc_id = block.column("doc_id")[int(number)].as_py()
                        for item, covered in _covered_items(text, at, length, texts, known, coverage):
                            rows.append((doc_id, ids[item], covered, len(texts[item])))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, [pa.int64(), pa.int64(), pa.int32(), pa.int32()])],
                ["doc_id", "item_id", "covered_words", "item_words"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, OVERLAP)


def _covered_items(document: np.ndarray, at: np.ndarray, length: int, texts: list, known: tuple, coverage: float):
    """Items of which greedy tiles cover at least ``coverage``, and the words covered.
    ``at`` lists the document's places with a seed."""
    runs, owner, place = known
    own = run_hashes(document, length)[at]
    seeds = np.unique(own)
    low = np.searchsorted(runs, seeds)
    there = places_of_runs(low, np.searchsorted(runs, seeds, side="right") - low)
    there = there[np.lexsort((place[there], owner[there]))]
    for mine in np.split(there, np.flatnonzero(np.diff(owner[there])) + 1):
        item = int(owner[mine[0]])
        # Tiles lie within the words that seeds cover.
        least = coverage * len(texts[item])
        if length + np.minimum(np.diff(place[mine]), length).sum() < least:
            continue
        covered = greedy_tiles(_stretches(document, at[np.isin(own, runs[mine])], length), texts[item], length)
        if covered >= least:
            yield item, covered


def _stretches(document: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The words of the runs of ``length`` words that start at ``at``, with a break
    wherever words between them are left out."""
    depth = np.bincount(at, minlength=len(document) + 1) - np.bincount(at + length, minlength=len(document) + 1)
    kept = np.flatnonzero(np.cumsum(depth))
    return np.insert(document[kept], np.flatnonzero(np.diff(kept) > 1) + 1, _DOCUMENT_BREAK)


def greedy_tiles(document: np.ndarray, item: np.ndarray, length: int) -> int:
    """Words of an item covered by greedy tiles: the longest run that is free in both
    texts is marked until none of at least ``length`` words is left."""
    document, item, covered = document.copy(), item.copy(), 0
    while True:
        size, x, y = longest_common_run(document, item)
        if size < length:
            return covered
        document[x : x + size] = _DOCUMENT_BREAK
        item[y : y + size] = _ITEM_BREAK
        covered += size


def longest_common_run(one: np.ndarray, other: np.ndarray) -> tuple[int, int, int]:
    """The length of the longest run of words in both texts and where it starts in each.

    Hashes of runs of 1, 2, 4 ... words are made from each other until none is shared;
    the longest shared one is then extended by ever smaller steps."""

    def joined(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
        second = second[size:]
        return mix(first[: len(second)] * np.uint64(3) + second)

    size, best, steps = 0, (one, other), []
    step, runs = 1, (one, other)
    while np.isin(*runs).any():
        size, best = step, runs
        steps.append((step, runs))
        runs, step = tuple(joined(run, run, step) for run in runs), 2 * step
    if not size:
        return 0, 0, 0
    for step, runs in reversed(steps[:-1]):
        longer = tuple(joined(first, second, size) for first, second in zip(best, runs))
        if np.isin(*longer).any():
            size, best = size + step, longer
    x = int(np.flatnonzero(np.isin(*best))[0])
    return size, x, int(np.flatnonzero(best[1] == best[0][x])[0])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item.  Rows
    without a ``doc_id`` can't be named by a match and stay."""
    return documents.join(benchmark_overlaps(documents, benchmark), "doc_id", "left_anti").select(*documents.columns)


def contaminated_documents(spark, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share it covers."""
    documents, benchmark = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_overlaps(documents, benchmark).withColumn("coverage", F.col("covered_words") / F.col("item_words"))
