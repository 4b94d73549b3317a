"""Group the spellings of a word: rare words one edit away from a much more frequent one.

Two words one edit apart are found through asymmetric chunks.  The shorter word is cut
into two chunks.  One edit changes at most one of them, so the longer word holds the other
one unchanged, at most one place away.  Words are joined on such a chunk and then compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.llm.arrays import blocks, places_of_runs, text_buffer
from station_climate.session import checkpoint_root

#: Letters of the shortest word, and occurrences of the rarest, that are looked at.
SHORTEST, RAREST = 6, 5
#: How many times as frequent as a word the one must be that it is a variant of.
FACTOR = 5
#: Words that may share a chunk before what is left of them is cut again.
SHARED_BY = 500
#: Bytes of text whose words a task counts at a time.
BLOCK_BYTES = 8_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_LETTER = (np.arange(256) >= 97) & (np.arange(256) <= 122)


def count_words(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """How often each word of at least ``shortest`` letters stands in the ``text`` of
    all ``documents``: ``word``, ``n``.

    Words are the longest runs of A to Z and the letters from ``À`` to ``ÿ``, with A to Z
    in lower case.  Null and empty texts have none; repeated rows all count.
    """

    def count(batches):
        for batch in batches:
            for some in blocks(batch, limit=BLOCK_BYTES, rows=10_000):
                data, offsets = text_buffer(some.column("text"))
                data = _LOWER[data]
                accented = data == 0xC3  # followed by one byte, for the letters from À to ÿ
                inside = np.zeros(len(data) + 2, bool)
                inside[1:-1] = _IS_LETTER[data] | accented
                inside[2:-1] |= accented[:-1]
                edge = np.zeros(len(data) + 1, bool)
                edge[offsets] = True
                starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
                ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
                letters = ends - starts - np.diff(np.append(0, np.cumsum(accented))[np.column_stack([starts, ends])])[:, 0]
                starts, lengths = starts[letters >= shortest], (ends - starts)[letters >= shortest]
                words = data[places_of_runs(starts, lengths)]
                places = pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int32))
                words = pa.Array.from_buffers(pa.string(), len(starts), [None, places, pa.py_buffer(words)]).dictionary_encode()
                counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(counts, pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _cut(rows: DataFrame) -> DataFrame:
    """Two rows for each: its ``rest`` without one of two chunks, and a ``key`` of that
    chunk and all before.  ``longer`` is by how much the word is longer than those that
    it is compared with; their chunks then are where the cut falls and one place on."""
    rest, size = F.col("rest"), F.length("rest") - F.col("longer")
    half = F.floor(size / 2).cast("int")
    later = half + F.col("longer")
    parts = [
        (rest.substr(F.lit(1), half), rest.substr(half + 1, F.length(rest)), 1),
        (rest.substr(later + 1, F.length(rest)), rest.substr(F.lit(1), later), 2),
    ]
    keyed = [F.struct(F.xxhash64("key", size, F.lit(side), chunk).alias("key"), left.alias("rest")) for chunk, left, side in parts]
    return rows.select("word", "n", "longer", F.explode(F.array(*keyed)).alias("part")).select("word", "n", "longer", "part.*")


def near_words(words: DataFrame, shared_by: int = SHARED_BY) -> DataFrame:
    """All ordered pairs of ``words`` (``word``, ``n``; each once, none empty) that differ
    by one inserted, deleted or replaced letter: ``word``, ``near``, ``near_n``.

    If more than ``shared_by`` words share a chunk, they aren't compared with each other.
    What is left of them differs by one edit, too, and is cut into two chunks in turn.
    """
    checkpoint_root(words.sparkSession)
    whole = words.where("word is not null").select("word", "n", F.lit(0).alias("longer"), F.lit(0).cast("long").alias("key"), F.col("word").alias("rest"))
    shorter, longer = whole, whole.withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1))))
    found = None
    while True:
        shorter, longer = _cut(shorter), _cut(longer.where("length(rest) > longer"))
        common = shorter.where("length(rest) > 1").groupBy("key").count().where(F.col("count") > shared_by).select("key").checkpoint()
        more = not common.isEmpty()
        few = [side.join(common, "key", "left_anti") if more else side for side in (shorter, longer)]
        a = few[0].select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
        b = few[1].select("key", "longer", F.col("word").alias("b"), F.col("n").alias("b_n"))
        pairs = a.join(b, "key").where("(longer = 1 or a < b) and levenshtein(a, b, 1) = 1").select("a", "a_n", "b", "b_n")
        found = pairs if found is None else found.union(pairs)
        if not more:
            break
        shorter, longer = (side.join(common, "key", "left_semi").checkpoint() for side in (shorter, longer))
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return found.distinct().select(F.explode(both).alias("pair")).select("pair.*")


def spelling_variants(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """The form that each word is a variant of: ``word``, ``form``, ``root``, ``n``,
    ``n_near``, ``form_n``.

    ``words`` has ``word`` and ``n``, each word once.  A word's form is the most frequent
    of the words one edit away (the first in code-point order of equally frequent ones),
    if it is at least ``factor`` times as frequent as the word; ``form_n`` is its count.
    ``root`` is where following the forms ends.  ``n_near`` counts the words one edit away.
    """
    words = words.select("word", "n").where("word is not null").checkpoint()
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )
    rows = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(-F.col("best.n") >= factor * F.col("n"), F.col("best")).alias("best")
    )
    rows = rows.select("word", "n", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")).checkpoint()
    # Every step goes from a word to where its form has come, so few are needed.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    joined = rows.join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
