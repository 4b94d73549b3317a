"""A document quality classifier that needs no labelled documents.

Simple heuristics vote on every document: good, bad or no opinion.  They overlap
and err, so expectation-maximisation estimates from the votes alone how often each
one is right, and with that how likely each combination of votes means a good
document.  These probabilities then train a linear scorer on hashed word shapes,
which also judges what no heuristic covers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.llm.arrays import blocks, mix, text_buffer, word_hashes

BAD, GOOD, SILENT = 0, 1, 2
#: Per heuristic: the measure is bad up to the first value, good from the second to
#: the third, and bad again from the fourth; between them the heuristic is silent.
HEURISTICS = {
    "symbols per word": (-1, 0, 0.03, 0.15),
    "share of capitals": (-1, 0, 0.1, 0.3),
    "share of repeated words": (-1, 0, 0.03, 0.1),
    "sentence ends per word": (0.01, 0.03, 0.3, 0.5),
    "share of short words": (0.08, 0.15, 1, 2),
    "share of distinct words": (0.12, 0.2, 1, 2),
}
#: The heuristics are silent on texts with fewer words.
FEW_WORDS = 10
#: Hashed features of the linear scorer.
FEATURES = 1024
#: About so many different texts, chosen evenly by their hash, train the scorer.
TRAINING_DOCUMENTS = 4000

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[[byte for byte in range(256) if chr(byte).isdigit() and byte < 128]] = ord("0")
_CLASS[65:91] = ord("A")
_CLASS[97:123] = _CLASS[128:] = ord("a")
_SYMBOL, _END, _UPPER, _LETTER = (
    np.isin(np.arange(256), list(some)) for some in (b"#$%&*+<=>@\\^_`{|}~", b".!?", range(65, 91), [*range(65, 91), *range(97, 123)])
)


def _measure(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The heuristics' measures and the hashed features of each text of a block."""
    words, starts, edges = word_hashes(data, offsets)
    count = np.diff(edges)
    row = np.repeat(np.arange(len(count)), count)
    per_word = 1 / np.maximum(count, 1)

    def total(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])

    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    # A short word starts with a letter and ends within three bytes.
    short = (np.diff(starts, append=len(data)) <= 4) & ~_SYMBOL[data[starts]]
    order = np.lexsort((words, row))
    distinct = np.ones(len(words), bool)
    distinct[1:] = (np.diff(row) > 0) | (words[order][1:] != words[order][:-1])
    measures = np.stack(
        [
            total(_SYMBOL[data]) * per_word,
            total(_UPPER[data]) / np.maximum(total(_LETTER[data]), 1),
            np.bincount(row, again, len(count)) * per_word,
            total(_END[data]) * per_word,
            np.bincount(row, short, len(count)) * per_word,
            np.bincount(row, distinct, len(count)) * per_word,
        ],
        axis=1,
    )
    # A word's shape has one sign for each run of small letters, capitals or digits.
    kinds = _CLASS[data]
    keep = np.ones(len(data), bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[starts] = True
    shapes, _, _ = word_hashes(kinds[keep], np.concatenate([[0], np.cumsum(keep)])[offsets])
    single = mix(shapes + again.astype(np.uint64))
    before = np.roll(single, 1)
    before[edges[:-1][count > 0]] = 0
    pair = mix(single * np.uint64(3) + before)
    features = np.zeros((len(count), FEATURES), np.float32)
    for values in (single, pair):
        place = row * FEATURES + (values % np.uint64(FEATURES)).astype(np.int64)
        features += np.bincount(place, minlength=features.size).reshape(features.shape)
    # Few words say little, so they weigh less than the same share of a long text.
    features = np.sqrt(features / (count + FEW_WORDS)[:, None]).astype(np.float32)
    measures[count < FEW_WORDS] = np.nan
    return measures, features


def _votes(measures: np.ndarray) -> np.ndarray:
    """The heuristics' votes as one base-3 number per text."""
    out = np.zeros(len(measures), np.int64)
    for values, (low, good, top, high) in zip(measures.T, HEURISTICS.values()):
        vote = np.where((values >= good) & (values <= top), GOOD, np.where((values <= low) | (values >= high), BAD, SILENT))
        out = out * 3 + vote
    return out


def label_votes(counts: dict[int, int], steps: int = 100) -> dict[int, float]:
    """The probability of a good document for each combination of votes.

    ``counts`` says how often each combination occurs.  Starts from the majority and
    alternates between estimating the heuristics' behaviour on good and on bad
    documents and relabelling the combinations.  Silence says nothing.
    """
    keys = np.array(sorted(counts))
    weight = np.array([counts[key] for key in keys], float)
    votes = np.stack([keys // 3**place % 3 for place in range(len(HEURISTICS))][::-1], axis=1)
    good, bad = (votes == GOOD).sum(1), (votes == BAD).sum(1)
    chance = (good + 1) / (good + 3 * bad + 2)
    for _ in range(steps):
        share = (weight @ chance + 1) / (weight.sum() + 2)
        odds = np.full(len(keys), np.log(share / (1 - share)))
        for own in votes.T:
            for vote in (BAD, GOOD):
                cast = own == vote
                right = (weight[cast] @ chance[cast] + 1) / (weight @ chance + 3)
                wrong = (weight[cast] @ (1 - chance[cast]) + 1) / (weight @ (1 - chance) + 3)
                odds[cast] += np.log(right / wrong)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(keys.tolist(), chance.tolist()))


def _train(features: np.ndarray, target: np.ndarray, steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels."""
    weight = 1 / max(len(target), 1)
    target = target.astype(np.float32)
    slope, pace, bias = np.zeros(features.shape[1], np.float32), np.zeros(features.shape[1], np.float32), 0.0
    for _ in range(steps):
        error = (1 / (1 + np.exp(-(features @ slope + np.float32(bias)))) - target) * np.float32(weight)
        pace = np.float32(0.9) * pace - 4 * (error @ features + np.float32(1e-5) * slope)
        slope, bias = slope + pace, bias - 4 * float(error.sum())
    return slope, bias


def score_quality(documents: DataFrame) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``accepted`` (quality of 0.5 or more) to every row.

    ``documents`` needs ``text``; all its other columns stay, apart from earlier ones
    of these two names.  The heuristics vote on all documents, and a bounded sample of
    about ``TRAINING_DOCUMENTS`` trains the scorer.  A text that is null or has no
    words gets 0 and isn't accepted.  An empty table gives an empty result.
    """

    def count(batches):
        for batch in batches:
            votes = [_votes(_measure(*text_buffer(block.column("text")))[0]) for block in blocks(batch)]
            keys, counts = np.unique(np.concatenate([[], *votes]).astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["votes", "n"])

    spoken = documents.where(F.col("text").rlike("[^\\s]")).select("text")
    counts = spoken.mapInArrow(count, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    chances = label_votes({row["votes"]: row["n"] for row in counts}) if counts else {}

    def learn(batches):
        for batch in batches:
            for block in blocks(batch):
                measures, features = _measure(*text_buffer(block.column("text")))
                target = [chances.get(vote, 0.5) for vote in _votes(measures).tolist()]
                rows = [features[k].tobytes() for k in range(len(features))]
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(target)], ["features", "target"])

    key = F.xxhash64("text")
    distinct = spoken.agg(F.approx_count_distinct(key)).first()[0]
    share = int(2**40 * min(1, TRAINING_DOCUMENTS / max(distinct, 1)))
    sample = spoken.where(F.pmod(key, F.lit(2**40)) < share).groupBy(key.alias("key")).agg(F.min("text").alias("text"))
    rows = sorted(sample.select("text").mapInArrow(learn, "features binary, target double").collect())
    features = np.frombuffer(b"".join(row["features"] for row in rows), np.float32).reshape(-1, FEATURES)
    slope, bias = _train(features, np.array([row["target"] for row in rows]))

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        batch, out = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"]), []
        for block in blocks(batch):
            data, offsets = text_buffer(block.column("text"))
            value = 1 / (1 + np.exp(-(_measure(data, offsets)[1] @ slope + bias)))
            out.append(np.where(np.diff(word_hashes(data, offsets)[2]) > 0, value, 0.0))
        return pd.Series(np.concatenate([[], *out]))

    return documents.withColumn("quality", score("text")).withColumn("accepted", F.col("quality") >= 0.5)


def scored_documents(spark, tables: str) -> DataFrame:
    """The quality of every document."""
    return score_quality(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")).drop("text")
