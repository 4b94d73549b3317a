"""Toxicity scores from a weighted lexicon that sees through disguised spelling.

Letters that look alike, and digits and signs used as letters, are folded into one
before matching.  The lexicon holds the beginnings of words that labelled toxic
documents have and others don't, each with a weight.  An Aho-Corasick automaton finds
all of them in one pass, leaves out those inside an exception phrase, and their joint
weight is normalised by the length of the text.
"""

import functools
import re
import unicodedata
from collections import Counter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from station_climate.session import checkpoint_root

#: Characters that stand for the letter they resemble.
LOOKALIKES = {
    "a": "4@àáâãäåаα", "b": "8вβ", "c": "çсϲ", "e": "3èéêëеεё", "h": "нһ", "i": "1!|líìîïіιӏ", "k": "кκ", "m": "м",
    "n": "ñηп", "o": "0òóôõöоοø", "p": "рρ", "s": "5$ѕ", "t": "7тτ", "u": "ùúûüυ", "v": "ν", "x": "хχ", "y": "ýÿуγ",
}
#: Harmless phrases around words that are insults on their own.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "the trash out", "clown fish", "class clown", "pond scum")
#: Labelled documents that the lexicon is learned from, about.
TRAINING_DOCUMENTS = 20_000
#: Lengths of word beginnings that may enter the lexicon; other words count whole.
SHORTEST, LONGEST = 4, 10
#: The evidence (a log-likelihood ratio) that each entry needs.
EVIDENCE = 18.0
#: How many times as large its share of toxic documents must be as that of others.
FACTOR = 8.0

FOLD = {code: " " for code in range(128) if not chr(code).isalpha()}
FOLD |= {code: " " for code in range(128, 0x10000) if unicodedata.category(chr(code))[0] in "PZ"}
FOLD |= {ord(char): letter for letter, chars in LOOKALIKES.items() for char in chars}
#: Exclamation marks that end a word are no letters.
EXCLAIMED = re.compile(r"!+(?![\w@$|])")


def fold(text: str) -> str:
    """Lower-case text with look-alikes folded and punctuation as spaces."""
    return f" {EXCLAIMED.sub(' ', text.lower()).translate(FOLD)} "


def _beginnings(text: str) -> set[str]:
    """What may enter the lexicon; the space behind a whole word ends it."""
    words = set(fold(text).split())
    whole = {f"{word} " for word in words if not SHORTEST <= len(word) <= LONGEST}
    return whole | {word[:size] for word in words for size in range(SHORTEST, min(len(word), LONGEST) + 1)}


@functools.lru_cache(maxsize=2)
def _automaton(lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    found = ahocorasick.Automaton()
    for beginning, weight in lexicon:
        found.add_word(f" {beginning}", (len(beginning), weight))
    for phrase in exceptions:
        found.add_word(folded := fold(phrase), (len(folded), None))
    found.make_automaton()
    return found


def lexicon_density(text: str, lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...] = EXCEPTIONS) -> float:
    """The weights of all lexicon words in a text, normalised by its length.

    They add up as squares, so that an insult tells nearly as much alone as among the
    harmless words that came with it in the training documents.
    """
    folded = fold(text)
    if not lexicon:
        return 0.0
    hits, spared = [], []
    for end, (size, weight) in _automaton(lexicon, exceptions).iter(folded):
        (spared if weight is None else hits).append((end - size + 1, end, weight))
    total = sum(w * w for start, end, w in hits if not any(a <= start and end <= b for a, b, _ in spared))
    return np.sqrt(total) / np.log2(8 + folded.count(" "))


def learn(documents: DataFrame, labels: DataFrame) -> tuple[tuple[tuple[str, float], ...], float, float]:
    """Learn the lexicon and how its density turns into a probability.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``; of
    several labels the highest counts, and null ones don't.  About
    ``TRAINING_DOCUMENTS`` labels are used, chosen by a hash of their id.
    """
    checkpoint_root(documents.sparkSession)
    labels = labels.where("doc_id is not null and toxic is not null")
    share = int(2**20 * min(1, TRAINING_DOCUMENTS / max(labels.count(), 1)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < share).limit(2 * TRAINING_DOCUMENTS)
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rows = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Copies would make the words of one text look telling.
    rows = rows.groupBy("text").agg(F.max("toxic").alias("toxic")).checkpoint()

    def count(batches):
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label == 1 else clean).update(_beginnings(text))
            found = list(toxic.keys() | clean.keys())
            yield pd.DataFrame({"entry": found, "a": [toxic[one] for one in found], "b": [clean[one] for one in found]})

    totals = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    telling = []
    if bad and good:
        counts = rows.mapInPandas(count, "entry string, a long, b long").groupBy("entry").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        a, b, share = F.col("a"), F.col("b"), bad / (bad + good)
        surplus = a * F.log(a / ((a + b) * share)) + F.when(b > 0, b * F.log(b / ((a + b) * (1 - share)))).otherwise(0.0)
        telling = counts.where((a / bad > FACTOR * (b + 0.5) / good) & (2 * surplus >= EVIDENCE)).collect()
    lexicon: dict[str, float] = {}
    for entry, a, b in sorted(telling, key=lambda row: len(row["entry"])):
        # The shortest telling beginning stands for all words that share it.
        if not any(entry[:size] in lexicon for size in range(SHORTEST, len(entry))):
            weight = np.log((a + 0.5) / (bad + 1)) - np.log((b + 0.5) / (good + 1))
            lexicon[entry] = round(float(weight), 3)
    entries = tuple(sorted(lexicon.items()))

    @F.pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: lexicon_density(text, entries)).astype(float)

    seen = rows.select(density("text").alias("x"), "toxic").toPandas()
    return entries, *_calibrate(seen["x"].to_numpy(float), seen["toxic"].to_numpy(float))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the density by Newton steps."""
    data, beta = np.stack([np.ones(len(x)), x], axis=1), np.array([-2.0, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-data @ beta))
        slope = data.T @ (y - p) - 0.01 * beta
        beta = beta + np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + 0.01 * np.eye(2), slope)
    return float(beta[0]), float(max(beta[1], 0))


def toxicity(text: Column, model: tuple[tuple[tuple[str, float], ...], float, float]) -> Column:
    """The probability that a text is toxic; null and empty texts have no match and
    get the probability of texts without one."""
    entries, base, slope = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = texts.fillna("").map(lambda one: lexicon_density(one, entries)).to_numpy(float)
        return pd.Series(1 / (1 + np.exp(-np.clip(base + slope * x, -700, 700))))

    return score(text)


def toxic_documents(spark, tables: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    documents, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = learn(documents, labels.where(~held_out))
    out = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
