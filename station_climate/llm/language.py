"""Language identification: multinomial naive Bayes on hashed character n-grams."""

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Buckets that character n-grams are hashed to, and their lengths.
BUCKETS = 1 << 15
LENGTHS = (1, 2, 3, 4)
#: Characters handled at a time.
CHARACTERS = 2_000_000

LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.arange(128, dtype=np.uint32)
_FOLD[[code for code in range(128) if not chr(code).isalpha()]] = 32


def _buckets(texts: list[str]):
    """For runs of texts: their first number, the start of each one's characters and
    the buckets of the n-grams that begin at each character."""
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) < CHARACTERS):
            size += len(texts[end]) + 2
            end += 1
        some = [f" {text} " for text in texts[start:end]]
        codes = np.frombuffer("".join(some).encode("utf-32-le", "replace"), np.uint32).copy()
        plain = codes < 128
        codes[plain] = _FOLD[codes[plain]]
        edges = np.cumsum([0, *map(len, some)])[:-1]
        grams = np.zeros(len(codes), np.uint32)
        found = []
        for length in range(1, max(LENGTHS) + 1):
            grams = (grams + np.roll(codes, 1 - length)) * np.uint32(0x9E3779B1)
            if length in LENGTHS:
                found.append((grams ^ np.uint32(length << 28)) >> np.uint32(17))
        yield start, edges, found
        start = end


def train(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``documents`` (``text``, ``lang``) and the log-probability of
    each bucket in each of them.  Every row counts; rows without text or language
    don't.  Tasks send one count per bucket and language, whatever their rows."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                own = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for _, _, found in _buckets(texts.str.lower().tolist()):
                    for buckets in found:
                        own += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in totals.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": own[used]})

    rows = documents.where("text is not null and lang is not null").select("text", "lang")
    counted = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket")
    # At most one row per bucket and language.
    counts = counted.agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[pd.Categorical(counts["lang"], languages).codes, counts["bucket"]] += counts["n"].to_numpy(float)
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def predict(text: Column, languages: list[str], model: np.ndarray) -> Column:
    """A struct of ``lang_pred`` and its probability ``score``.  A text that is null or
    has no letter, and every text if no language was learned, is ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        whole = texts.fillna("").str.lower().tolist()
        known = np.array([bool(languages) and LETTER.search(one) is not None for one in whole], bool)
        sums = np.zeros((len(whole), max(len(languages), 1)))
        for start, edges, found in _buckets(whole) if languages else ():
            for number, weights in enumerate(model):
                values = sum(weights[buckets] for buckets in found)
                sums[start : start + len(edges), number] = np.add.reduceat(values, edges)
        chosen = sums.argmax(axis=1)
        score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.array([*languages, UNDETERMINED], object)
        return pd.DataFrame({"lang_pred": names[np.where(known, chosen, -1)], "score": np.where(known, score, 0.0)})

    return best(text)


def identify_languages(spark, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the
    predictions for the held-out third measure the accuracy."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    languages, model = train(documents.where(~held_out))
    out = documents.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), languages, model).alias("best"))
    return out.select("doc_id", "held_out", "best.*")
