import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from station_climate.llm.fill_in_middle import CharacterIndex, fill_in_middle, marked_parts, restored_text

WORD = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def rearranged(doc_id, text, unit):
    """The same, one character at a time."""
    text = text or ""
    units = WORD.findall(text) if unit == "word" else list(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, chosen, order = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
        return len(units), "plain", None, None, text
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts(spark, odd_documents):
    made = [
        (k, text)
        for k, text in enumerate(
            ["одна строка", "a", " ", "ab  cd ", "中文 🎈 text\n\n", "with <M> inside", "<S", "<P", "x<", "é" * 50, "🎈é a" * 9] * 12, 100
        )
    ]
    return odd_documents.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))


@pytest.mark.parametrize("unit", ["word", "character"])
def test_equals_cutting_characters(texts, unit):
    got = fill_in_middle(texts, unit=unit).collect()
    want = [(row.doc_id, *rearranged(row.doc_id, row.text, unit)) for row in texts.collect()]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert {row.form for row in got} == {"plain", "psm", "spm"}


def test_outputs_turn_back_into_the_texts(texts):
    output, form = F.col("output"), F.col("form")
    rows = fill_in_middle(texts, percent=100, suffix_first=50).withColumn("parts", marked_parts(output, form))
    back = rows.select("doc_id", restored_text(F.col("parts"), output, form).alias("text"))
    want = texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assert back.exceptAll(want).isEmpty() and want.exceptAll(back).isEmpty()


def test_places_convert_both_ways():
    text = "aé中🎈b" * 3 + "plain"
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    places = np.array([len(text[:k].encode()) for k in characters])
    assert index.to_bytes(characters).tolist() == places.tolist()
    assert index.to_characters(places).tolist() == characters.tolist()


def test_no_documents_and_unknown_units(no_documents):
    assert fill_in_middle(no_documents).isEmpty()
    with pytest.raises(ValueError):
        fill_in_middle(no_documents, unit="line")
