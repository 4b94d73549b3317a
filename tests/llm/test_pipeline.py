import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_one_of_near_copies


@pytest.mark.parametrize("rows", [None, 0])
def test_stages_keep_other_columns(spark, small_dir, rows):
    """All stages one after the other, over documents with columns that operators use
    themselves, and over none."""
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name in ("quality", "accepted", "removed_words", "group", "id"):
        documents = documents.withColumn(name, F.col("doc_id") * 7)
    documents = documents if rows is None else documents.limit(rows)
    columns, before = documents.columns, documents.count()
    for _, stage in STAGES[:-1]:
        documents = stage(spark, documents, small_dir).checkpoint()
        assert documents.columns == columns
        assert documents.where("quality <> 7 * doc_id or removed_words <> quality or accepted <> quality or group <> id").isEmpty()
        assert documents.count() <= before and documents.count() == documents.select("doc_id").distinct().count()
        before = documents.count()
    packed = STAGES[-1][1](spark, documents, small_dir)
    assert packed.select("doc_id").distinct().count() == before and (before > 50 or rows == 0)


def test_one_row_stays_of_repeated_and_nameless_near_copies(spark):
    """Made-up rows: repeated ones, and near copies with and without an id."""
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(60)) for name in ("river", "mill", "night", "dawn"))
    rows = [
        (1, one), (1, one), (1, one),
        (None, two), (None, two + " end"), (None, two),
        (None, three), (7, three + " end"), (5, three + " end"), (5, three),
        (8, four), (8, "another text under the same id"),
        (9, None), (9, None), (None, ""),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    out = [(row["doc_id"], (row["text"] or "")[:5]) for row in keep_one_of_near_copies(spark, documents, "").collect()]
    expected = [(1, "river"), (None, "mill0"), (5, "night"), (8, "dawn0"), (8, "anoth"), (9, ""), (9, ""), (None, "")]
    assert sorted(out, key=str) == sorted(expected, key=str)
