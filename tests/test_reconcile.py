"""Row numbering and table diffs."""

import pytest
from pyspark.sql import functions as F

from station_climate.operators import reconcile
from station_climate.sources.tables import read_table

SCHEMA = "k string, v double, n int"


def test_row_index_is_dense_and_partition_independent(spark, small_dir):
    obs = read_table(spark, small_dir, "monthly_obs")
    results = []
    for parts in (1, 3, 16):
        indexed = reconcile.with_row_index(obs, obs.columns, partitions=parts)
        rows = indexed.orderBy("row_index").collect()
        assert [r.row_index for r in rows] == list(range(obs.count()))
        results.append([tuple(r)[1:] for r in rows])
    assert results[0] == results[1] == results[2]


def test_row_index_splits_a_run_of_identical_rows(spark):
    # One row repeated many times plus a few others: the repeats may not all sit in one partition.
    rows = [("same", 1.0, 1)] * 500 + [("a", 0.0, 0), ("z", 9.0, 9)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    indexed = reconcile.with_row_index(df, ["k", "v", "n"], partitions=4)
    sizes = indexed.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 500
    got = [tuple(r) for r in indexed.orderBy("row_index").collect()]
    assert got[0] == (0, "a", 0.0, 0) and got[-1] == (501, "z", 9.0, 9)
    assert {r[1] for r in got[1:-1]} == {"same"}


def test_diff_finds_seeded_differences(spark):
    left = spark.createDataFrame([("a", 1.0, 1), ("b", None, 2), ("c", 3.0, 3), ("d", 4.0, 4)], SCHEMA)
    right = spark.createDataFrame([("a", 1.0, 1), ("b", None, 5), ("c", 3.5, None)], SCHEMA)
    out = reconcile.diff_tables(left, right, ["k"], ["k"]).collect()
    assert [tuple(r) for r in out] == [
        (1, "n", "2", "5", "changed"),
        (2, "v", "3.0", "3.5", "changed"),
        (2, "n", "3", None, "changed"),
        (3, "k", "d", None, "left_only"),
        (3, "v", "4.0", None, "left_only"),
        (3, "n", "4", None, "left_only"),
    ]


def test_diff_rejects_different_widths(spark):
    left = spark.createDataFrame([("a", 1.0, 1)], SCHEMA)
    with pytest.raises(ValueError):
        reconcile.diff_tables(left, left.drop("n"))


def test_release_diff_kinds(spark):
    schema = (
        "station string, year int, month int, tmax_c double, tmin_c double, "
        "af_days int, rain_mm double, sun_hours double"
    )
    new = spark.createDataFrame(
        [("a", 2000, 1, 1.0, 0.0, 1, 5.0, None), ("a", 2000, 2, 1.0, 0.0, 1, 5.0, 1.0),
         ("a", 2000, 3, 1.0, 0.0, 1, 5.0, 1.0), ("a", 2000, 3, 1.0, 0.0, 1, 5.0, 1.0),
         ("a", None, None, None, None, None, None, None)],
        schema,
    )
    old = spark.createDataFrame(
        [("a", 2000, 1, 2.0, 0.0, 1, 6.0, None), ("a", 2000, 3, 1.0, 0.0, 1, 5.0, 1.0),
         ("a", 2000, 4, 1.0, 0.0, 1, 5.0, 1.0), ("a", None, None, None, None, None, None, None)],
        schema,
    )
    got = {(r.month): (r.n_new, r.n_old, r.kind, r.changed_columns) for r in reconcile.diff_releases_by_key(new, old).collect()}
    assert got == {
        1: (1, 1, "changed", ["tmax_c", "rain_mm"]),
        2: (1, 0, "added", None),
        3: (2, 1, "changed", None),
        4: (0, 1, "removed", None),
    }


def test_diff_sorts_rows_before_they_become_cells(spark, capsys):
    left = spark.createDataFrame([(0, "a", 1), (1, "b", 2)], "row_index long, name string, n int")
    right = spark.createDataFrame([(0, "b", 2)], "row_index long, name string, n int")
    cells = reconcile.diff_indexed(left, right)
    cells.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("rangepartitioning")
    assert [(row["row_index"], row["column_name"]) for row in cells.collect()] == [(0, "name"), (0, "n"), (1, "name"), (1, "n")]


def test_diff_moves_indexed_rows_once(spark, capsys):
    left = spark.range(3).selectExpr("id AS row_index", "id AS n")
    reconcile.diff_indexed(left, left).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning(_idx" in plan


def test_diff_of_repeated_null_and_missing_rows(spark):
    rows = [("a", 1.0, 1), ("a", 1.0, 1), (None, None, None), ("a", -0.0, 1)]
    left, none = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)
    right = spark.createDataFrame([(None, None, None), (None, None, None)], SCHEMA)
    changed = reconcile.diff_tables(left, right).collect()
    assert [tuple(r) for r in changed[:4]] == [
        (1, "k", "a", None, "changed"), (1, "v", "-0.0", None, "changed"), (1, "n", "1", None, "changed"), (2, "k", "a", None, "left_only"),
    ]
    assert len(changed) == 9
    # A row of nulls is still a row: it differs from no row at all.
    only = reconcile.diff_tables(none, right).collect()
    assert [tuple(r) for r in only] == [(i, c, None, None, "right_only") for i in (0, 1) for c in ("k", "v", "n")]
    assert reconcile.diff_tables(none, none).isEmpty()
