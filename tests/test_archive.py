"""History, expiry of versions and the map grid."""

import duckdb
import pytest
from pyspark.sql import functions as F

from station_climate.operators import gridding, history
from station_climate.operators.cleaning import parse_observation_lines
from station_climate.plans import jobs
from station_climate.sinks.tables import VersionedTable
from station_climate.sources import fs
from station_climate.sources.documents import current_document_lines
from station_climate.sources.tables import read_table

from .conftest import multiset


def test_history_as_of_now_is_the_current_documents(spark, data_root):
    lines = read_table(spark, f"{data_root}/odd", "doc_lines")
    past = history.observation_history(lines)
    now = history.values_as_of(past, F.lit("2999-01-01").cast("timestamp"))
    current = parse_observation_lines(current_document_lines(lines)).where("year is not null and month between 1 and 12")
    once = current.groupBy("station", "year", "month").count().where("count = 1").drop("count")
    want = current.join(once, ["station", "year", "month"]).select(now.columns)
    assert now.exceptAll(want).isEmpty() and want.exceptAll(now).isEmpty() and not now.isEmpty()


def version_counts(table):
    return [tuple(row) for row in table.describe_versions().orderBy("version").collect()]


def test_expired_versions_leave_no_data(spark, small_dir, workdir):
    summary = [tuple(row) for row in jobs.expire_archive_versions(spark, small_dir).orderBy("version").collect()]
    obs = read_table(spark, small_dir, "monthly_obs").count()
    assert summary[:2] == [(1, True, None), (2, False, obs)] and summary[2][:2] == (3, False) and summary[2][2] > obs


def test_a_stopped_expiry_is_completed(spark, workdir, monkeypatch):
    table = VersionedTable(spark, f"{workdir}/table")
    for version in (1, 2, 3):
        table.commit(spark.range(version), version)
    old = table.data_path(1)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(fs, "delete_own", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        table.expire(1)
    assert version_counts(table) == [(1, True, None), (2, True, None), (3, False, 3)] and fs.exists(spark, old)
    again = VersionedTable(spark, f"{workdir}/table")
    assert again.expire(1) == [] and not fs.exists(spark, old)
    assert again.expire(1) == [] and version_counts(again) == [(1, True, None), (2, True, None), (3, False, 3)]
    # A repeated commit of an expired version doesn't bring it back.
    assert again.commit(spark.range(9), 1) == 1 and again.read(1) is None
    assert [name for name in fs.list_children(spark, table.root) if name.startswith("data-")] == [table.data_path().rsplit("/", 1)[1]]
    with pytest.raises(ValueError):
        table.expire(0)


def test_only_own_data_is_deleted(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/table")
    table.commit(spark.range(2), 1)
    spark.range(5).write.parquet(f"{workdir}/table/data-of-another-run")
    with fs.making(f"{workdir}/table/data-being-written") as path:
        spark.range(5).write.parquet(path)
        assert sorted(table.expire(1)) == [f"{workdir}/table/data-being-written", f"{workdir}/table/data-of-another-run"]
    assert table.expire(1) == [f"{workdir}/table/data-of-another-run"]
    with pytest.raises(PermissionError):
        fs.delete_own(spark, f"{workdir}/table")


def test_grid_equals_comparing_all_cells(spark):
    """Made-up stations at the poles, on both sides of the date line and without usable
    coordinates."""
    places = [("pole", 90.0, 10.0), ("south", -89.95, -170.0), ("near", 89.3, 77.7), ("west", 10.1, 179.99), ("east", 10.2, -180.0)]
    places += [("line", 60.2, 180.0), ("zero", 0.0, 0.0), ("a", 52.3, -3.1), ("b", 52.9, -2.9), ("none", None, 3.0), ("far", 91.0, 3.0)]
    stations = spark.createDataFrame(places, "station string, latitude double, longitude double")
    obs = stations.select(
        "station", F.lit(2001).alias("year"), F.explode(F.array(F.lit(1), F.lit(7), F.lit(13), F.lit(None))).alias("month"),
        F.length("station").cast("double").alias("tmax_c"), F.when(F.col("station") > "n", 2.5).alias("tmin_c"),
        F.lit(3).alias("af_days"), F.lit(None).cast("double").alias("rain_mm"), F.lit(1.0).alias("sun_hours"),
    )
    obs = obs.union(obs.where("station = 'a'").withColumn("tmax_c", F.lit(9.0)))
    duck = duckdb.connect()
    duck.register("stations", stations.toPandas())
    duck.register("rows", obs.fillna(-1.0, ["tmin_c", "rain_mm"]).toPandas())
    duck.execute("CREATE VIEW obs AS SELECT * REPLACE (nullif(tmin_c, -1) AS tmin_c, nullif(rain_mm, -1) AS rain_mm) FROM rows")
    got = multiset(gridding.gridded_monthly_climate(stations, obs).collect())
    assert got == multiset(duck.execute(gridding.GRIDDED_MONTHLY_CLIMATE_SQL).fetchall())
    assert len({row[1] for row in got if row[0] == 89.75}) == 720


def test_grid_job_reads_the_documents(spark, small_dir):
    grid = jobs.gridded_monthly_climate(spark, small_dir)
    assert grid.count() == grid.select("cell_lat", "cell_lon", "year", "month", "measure").distinct().count() > 0
