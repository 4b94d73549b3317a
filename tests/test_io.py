"""Files in and out: CSV reports, write modes, station files, downloads,
versioned tables."""

import os

import pytest

from station_climate.operators import means, ranking
from station_climate.plans.pipeline import weather_report_run
from station_climate.sinks.csv_reports import read_back_keyed, write_report_set, write_reports_csv
from station_climate.sinks.files import write_parquet
from station_climate.sinks.tables import VersionedTable
from station_climate.sources.csv_reports import read_report_csv
from station_climate.sources.documents import scan_station_files
from station_climate.sources.fetch import fetch_station_lines
from station_climate.sources.tables import read_table

from .conftest import ordered


def test_csv_round_trip_keeps_values_nulls_and_order(spark, small_dir, workdir):
    obs = read_table(spark, small_dir, "monthly_obs")
    reports = {"stations_by_max_sun": ranking.stations_by_max_sun(obs), "may_mean_rain_by_year": means.may_mean_rain_by_year(obs)}
    write_reports_csv(reports, workdir)
    back = read_back_keyed(spark, workdir, list(reports)).orderBy("report", "row_no").collect()
    for name, df in reports.items():
        want = [(str(r[0]) if r[0] is not None else None, r[1]) for r in df.collect()]
        got = [(r.key_text, r.value) for r in back if r.report == name]
        assert got == want
        assert [r.row_no for r in back if r.report == name] == list(range(1, len(want) + 1))
    header = open([os.path.join(workdir, "stations_by_max_sun", f) for f in os.listdir(os.path.join(workdir, "stations_by_max_sun")) if f.endswith(".csv")][0]).readline()
    assert header.strip() == "station,max_sun_hours"


def test_write_modes(spark, workdir):
    df = spark.createDataFrame([("a", 1.0)], "station string, v double")
    write_reports_csv({"r": df}, workdir)
    with pytest.raises(FileExistsError):
        write_reports_csv({"r": spark.createDataFrame([("b", 2.0)], "station string, v double")}, workdir)
    assert ordered(read_report_csv(spark, f"{workdir}/r", "station string, v double").collect()) == [("a", 1.0)]
    write_reports_csv({"r": spark.createDataFrame([("b", 2.0)], "station string, v double")}, workdir, mode="overwrite")
    assert ordered(read_report_csv(spark, f"{workdir}/r", "station string, v double").collect()) == [("b", 2.0)]


def test_empty_report_keeps_header(spark, workdir):
    empty = spark.createDataFrame([], "year int, mean_rain_mm double")
    write_report_set({"empty": empty}, f"{workdir}/set")
    files = [f for f in os.listdir(f"{workdir}/set/empty") if f.endswith(".csv")]
    assert files and open(f"{workdir}/set/empty/{files[0]}").read().strip() == "year,mean_rain_mm"


def test_report_run_refuses_existing_output(spark, small_dir, workdir):
    roster_lines = read_table(spark, small_dir, "roster_lines")
    doc_lines = read_table(spark, small_dir, "doc_lines")
    out = f"{workdir}/reports"
    first = weather_report_run(roster_lines, doc_lines, out).collect()
    assert sorted(os.listdir(out)) == sorted(
        ["stations_by_record_count", "stations_by_max_rain", "stations_by_max_sun",
         "driest_month_per_station", "sunniest_month_per_station", "may_mean_rain_by_year",
         "may_mean_sun_by_year", "wettest_may_year", "driest_may_year", "sunniest_may_year", "dullest_may_year"]
    )
    with pytest.raises(FileExistsError):
        weather_report_run(roster_lines, doc_lines, out)
    again = weather_report_run(roster_lines, doc_lines, out, mode="overwrite").collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)


def test_scan_and_fetch_station_files(spark, workdir):
    # Made-up station files: CRLF endings, an empty last line, an empty file, a non-document file.
    docs = {"alpha": "a1\r\na2\r\n", "Beta": "b1\nb2", "gamma": ""}
    for name, text in docs.items():
        with open(os.path.join(workdir, f"{name}data.txt"), "w", newline="") as fh:
            fh.write(text)
    with open(os.path.join(workdir, "index.txt"), "w") as fh:
        fh.write("not a document\n")
    scanned = sorted(tuple(r) for r in scan_station_files(spark, workdir).collect())
    assert scanned == [("Beta", 1, "b1"), ("Beta", 2, "b2"), ("alpha", 1, "a1"), ("alpha", 2, "a2"), ("alpha", 3, "")]
    stations = spark.createDataFrame([("alpha",), ("alpha",), ("Beta",), ("gamma",), ("missing",)], "station string")
    fetched = fetch_station_lines(stations, "file://" + workdir + "/{station}data.txt", partitions=3).collect()
    lines = sorted((r.station, r.line_no, r.line) for r in fetched if r.error is None)
    assert lines == sorted([("alpha", 1, "a1"), ("alpha", 2, "a2"), ("alpha", 3, "")] * 2 + [("Beta", 1, "b1"), ("Beta", 2, "b2")])
    errors = [r for r in fetched if r.error is not None]
    assert [(r.station, r.line_no, r.line) for r in errors] == [("missing", None, None)]


def test_versioned_table_commits_once(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t")
    assert table.read() is None
    table.commit(spark.createDataFrame([(1,)], "x int"), 0)
    table.commit(spark.createDataFrame([(2,)], "x int"), 1)
    table.commit(spark.createDataFrame([(3,)], "x int"), 1)
    assert [r.x for r in table.read().collect()] == [2]
    assert [r.x for r in table.read_before(1).collect()] == [1]


def test_atomic_parquet_write(spark, workdir):
    df = spark.createDataFrame([(1,)], "x int")
    write_parquet(df, f"{workdir}/p")
    with pytest.raises(FileExistsError):
        write_parquet(df, f"{workdir}/p")
    assert not [n for n in os.listdir(workdir) if "staging" in n]


def test_command_line_reports(spark, small_dir, workdir):
    from station_climate import cli

    out = f"{workdir}/cli-reports"
    assert cli.main(["reports", "--tables", small_dir, "--out", out]) == 0
    assert len([n for n in os.listdir(out) if not n.startswith(".")]) == 11
    with pytest.raises(FileExistsError):
        cli.main(["reports", "--tables", small_dir, "--out", out])


def test_extract_from_scanned_files_equals_table_route(spark, small_dir, workdir):
    from station_climate.plans.pipeline import extract_from_lines, extract_observations
    from station_climate.sources.documents import current_document_lines
    from station_climate.sources.roster import station_manifest

    from .conftest import multiset

    doc_lines = read_table(spark, small_dir, "doc_lines")
    current = current_document_lines(doc_lines).toPandas()
    for station, group in current.groupby("station"):
        with open(os.path.join(workdir, f"{station}data.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(group.sort_values("line_no")["line"]))
    manifest = station_manifest(read_table(spark, small_dir, "roster_lines"))
    listed = scan_station_files(spark, workdir).join(manifest, "station")
    via_files = extract_from_lines(listed)
    via_table = extract_observations(manifest, doc_lines)
    assert via_files.count() > 0
    assert multiset(via_files.collect()) == multiset(via_table.collect())
    fetched = fetch_station_lines(manifest, "file://" + workdir + "/{station}data.txt")
    assert multiset(extract_from_lines(fetched).collect()) == multiset(via_table.collect())


def test_command_line_fetch_reports(spark, small_dir, workdir):
    from station_climate import cli
    from station_climate.plans.pipeline import weather_report_run
    from station_climate.sources.documents import current_document_lines

    from .conftest import multiset

    files = f"{workdir}/files"
    os.makedirs(files)
    current = current_document_lines(read_table(spark, small_dir, "doc_lines")).toPandas()
    for station, group in current.groupby("station"):
        with open(os.path.join(files, f"{station}data.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(group.sort_values("line_no")["line"]))
    roster_text = f"{workdir}/stations.txt"
    with open(roster_text, "w") as fh:
        fh.write("\n".join(r.line for r in read_table(spark, small_dir, "roster_lines").collect()))
    out = f"{workdir}/fetched"
    args = ["fetch-reports", "--roster", roster_text, "--url-template", "file://" + files + "/{station}data.txt", "--out", out]
    assert cli.main(args) == 0
    written = sorted(n for n in os.listdir(out) if not n.startswith("."))
    assert len(written) == 11
    expected = weather_report_run(
        read_table(spark, small_dir, "roster_lines"), read_table(spark, small_dir, "doc_lines"), f"{workdir}/table-route"
    )
    from station_climate.plans.pipeline import read_back_reports
    from station_climate.plans.reports import report_suite

    reread = read_back_reports(spark, out, report_suite(spark.read.parquet(f"{small_dir}/monthly_obs.parquet")))
    assert multiset(reread.collect()) == multiset(expected.collect())


def test_bucketed_table_edges(spark, workdir):
    from station_climate.sinks.tables import BucketedVersionedTable

    table = BucketedVersionedTable(spark, f"{workdir}/bucketed", buckets=4)
    assert table.read() is None and table.current_sequence() is None
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "station string, v int")
    touched = sorted(r[0] for r in rows.select(table.bucket_of()).distinct().collect())
    table.commit_buckets(rows, touched, 1)
    # A batch that touches no bucket carries every bucket over unchanged.
    table.commit_buckets(spark.createDataFrame([], "station string, v int"), [], 2)
    assert table.manifest(2) == table.manifest(1)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", 2), ("c", 3)]
    # A repeated commit of a sequence is skipped.
    table.commit_buckets(spark.createDataFrame([("a", 9)], "station string, v int"), touched, 2)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_downloads_wait_until_their_lines_are_taken(monkeypatch):
    import pandas as pd

    from station_climate.sources import fetch

    started = []
    document = [("a", k, "", None) for k in range(fetch._ROWS_PER_BATCH)]
    monkeypatch.setattr(fetch, "_download", lambda station, *more: started.append(station) or document)
    requests = pd.DataFrame({"station": [f"s{k}" for k in range(50)], "url": ""})
    frames = fetch._download_partition(iter([requests]), 1, 1, concurrency=4)
    next(frames)
    assert len(started) <= 5
    assert sum(map(len, frames)) == 49 * len(document) and len(started) == 50
