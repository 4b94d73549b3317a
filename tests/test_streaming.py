"""Streams stopped part way and restarted end at the batch answers."""

import datetime as dt
import os

from pyspark.sql import functions as F

from station_climate.operators.extremes import driest_month_per_station
from station_climate.operators.means import may_mean_rain_by_year
from station_climate.sinks.tables import BucketedVersionedTable, VersionedTable
from station_climate.sources.tables import read_table
from station_climate.streaming import documents as stream_docs
from station_climate.streaming import fetch_log as stream_fetch
from station_climate.streaming import observations as stream_obs

from .conftest import multiset

T0 = dt.datetime(2026, 1, 1)
DOC_SCHEMA = "fetch_id long, line_no int, station string, fetched_at timestamp, landed_at timestamp, line string"


def _land(spark, rows, schema, folder, name):
    tmp = f"{folder}-tmp-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def _doc(fetch_id, station, fetched, landed, lines):
    return [(fetch_id, i + 1, station, T0 + dt.timedelta(hours=fetched), T0 + dt.timedelta(hours=landed), t) for i, t in enumerate(lines)]


def test_current_documents_survive_restart_and_late_landing(spark, workdir):
    landing, checkpoint = f"{workdir}/landing", f"{workdir}/checkpoint"
    table = BucketedVersionedTable(spark, f"{workdir}/state", buckets=4)
    schema = spark.createDataFrame([], DOC_SCHEMA).schema
    newer = _doc(2, "a", 10, 11, ["hdr", "   2000    1  5.0  1.0  2  50.0  30.0", "   2000    2  6.0  1.0  2  40.0"])
    older = _doc(1, "a", 5, 30, ["hdr", "   1999   12  5.0  1.0  2  10.0"])
    other = _doc(3, "b", 1, 2, ["only a header"])
    _land(spark, newer + other, DOC_SCHEMA, landing, "c0")
    stream_docs.maintain_current_documents(spark, landing, schema, table, checkpoint)
    _land(spark, older + newer, DOC_SCHEMA, landing, "c1")  # a late older document and a second landing
    stream_docs.maintain_current_documents(spark, landing, schema, table, checkpoint)
    obs = sorted((r.fetch_id, r.line_no, r.year, r.month) for r in stream_docs.current_observations(table).collect())
    assert obs == [(2, 2, 2000, 1), (2, 3, 2000, 2)]
    counts = sorted(tuple(r) for r in stream_docs.current_record_counts(table).collect())
    assert counts == [("a", 2), ("b", 0)]


def test_observation_streams_equal_batch(spark, small_dir, workdir):
    obs = read_table(spark, small_dir, "monthly_obs")
    chunked = obs.withColumn("_c", F.pmod(F.xxhash64(*obs.columns), F.lit(4)))
    landing = f"{workdir}/landing"
    sums = VersionedTable(spark, f"{workdir}/sums")
    driest = VersionedTable(spark, f"{workdir}/driest")
    for stop in (2, 4):
        for c in range(stop - 2, stop):
            _land(spark, [tuple(r)[:-1] for r in chunked.where(F.col("_c") == c).collect()], obs.schema, landing, f"c{c}")
        stream_obs.maintain_month_rain_sums(spark, landing, obs.schema, sums, f"{workdir}/cp-sums")
        stream_obs.maintain_driest_months(spark, landing, obs.schema, driest, f"{workdir}/cp-driest")
    assert multiset(stream_obs.mean_rain_from_sums(sums).collect()) == multiset(may_mean_rain_by_year(obs).collect())
    assert multiset(stream_obs.driest_months(driest).collect()) == multiset(driest_month_per_station(obs).collect())


def test_hourly_outcomes_count_each_attempt_once(spark, small_dir, workdir):
    log = read_table(spark, small_dir, "fetch_log")
    landing = f"{workdir}/landing"
    rows = [tuple(r) for r in log.collect()]
    _land(spark, rows[::2], log.schema, landing, "c0")
    _land(spark, rows[1::2] + rows[:3], log.schema, landing, "c1")
    table = VersionedTable(spark, f"{workdir}/hourly")
    stream_fetch.maintain_hourly_outcomes(spark, landing, log.schema, table, f"{workdir}/cp")
    got = {(r.window_start, r.http_status): r.n_attempts for r in stream_fetch.hourly_outcomes(table).collect()}
    want = (
        log.groupBy(F.date_trunc("hour", "requested_at").alias("h"), "http_status")
        .agg(F.count_distinct("fetch_id").alias("n"))
        .collect()
    )
    assert got == {(r.h, r.http_status): r.n for r in want}


def test_replayed_batch_changes_nothing(spark, workdir):
    from station_climate.streaming.incremental import fold_batch

    schema = "station string, year int, month int, tmax_c double, tmin_c double, af_days int, rain_mm double, sun_hours double"
    first = spark.createDataFrame([("a", 2000, 1, None, None, None, 5.0, None), ("a", 2000, 2, None, None, None, 1.0, None)], schema)
    second = spark.createDataFrame([("a", 2001, 1, None, None, None, 1.0, None), ("b", 2001, 1, None, None, None, 3.0, None)], schema)
    table = VersionedTable(spark, f"{workdir}/driest")
    assert fold_batch(table, stream_obs.merge_driest_rows, first, 0)
    assert fold_batch(table, stream_obs.merge_driest_rows, second, 1)
    before = multiset(table.read().collect())
    # A restart after the state was committed but before the batch was recorded replays it.
    assert not fold_batch(table, stream_obs.merge_driest_rows, second, 1)
    assert multiset(table.read().collect()) == before == multiset(
        [("a", 2000, 2, 1.0), ("a", 2001, 1, 1.0), ("b", 2001, 1, 3.0)]
    )


def test_bucketed_state_rewrites_only_touched_buckets(spark, workdir):
    from station_climate.streaming.incremental import fold_batch_into_buckets

    table = BucketedVersionedTable(spark, f"{workdir}/state", buckets=8)
    stations = [f"s{i}" for i in range(40)]
    first = spark.createDataFrame(
        [row for i, s in enumerate(stations) for row in _doc(i + 1, s, 1, 2, ["   2000    1  5.0  1.0  2  50.0"])],
        DOC_SCHEMA,
    )
    assert fold_batch_into_buckets(table, stream_docs.merge_current_documents, first, 0)
    before = table.manifest(1)
    newer = spark.createDataFrame(_doc(100, "s3", 5, 6, ["   2000    1  9.0  1.0  2  70.0"]), DOC_SCHEMA)
    assert fold_batch_into_buckets(table, stream_docs.merge_current_documents, newer, 1)
    after = table.manifest(2)
    changed = [b for b in after if after[b] != before.get(b)]
    assert len(changed) == 1 and len(after) == len(before)
    obs = {(r.station, r.fetch_id, r.tmax_c) for r in stream_docs.current_observations(table).collect()}
    assert ("s3", 100, 9.0) in obs and ("s3", 4, 5.0) not in obs and len(obs) == 40
    assert not fold_batch_into_buckets(table, stream_docs.merge_current_documents, newer, 1)


def _fold_documents(table, batches):
    from station_climate.streaming.incremental import fold_batch_into_buckets

    for batch_id, rows in batches:
        batch = table.spark.createDataFrame(rows, DOC_SCHEMA)
        assert fold_batch_into_buckets(table, stream_docs.merge_current_documents, batch, batch_id, stream_docs.new_document_lines)


def test_new_documents_leave_stored_lines_in_place(spark, workdir):
    landing, checkpoint = f"{workdir}/landing", f"{workdir}/checkpoint"
    table = BucketedVersionedTable(spark, f"{workdir}/state", buckets=1)
    schema = spark.createDataFrame([], DOC_SCHEMA).schema
    january, february = "   2000    1  5.0  1.0  2  50.0  30.0", "   2000    2  6.0  1.0  2  40.0"
    landings = [_doc(1, "a", 1, 2, [january]) + _doc(2, "b", 1, 2, [january]), _doc(3, "a", 5, 6, [january, february])]
    for number, rows in enumerate(landings):
        _land(spark, rows, DOC_SCHEMA, landing, f"c{number}")
        stream_docs.maintain_current_documents(spark, landing, schema, table, checkpoint)
    before, after = (table.manifest(sequence)[0] for sequence in table.sequences())
    assert set(before) < set(after)
    (added,) = set(after) - set(before)
    assert sorted((r.fetch_id, r.line_no) for r in spark.read.parquet(f"{table.root}/{added}").collect()) == [(3, 1), (3, 2)]
    assert sorted(tuple(r) for r in stream_docs.current_record_counts(table).collect()) == [("a", 2), ("b", 1)]


def test_replaced_documents_leave_the_state_after_some_batches(spark, workdir, monkeypatch):
    from station_climate.streaming import incremental

    monkeypatch.setattr(incremental, "FOLDERS_PER_BUCKET", 3)
    table = BucketedVersionedTable(spark, f"{workdir}/state", buckets=1)
    months = [f"   2000    {month}  5.0  1.0  2  50.0" for month in range(1, 5)]
    split = _doc(2, "a", 2, 3, months)
    late = _doc(1, "b", 1, 9, months[:1])
    _fold_documents(table, enumerate([_doc(3, "b", 2, 3, months[:2]) + split[:2], split[1:], _doc(4, "b", 4, 5, months[:3])]))
    assert len(table.manifest(3)[0]) == 3
    counts = [("a", 4), ("b", 3)]
    assert sorted(tuple(r) for r in stream_docs.current_record_counts(table).collect()) == counts
    _fold_documents(table, [(3, late)])
    assert len(table.manifest(4)[0]) == 1
    assert sorted((r.fetch_id, r.line_no) for r in table.read().collect()) == [(2, n) for n in range(1, 5)] + [(4, n) for n in range(1, 4)]
    assert sorted(tuple(r) for r in stream_docs.current_record_counts(table).collect()) == counts


def test_command_line_current_documents(spark, workdir):
    from station_climate import cli

    landing = f"{workdir}/landing"
    _land(spark, _doc(1, "a", 1, 2, ["hdr", "   2000    1  5.0  1.0  2  50.0"]), DOC_SCHEMA, landing, "c0")
    args = ["current-documents", "--landing", landing, "--state", f"{workdir}/state", "--checkpoint", f"{workdir}/cp"]
    assert cli.main(args) == 0
    _land(spark, _doc(2, "a", 3, 4, ["hdr", "   2000    1  6.0  1.0  2  55.0"]), DOC_SCHEMA, landing, "c1")
    assert cli.main(args) == 0
    state = BucketedVersionedTable(spark, f"{workdir}/state")
    assert [(r.fetch_id, r.tmax_c) for r in stream_docs.current_observations(state).collect()] == [(2, 6.0)]
