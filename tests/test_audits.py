"""Download, landing and revision audits on made-up documents."""

import datetime as dt

import numpy as np

from station_climate.operators import fetch_audit
from station_climate.sources.documents import current_document_lines

T0 = dt.datetime(2026, 1, 1)
SCHEMA = "fetch_id long, line_no int, station string, fetched_at timestamp, landed_at timestamp, line string"


def _doc(fetch_id, station, fetched_days, landed_days, lines):
    f = T0 + dt.timedelta(days=fetched_days)
    g = T0 + dt.timedelta(days=landed_days)
    return [(fetch_id, i + 1, station, f, g, text) for i, text in enumerate(lines)]


def test_late_landings_match_brute_force(spark):
    rows = []
    # Station a: document 3 is fetched on day 1 but lands on day 40, after 4 and 5 landed.
    rows += _doc(3, "a", 1, 40, ["x"]) + _doc(4, "a", 10, 10.01, ["x"]) + _doc(5, "a", 20, 20.5, ["x"])
    rows += _doc(6, "a", 30, 50, ["x"])
    rows += _doc(5, "a", 20, 20.5, ["x"])  # landed twice
    rows += _doc(7, "b", 5, 6, ["x"]) + _doc(8, "b", 4, 7, ["x"])
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.fetch_id: r.n_newer_landed_before for r in fetch_audit.late_landings(df).collect()}
    docs = {(r[0], r[2], r[3], r[4]) for r in rows}
    want = {}
    for d in docs:
        n = sum(1 for e in docs if e[1] == d[1] and e[2] > d[2] and e[3] < d[3])
        if n:
            want[d[0]] = n
    assert got == want == {3: 2, 8: 1}


def test_current_document_ignores_landing_order(spark):
    rows = _doc(1, "a", 10, 50, ["new", ""]) + _doc(2, "a", 5, 6, ["old"]) + _doc(1, "a", 10, 50, ["new", ""])
    rows += _doc(3, "b", 1, 2, ["b1"]) + _doc(4, "b", 1, 3, ["b2"])
    got = sorted(tuple(r) for r in current_document_lines(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("a", 1, 1, "new"), ("a", 1, 2, ""), ("b", 4, 1, "b2")]


def test_document_revisions(spark):
    prev = ["title", "   2000    1  5.0  1.0  2  50.0  30.0", "   2000    2  6.0  1.0  2  40.0*  Provisional",
            "   2000    3  6.0  1.0  2  40.0", "   2000    3  6.0  1.0  2  41.0"]
    cur = ["title", "   2000    1  5.0  1.0  2  50.0  30.0", "   2000    2  6.0  1.5  2  42.0  31.0",
           "   2000    4  7.0  2.0  0  10.0  90.0"]
    rows = _doc(1, "a", 1, 1, prev) + _doc(2, "a", 2, 2, cur) + _doc(3, "b", 1, 1, cur)
    out = sorted(
        (r.month, r.column_name, r.previous_value, r.current_value, r.kind)
        for r in fetch_audit.document_revisions(spark.createDataFrame(rows, SCHEMA)).collect()
    )
    assert out == [
        (2, "rain_mm", 40.0, 42.0, "changed"),
        (2, "sun_hours", None, 31.0, "changed"),
        (2, "tmin_c", 1.0, 1.5, "changed"),
        (4, None, None, None, "added"),
    ]


def test_fetch_failures(spark):
    schema = "fetch_id long, station string, url string, requested_at timestamp, http_status int, error string, content_bytes long"
    rows = [
        (1, "a", "u", T0, 503, "busy", None),
        (2, "a", "u", T0 + dt.timedelta(days=1), 200, None, 10),
        (3, "b", "u", T0, None, "timed out", None),
        (3, "b", "u", T0, None, "timed out", None),
        (4, "b", "u", T0 + dt.timedelta(days=2), 404, "missing", None),
    ]
    got = [tuple(r) for r in fetch_audit.fetch_failures(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("b", T0 + dt.timedelta(days=2), 404, "missing", 2)]


def test_overtaken_documents_match_comparing_pairs():
    rng = np.random.default_rng(2)
    for size in (1, 2, 7, 200):
        fetched, landed = rng.integers(0, 40, size), rng.integers(0, 40, size)
        want = ((fetched[None] > fetched[:, None]) & (landed[None] < landed[:, None])).sum(1)
        assert (fetch_audit.count_overtaken(fetched, landed) == want).all()


def test_a_busy_station_needs_no_pairs():
    fetched = np.arange(100_000)
    assert fetch_audit.count_overtaken(fetched, -fetched).tolist() == fetched[::-1].tolist()
