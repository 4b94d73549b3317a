"""Document lines to typed observations, on hand-made lines."""


from station_climate.operators import cleaning
from station_climate.sources.roster import station_manifest

# A made-up station document with every kind of dirty line the archive prints.
DOCUMENT = [
    "   yyyy  mm  tmax  tmin  af  rain  sun",
    "   1990  5  15.0  7.0  0  40.0  200.0",
    "   1991  5  14.0*  6.0*  1  50.5*  180.2#  Provisional",
    "   1992  5  ---  -1.5  ---  0.0  ---",
    "   1893  5  13.0  5.0  2  0.0",
    "   1994  5  13.0  5.0  2  31.0  Provisional",
    "   1995  5  13.0  5.0  2  Provisional",
    "   1996  5  13.0||  5.0  2  22.0$  90.0  Change to Monckton Ave",
    "   1997  5  13.0  5.0  2  23.0  all data from Whitby",
    "   1998  5  13.0  5.0  2  n/a  200.0  extra words",
    "   2001  05  13.0  5.0  2  24.0  ---*",
    "2002  5  13.0  5.0  2  25.0  95.0",
    "   1799  5  13.0  5.0  2  26.0  96.0",
    "   200 metres above sea level",
    "Site closed",
]

EXPECTED = [
    (2, 1990, 5, 15.0, 7.0, 0, 40.0, 200.0),
    (3, 1991, 5, 14.0, 6.0, 1, 50.5, 180.2),
    (4, 1992, 5, None, -1.5, None, 0.0, None),
    (5, 1893, 5, 13.0, 5.0, 2, 0.0, None),
    (6, 1994, 5, 13.0, 5.0, 2, 31.0, None),
    (7, None, None, None, None, None, None, None),
    (8, 1996, 5, 13.0, 5.0, 2, 22.0, 90.0),
    (9, 1997, 5, 13.0, 5.0, 2, 23.0, None),
    (10, 1998, 5, 13.0, 5.0, 2, None, 200.0),
    (11, 2001, 5, 13.0, 5.0, 2, 24.0, None),
    (12, 2002, 5, 13.0, 5.0, 2, 25.0, 95.0),
    (14, None, None, None, None, None, None, None),
]


def _lines(spark, texts, station="alpha"):
    rows = [(1, i + 1, station, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "fetch_id long, line_no int, station string, line string")


def test_parse_document(spark):
    parsed = cleaning.parse_observation_lines(_lines(spark, DOCUMENT))
    got = [
        (r.line_no, r.year, r.month, r.tmax_c, r.tmin_c, r.af_days, r.rain_mm, r.sun_hours)
        for r in parsed.orderBy("line_no").collect()
    ]
    assert got == EXPECTED


def test_data_line_whitespace(spark):
    texts = ["\t1990 1", "\r\n 1850", " 1990 5", "  21st century", "1800", "x1990", ""]
    kept = cleaning.keep_data_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert [r.line for r in kept] == ["\t1990 1", "\r\n 1850", "1800"]


def test_markers_are_literal_and_ordered(spark):
    texts = ["1990 1 a*b#c$d||e Provisional", "1990 | | Change to Monckton Ave", "***"]
    out = cleaning.strip_annotations(_lines(spark, texts)).orderBy("line_no").collect()
    assert [r.line for r in out] == ["1990 1 abcde ", "1990 | | ", ""]


def test_split_counts(spark):
    texts = ["1 2 3 4 5", "1 2 3 4 5 6", "1 2 3 4 5 6 7", "1\t2 3  4 5 6 7 8 9", " \t1 2 3 4 5 6\r"]
    out = cleaning.split_fields(_lines(spark, texts)).orderBy("line_no").collect()
    assert [r.f_year for r in out] == [None, "1", "1", "1", "1"]
    assert [r.f_sun for r in out] == [None, None, "7", "7", None]
    assert [r.f_rain for r in out] == [None, "6", "6", "6", "6"]


def test_sentinel_is_exact(spark):
    texts = ["--- ---- -- 1 2 3 ---"]
    fields = cleaning.null_missing_values(cleaning.split_fields(_lines(spark, texts))).first()
    assert (fields.f_year, fields.f_month, fields.f_tmax, fields.f_sun) == (None, "----", "--", None)


def test_strict_numbers(spark):
    texts = [
        "05 +5 NaN Infinity 1.5d 2.5 7",
        "99999999999 1 -0.0 +3.25 0x1 .5 5.",
        "2000 -2 1e3 1,5 007 00.10 -0",
    ]
    rows = cleaning.type_fields(
        cleaning.null_missing_values(cleaning.split_fields(_lines(spark, texts)))
    ).orderBy("line_no").collect()
    assert (rows[0].year, rows[0].month, rows[0].tmax_c, rows[0].tmin_c, rows[0].af_days) == (5, 5, None, None, None)
    assert (rows[0].rain_mm, rows[0].sun_hours) == (2.5, 7.0)
    assert (rows[1].year, rows[1].month, rows[1].tmax_c, rows[1].tmin_c) == (None, 1, 0.0, 3.25)
    assert (rows[1].af_days, rows[1].rain_mm, rows[1].sun_hours) == (None, None, None)
    assert (rows[2].month, rows[2].tmax_c, rows[2].tmin_c, rows[2].af_days, rows[2].rain_mm) == (-2, None, None, 7, 0.1)


def test_quarantine_reasons(spark):
    texts = [
        "1990 5 1 2 3",
        "19x0 5 1 2 3 4",
        "1990 13 1 2 3 4",
        "1990 --- 1 2 3 4",
        "1990 5 --- --- --- ---",
        "1990 5 1 2 3 Provisional 4",
    ]
    out = cleaning.quarantine_unparsed_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in out] == [
        (1, "short_line"),
        (2, "bad_year"),
        (3, "bad_month"),
        (4, "bad_month"),
    ]
    assert out[0].line == "1990 5 1 2 3"


def test_manifest(spark):
    # Made-up roster lines with the dirt the real roster shows.
    roster = spark.createDataFrame(
        [(1, "alpha, beta,"), (2, "gamma,,missing"), (3, " \t, ,"), (4, ""), (5, "\tAlpha ,alpha,")],
        "roster_line_id long, line string",
    )
    names = sorted(r.station for r in station_manifest(roster).collect())
    assert names == ["Alpha", "alpha", "alpha", "beta", "gamma", "missing"]


def test_filters(spark):
    obs = spark.createDataFrame(
        [("a", 1990, 5, None, None, None, 1.0, None), ("a", 1990, None, None, None, None, 1.0, 2.0),
         ("a", 1991, 5, None, None, None, None, None), ("a", 1991, 5, None, None, None, None, None)],
        "station string, year int, month int, tmax_c double, tmin_c double, af_days int, rain_mm double, sun_hours double",
    )
    assert cleaning.filter_month(obs).count() == 3
    assert cleaning.drop_missing_measure(obs).count() == 1
    assert cleaning.drop_missing_measure(obs, ["rain_mm", "sun_hours"]).count() == 2
