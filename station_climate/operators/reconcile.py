"""Table reconciliation: positional row numbering and cell-by-cell diffs.

``with_row_index`` numbers rows 0..n-1 in a total order without moving the
table through one task: rows are range-partitioned on the order (plus a
tie-breaker, so a run of identical rows can be split across partitions),
sorted inside each partition, and checkpointed so that the sampled range
boundaries and the rows agree on every later read.  Each partition's row
count gives its starting offset; the offsets table has one row per
partition and is broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from station_climate.functions.numbers import value_text
from station_climate.schema import KEY_COLUMNS, MEASURE_COLUMNS, OBSERVATION_COLUMNS
from station_climate.session import checkpoint_root


def _sort_order(order: Sequence) -> list[Column]:
    return [F.asc_nulls_first(c) if isinstance(c, str) else c for c in order]


def with_row_index(
    df: DataFrame,
    order: Sequence,
    index_col: str = "row_index",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: 0 for the first row in ``order`` (names sort
    ascending with nulls first; Columns are used as given), then 1, 2, ...
    Identical rows take consecutive indexes in an unspecified order.

    ``partitions`` is the number of range partitions (default: the
    session's shuffle partitions); for a large table pass at least its
    number of input splits so that partitions stay split-sized."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = _sort_order(order) + [F.asc("_tie")]
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .checkpoint(eager=True)
    )
    positioned = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = positioned.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_pos")).alias(index_col), *df.columns
    )


def _text(df: DataFrame, name: str) -> Column:
    dtype = dict(df.dtypes)[name]
    return value_text(F.col(name), dtype)


def _comparable(left_type: str, right_type: str):
    numeric = ("int", "bigint", "smallint", "tinyint", "double", "float")
    if left_type != right_type and left_type in numeric and right_type in numeric:
        return "double"
    return None


def diff_indexed(
    left: DataFrame, right: DataFrame, index_col: str = "row_index", text_compare: bool = False
) -> DataFrame:
    """Diff two tables already carrying ``index_col``, which numbers the rows of
    each.  Data columns are paired by position and named after the left table.

    Output ``(row_index, column_name, left_value, right_value, kind)``:
    ``changed`` for a differing cell of a pair, ``left_only`` or
    ``right_only`` for every column of an unpaired row.  Values are text;
    null equals null; numbers compare by value (or as text when
    ``text_compare``).  Only typed values cross the shuffle, and text is
    rendered only for the cells that are reported.

    Rows of both tables move once, into ranges of the index.  There they meet
    their pair and are already where the ordered result needs them; a join
    would have to be followed by a second shuffle for the order.
    """
    lcols = [c for c in left.columns if c != index_col]
    rcols = [c for c in right.columns if c != index_col]
    if len(lcols) != len(rcols):
        raise ValueError(f"tables differ in width: {len(lcols)} and {len(rcols)} columns")
    ltypes, rtypes = dict(left.dtypes), dict(right.dtypes)
    lrow = F.struct(*[F.col(c).alias(f"_l{i}") for i, c in enumerate(lcols)])
    rrow = F.struct(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(rcols)])
    lsel = left.select(F.col(index_col).alias("_idx"), lrow.alias("_left"))
    rsel = right.select(F.col(index_col).alias("_idx"), rrow.alias("_right"))
    rows = lsel.unionByName(rsel, allowMissingColumns=True).repartitionByRange("_idx")
    pairs = rows.groupBy("_idx").agg(*[F.first(side, ignorenulls=True).alias(side) for side in ("_left", "_right")])
    in_left, in_right = F.col("_in_left"), F.col("_in_right")
    joined = pairs.select(
        "_idx",
        F.col("_left").isNotNull().alias("_in_left"),
        F.col("_right").isNotNull().alias("_in_right"),
        "_left.*",
        "_right.*",
    )

    def left_text(i: int) -> Column:
        return value_text(F.col(f"_l{i}"), ltypes[lcols[i]])

    def right_text(i: int) -> Column:
        return value_text(F.col(f"_r{i}"), rtypes[rcols[i]])

    kinds = []
    for i, name in enumerate(lcols):
        lv, rv = F.col(f"_l{i}"), F.col(f"_r{i}")
        if text_compare:
            lv, rv = left_text(i), right_text(i)
        else:
            common = _comparable(ltypes[name], rtypes[rcols[i]])
            if common:
                lv, rv = lv.cast(common), rv.cast(common)
            elif ltypes[name] != rtypes[rcols[i]]:
                lv, rv = left_text(i), right_text(i)
        kind = (
            F.when(in_left & in_right & ~lv.eqNullSafe(rv), F.lit("changed"))
            .when(in_left & ~in_right, F.lit("left_only"))
            .when(~in_left & in_right, F.lit("right_only"))
        )
        kinds.append(F.struct(F.lit(i).alias("pos"), kind.alias("kind")))
    reported = F.filter(F.array(*kinds), lambda cell: cell["kind"].isNotNull())
    # Rows are sorted before they become cells, which are many times as large.
    ordered = joined.where(F.size(reported) > 0).orderBy("_idx")
    exploded = ordered.select("*", F.explode(reported).alias("_cell"))
    pos = F.col("_cell.pos")

    def by_position(values) -> Column:
        out = None
        for i, value in enumerate(values):
            out = F.when(pos == i, value) if out is None else out.when(pos == i, value)
        return out

    return exploded.select(
        F.col("_idx").alias("row_index"),
        by_position([F.lit(n) for n in lcols]).alias("column_name"),
        by_position([left_text(i) for i in range(len(lcols))]).alias("left_value"),
        by_position([right_text(i) for i in range(len(lcols))]).alias("right_value"),
        F.col("_cell.kind").alias("kind"),
    )


def diff_tables(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence | None = None,
    right_order: Sequence | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Pair the rows of two tables by position in a total order (default: all
    columns ascending, nulls first) and list the cells that differ."""
    if len(left.columns) != len(right.columns):
        raise ValueError(
            f"tables differ in width: {len(left.columns)} and {len(right.columns)} columns"
        )
    li = with_row_index(left, left_order or left.columns, partitions=partitions)
    ri = with_row_index(right, right_order or right.columns, partitions=partitions)
    return diff_indexed(li, ri)


def diff_releases_by_key(
    new: DataFrame, old: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Keys whose multisets of whole rows differ between two releases.

    Output ``(station, year, month, n_new, n_old, kind, changed_columns)``;
    ``kind`` is added, removed or changed, and ``changed_columns`` lists the
    differing measures when each side has exactly one row.  Rows are first
    counted per distinct row on each side (copies collapse before the
    shuffle), then the two count tables are matched null-safely.
    """
    columns = list(keys) + [c for c in OBSERVATION_COLUMNS if c not in keys]
    measures = [c for c in MEASURE_COLUMNS if c in columns]

    def counted(df: DataFrame, side: str) -> DataFrame:
        grouped = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(f"_n_{side}"))
        return grouped.select(*[F.col(c).alias(f"_{side}_{c}") for c in columns], f"_n_{side}")

    def side_values(side: str) -> Column:
        return F.struct(*[F.col(f"_{side}_{m}").alias(m) for m in measures])

    n, o = counted(new, "new"), counted(old, "old")
    match = [n[f"_new_{c}"].eqNullSafe(o[f"_old_{c}"]) for c in columns]
    both = n.join(o, match, "full_outer")
    key_values = [F.coalesce(F.col(f"_new_{k}"), F.col(f"_old_{k}")).alias(k) for k in keys]
    n_new = F.coalesce(F.col("_n_new"), F.lit(0))
    n_old = F.coalesce(F.col("_n_old"), F.lit(0))
    per_row = both.select(
        *key_values,
        n_new.alias("_rn"),
        n_old.alias("_ro"),
        F.when(F.col("_n_new").isNotNull(), side_values("new")).alias("_vn"),
        F.when(F.col("_n_old").isNotNull(), side_values("old")).alias("_vo"),
    )
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_rn").alias("n_new"),
        F.sum("_ro").alias("n_old"),
        F.max((F.col("_rn") != F.col("_ro")).cast("int")).alias("_differs"),
        F.max("_vn").alias("_vn"),
        F.max("_vo").alias("_vo"),
    )
    changed = F.filter(
        F.array(
            *[
                F.when(~F.col(f"_vn.{m}").eqNullSafe(F.col(f"_vo.{m}")), F.lit(m))
                for m in measures
            ]
        ),
        lambda c: c.isNotNull(),
    )
    kind = (
        F.when(F.col("n_old") == 0, F.lit("added"))
        .when(F.col("n_new") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    one_each = (F.col("n_new") == 1) & (F.col("n_old") == 1)
    return per_key.where(F.col("_differs") == 1).select(
        *keys,
        "n_new",
        "n_old",
        kind.alias("kind"),
        F.when(one_each, changed).alias("changed_columns"),
    )


def reconcile_report(
    actual: DataFrame, actual_order: Sequence, golden_with_position: DataFrame, position_col: str
) -> DataFrame:
    """Compare a computed report with a stored golden copy read as text.

    The actual report's values are rendered as text the way the golden file
    holds them; rows pair by position (the actual report's own order, the
    golden file's line order) and cells compare as exact text.
    """
    indexed = with_row_index(actual, actual_order)
    indexed = indexed.select(
        "row_index", *[_text(actual, c).alias(c) for c in actual.columns]
    )
    golden = golden_with_position.select(
        (F.col(position_col) - 1).alias("row_index"),
        *[c for c in golden_with_position.columns if c != position_col],
    )
    return diff_indexed(indexed, golden, text_compare=True)


# Reference SQL (DuckDB) over ``monthly_obs`` and ``obs_release_prev`` views.

_ALL = "station, year, month, tmax_c, tmin_c, af_days, rain_mm, sun_hours"
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _ALL.split(", "))

WITH_ROW_INDEX_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ORDER}) - 1 AS row_index, {_ALL} FROM monthly_obs
"""


def _diff_cells_sql() -> str:
    cells = []
    for pos, col in enumerate(_ALL.split(", ")):
        cells.append(
            f"SELECT coalesce(l.row_index, r.row_index) AS row_index, '{col}' AS column_name, "
            f"CAST(l.{col} AS VARCHAR) AS left_value, CAST(r.{col} AS VARCHAR) AS right_value, "
            "CASE WHEN l.row_index IS NULL THEN 'right_only' WHEN r.row_index IS NULL THEN 'left_only' "
            f"ELSE 'changed' END AS kind, {pos} AS pos FROM l FULL OUTER JOIN r USING (row_index) "
            f"WHERE l.row_index IS NULL OR r.row_index IS NULL OR l.{col} IS DISTINCT FROM r.{col}"
        )
    return "\nUNION ALL ".join(cells)


DIFF_TABLES_SQL = f"""
WITH l AS (SELECT row_number() OVER (ORDER BY {_ORDER}) - 1 AS row_index, * FROM monthly_obs),
     r AS (SELECT row_number() OVER (ORDER BY {_ORDER}) - 1 AS row_index, * FROM obs_release_prev),
     d AS ({_diff_cells_sql()})
SELECT row_index, column_name, left_value, right_value, kind FROM d ORDER BY row_index, pos
"""

DIFF_RELEASES_BY_KEY_SQL = f"""
WITH n AS (SELECT {_ALL}, count(*) AS c FROM monthly_obs GROUP BY ALL),
     o AS (SELECT {_ALL}, count(*) AS c FROM obs_release_prev GROUP BY ALL),
     j AS (SELECT coalesce(n.station, o.station) AS station, coalesce(n.year, o.year) AS year,
                  coalesce(n.month, o.month) AS month, coalesce(n.c, 0) AS cn, coalesce(o.c, 0) AS co,
                  n.tmax_c AS n_tmax, o.tmax_c AS o_tmax, n.tmin_c AS n_tmin, o.tmin_c AS o_tmin,
                  n.af_days AS n_af, o.af_days AS o_af, n.rain_mm AS n_rain, o.rain_mm AS o_rain,
                  n.sun_hours AS n_sun, o.sun_hours AS o_sun, n.c IS NOT NULL AS in_n, o.c IS NOT NULL AS in_o
           FROM n FULL OUTER JOIN o ON n.station IS NOT DISTINCT FROM o.station
             AND n.year IS NOT DISTINCT FROM o.year AND n.month IS NOT DISTINCT FROM o.month
             AND n.tmax_c IS NOT DISTINCT FROM o.tmax_c AND n.tmin_c IS NOT DISTINCT FROM o.tmin_c
             AND n.af_days IS NOT DISTINCT FROM o.af_days AND n.rain_mm IS NOT DISTINCT FROM o.rain_mm
             AND n.sun_hours IS NOT DISTINCT FROM o.sun_hours),
     k AS (SELECT station, year, month, CAST(sum(cn) AS BIGINT) AS n_new, CAST(sum(co) AS BIGINT) AS n_old,
                  bool_or(cn <> co) AS differs,
                  max_by(n_tmax, in_n) AS nt, max_by(o_tmax, in_o) AS ot,
                  max_by(n_tmin, in_n) AS nm, max_by(o_tmin, in_o) AS om,
                  max_by(n_af, in_n) AS na, max_by(o_af, in_o) AS oa,
                  max_by(n_rain, in_n) AS nr, max_by(o_rain, in_o) AS orr,
                  max_by(n_sun, in_n) AS ns, max_by(o_sun, in_o) AS os
           FROM j GROUP BY station, year, month)
SELECT station, year, month, n_new, n_old,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS kind,
       CASE WHEN n_new = 1 AND n_old = 1 THEN list_filter([
         CASE WHEN nt IS DISTINCT FROM ot THEN 'tmax_c' END,
         CASE WHEN nm IS DISTINCT FROM om THEN 'tmin_c' END,
         CASE WHEN na IS DISTINCT FROM oa THEN 'af_days' END,
         CASE WHEN nr IS DISTINCT FROM orr THEN 'rain_mm' END,
         CASE WHEN ns IS DISTINCT FROM os THEN 'sun_hours' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM k WHERE differs
"""


def _reconcile_sql() -> str:
    def side(table: str) -> str:
        return (
            f"SELECT row_number() OVER (ORDER BY m DESC NULLS LAST, station) - 1 AS row_index, "
            f"station, CAST(m AS VARCHAR) AS max_rain_mm "
            f"FROM (SELECT station, max(rain_mm) AS m FROM {table} GROUP BY station)"
        )

    cells = []
    for pos, col in enumerate(["station", "max_rain_mm"]):
        cells.append(
            f"SELECT coalesce(a.row_index, g.row_index) AS row_index, '{col}' AS column_name, "
            f"a.{col} AS left_value, g.{col} AS right_value, "
            "CASE WHEN a.row_index IS NULL THEN 'right_only' WHEN g.row_index IS NULL THEN 'left_only' "
            f"ELSE 'changed' END AS kind, {pos} AS pos FROM a FULL OUTER JOIN g USING (row_index) "
            f"WHERE a.row_index IS NULL OR g.row_index IS NULL OR a.{col} IS DISTINCT FROM g.{col}"
        )
    return (
        f"WITH a AS ({side('monthly_obs')}), g AS ({side('obs_release_prev')}), "
        f"d AS ({' UNION ALL '.join(cells)}) "
        "SELECT row_index, column_name, left_value, right_value, kind FROM d ORDER BY row_index, pos"
    )


RECONCILE_REPORT_WITH_GOLDEN_SQL = _reconcile_sql()
