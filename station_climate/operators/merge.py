"""Upserts by key with whole-group replacement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from station_climate.schema import KEY_COLUMNS, OBSERVATION_COLUMNS
from station_climate.sinks.tables import VersionedTable


def upsert_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Every source row plus every target row whose key (null matching null)
    does not occur in the source.  Target rows of a key present in the
    source are replaced as a group; repeats keep their multiplicity.
    Applying the same source again gives the same rows."""
    source_keys = source.select(*keys).dropDuplicates()
    condition = [target[k].eqNullSafe(source_keys[k]) for k in keys]
    kept = target.join(source_keys, condition, "left_anti")
    columns = target.columns
    return source.select(*columns).unionByName(kept.select(*columns))


def merge_into_table(
    table: VersionedTable,
    source: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    columns: Sequence[str] = OBSERVATION_COLUMNS,
    sequence: int | None = None,
) -> int:
    """Upsert ``source`` into a versioned table and commit the result as its
    next version (or as ``sequence``).  The current version is read, merged
    and written as a new version; a stopped merge leaves the old version
    current and a repeated merge leaves the same content."""
    current = table.read()
    if current is None:
        raise FileNotFoundError(f"no committed version in {table.root}")
    merged = upsert_by_key(current.select(*columns), source.select(*columns), keys)
    return table.commit(merged, sequence)


# Reference SQL (DuckDB): the merged release.
MERGE_RELEASE_SQL = """
SELECT * FROM monthly_obs
UNION ALL
SELECT * FROM obs_release_prev p WHERE NOT EXISTS (
  SELECT 1 FROM monthly_obs s WHERE s.station IS NOT DISTINCT FROM p.station
    AND s.year IS NOT DISTINCT FROM p.year AND s.month IS NOT DISTINCT FROM p.month)
"""


def _upsert_sql() -> str:
    from station_climate.operators.cleaning import PARSE_OBSERVATION_LINES_SQL
    from station_climate.sources.documents import CURRENT_DOCUMENT_LINES_SQL

    parsed = PARSE_OBSERVATION_LINES_SQL.replace("FROM doc_lines", "FROM cur")
    return f"""
WITH cur AS ({CURRENT_DOCUMENT_LINES_SQL}),
     src AS (SELECT station, year, month, tmax_c, tmin_c, af_days, rain_mm, sun_hours FROM ({parsed}))
SELECT * FROM src
UNION ALL
SELECT * FROM monthly_obs t WHERE NOT EXISTS (
  SELECT 1 FROM src s WHERE s.station IS NOT DISTINCT FROM t.station
    AND s.year IS NOT DISTINCT FROM t.year AND s.month IS NOT DISTINCT FROM t.month)
"""


UPSERT_EXTRACTED_OBSERVATIONS_SQL = _upsert_sql()
