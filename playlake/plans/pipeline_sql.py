"""Reference SQL (DuckDB dialect) for the layer loads.

Stored tables must hold what the cleaning statements return, so the
expected row counts follow from those statements.
"""

from playlake.plans.silver_sql import CLEANING_SQL
from playlake.schemas import RAW_TABLES

def _counts(sources: dict[str, str], count_col: str = "row_count") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS {count_col} FROM ({sql})"
        for name, sql in sources.items()
    )


_RAW = {t: f"SELECT * FROM {t}" for t in RAW_TABLES}

SNAPSHOT_BRONZE_SQL = _counts(_RAW)
BUILD_SILVER_SQL = _counts(CLEANING_SQL)

SILVER_APPEND_RERUN_SQL = (
    f"SELECT table_name, row_count AS rows_after_first, 2 * row_count AS rows_after_second "
    f"FROM ({BUILD_SILVER_SQL})"
)

CLEANING_REJECT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS raw_rows, "
    f"CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS kept_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM ({sql})) AS BIGINT) AS dropped_rows"
    for t, sql in CLEANING_SQL.items()
)
