"""Job entry points: each is a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a read-only directory of tables, as described in ``candlehouse.sources.tables``. Jobs that write
output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it. To use a custom
source or target, call ``plans``, ``streaming``, ``operators`` or ``models`` directly.
"""

import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# CTEs shared by the SQL files, in dependency order: each may reference the ones before it.
_SHARED_VIEWS = (
    "classified",
    "well_formed",
    "feed_rows",
    "sound_messages",
    "record_rows",
    "stored_rows",
    "checked_rows",
    "bars",
)


def load_reference_sql(query: Query) -> str:
    """Load the DuckDB SQL that computes the query's result independently of Spark, from the file named after it."""
    return with_shared_views(
        resources.files(query.__module__)
        .joinpath(f"{query.__name__}.sql")
        .read_text("utf-8")
    )


def with_shared_views(sql: str) -> str:
    """Prepend the shared CTEs that the statement depends on."""
    ctes: list[str] = []
    for name in reversed(_SHARED_VIEWS):
        if re.search(rf"\b(FROM|JOIN) {name}\b", "\n".join([*ctes, sql])):
            ctes.insert(
                0,
                f"{name} AS (\n{resources.files(__name__).joinpath(f'{name}.sql').read_text('utf-8')})",
            )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
