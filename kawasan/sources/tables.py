"""Reading landed tables and dictionaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dictionaries are fixed reference files (regions, institutions, classes of one
# country); they do not grow with the landed data.  They are broadcast only
# after a row-count check, and joined normally beyond the bound.
DICTIONARY_MAX_ROWS = 500_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def table_glob(base_dir: str, name: str) -> str:
    """A path pattern for a file stream of one table, be it a file or a folder.

    A stream takes a plain path for a folder; a pattern may match either.
    """
    return os.path.join(base_dir, f"{{{name}.parquet}}")


def built_once(df: DataFrame, *columns: str) -> DataFrame:
    """The same rows, with costly columns built once per row before filters test them.

    A filter moves below a plain projection and builds the column again for each
    use; it cannot move below the expansion of an array.
    """
    for name in columns:
        df = df.withColumn(name, F.explode(F.array(name)))
    return df


def small(df: DataFrame, max_rows: int = DICTIONARY_MAX_ROWS) -> DataFrame:
    """Broadcast-hint a dictionary-sized table after checking its size.

    The check is one count over a small table.  A table over the bound is
    returned unhinted, so the optimizer falls back to a shuffle join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
