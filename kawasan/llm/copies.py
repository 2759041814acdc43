"""Joining rows to one row per content, when some contents are very common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A content is common when it holds more than this share of all rows, so there
# are fewer common contents than this number.
COMMON = 1000


def join_contents(rows: DataFrame, contents: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined to ``contents``, which has one row per key and counts its rows in ``copies``.

    Common contents, of which there can be only a few, are broadcast; no task then
    receives more than a small share of the rows for one key.  Both tables are
    read twice, so they should be stored ones.
    """
    total = contents.agg(F.sum("copies")).first()[0] or 0
    common = F.col("copies") * COMMON > total
    few = F.broadcast(contents.where(common))
    others = rows.join(F.broadcast(contents.where(common).select(*keys)), keys, "left_anti")
    return rows.join(few, keys).unionByName(others.join(contents.where(~common), keys))
