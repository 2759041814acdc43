"""Row filters on chosen addresses and stored geocoder hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kawasan.functions.address import is_foreign
from kawasan.functions.geocode import inside_country, to_number
from kawasan.functions.text import has_text
from kawasan.sources.tables import built_once


def drop_foreign_addresses(df: DataFrame, address_col: str = "address",
                           terms=None) -> DataFrame:
    """Drop null addresses and those naming a foreign place (literal,
    case-insensitive substring)."""
    a = F.col(address_col)
    return built_once(df, address_col).where(a.isNotNull() & ~is_foreign(a, terms))


def drop_blank_addresses(df: DataFrame, address_col: str = "address") -> DataFrame:
    """Keep rows whose address holds at least one non-white-space character."""
    return df.where(has_text(F.col(address_col)))


def filter_geocode_hits(hits: DataFrame) -> DataFrame:
    """Hits inside the national bounding box whose display name ends with the
    country; coordinates come back as doubles, unparseable ones drop the hit."""
    lat, lon = to_number(F.col("lat")), to_number(F.col("lon"))
    parsed = hits.withColumn("lat", lat).withColumn("lon", lon)
    return parsed.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                        & inside_country(F.col("lat"), F.col("lon"), F.col("display_name")))
