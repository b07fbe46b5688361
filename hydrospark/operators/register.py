"""Backfill the station register using station metadata from delivered gauge files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from hydrospark.functions import geo
from hydrospark.functions.cells import parse_comma_number, text
from hydrospark.schemas import STATION


def backfill_register(gauges: DataFrame, lines: DataFrame) -> DataFrame:
    """Return all registered or reporting stations, filling missing fields from bulletin lines.

    Municipality and position each use the station's latest non-null reported value. Existing
    register values take precedence, and latitude and longitude always come from the same source.
    """
    cells = col("cells")
    parsed_lines = lines.filter(col(STATION).isNotNull()).withColumns(
        {
            "town": text(cells["municipio"]),
            "latitude": parse_comma_number(cells["latitude"]),
            "longitude": parse_comma_number(cells["longitude"]),
        }
    )

    def get_latest_non_null(value: Column) -> Column:
        sort_key = struct("received_at", "file_name", "line_no", value.alias("value"))
        return F.max(when(value.isNotNull(), sort_key))["value"]

    latest_metadata = parsed_lines.groupBy(STATION).agg(
        get_latest_non_null(col("town")).alias("reported_municipality"),
        get_latest_non_null(geo.make_position()).alias("reported"),
    )
    position = coalesce(geo.make_position(), "reported")
    return (
        gauges.withColumn("listed", lit(True))
        .join(latest_metadata, STATION, "full")
        .select(
            STATION,
            col("listed").isNotNull().alias("listed"),
            "reported_municipality",
            col("reported.latitude").alias("reported_latitude"),
            col("reported.longitude").alias("reported_longitude"),
            coalesce(text("municipality"), "reported_municipality").alias(
                "municipality"
            ),
            position["latitude"].alias("latitude"),
            position["longitude"].alias("longitude"),
        )
    )
