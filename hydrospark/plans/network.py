"""Source tables of a monitoring network and the base views used by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrospark.operators import cleaning, rainfall, sample_rain
from hydrospark.schemas import SOURCE_TABLES
from hydrospark.session import GAUGE_PARTITION_SETTINGS, apply_defaults
from hydrospark.sources import files

# Cap the micro-batch size so that a stream checkpoints its progress through a large backlog.
MAX_BATCH_BYTES = 256 * 2**30


class Network:
    """A folder with one Parquet file or folder, ``<name>.parquet``, per source table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark, GAUGE_PARTITION_SETTINGS)
        self.folder = str(folder)

    def raw(self, name: str) -> DataFrame:
        """Read a source table as stored, using its declared schema."""
        return self.spark.read.schema(SOURCE_TABLES[name]).parquet(self._pattern(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a source table's existing and new files in bounded micro-batches."""
        reader = self.spark.readStream.schema(SOURCE_TABLES[name])
        if files_per_batch is None:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        else:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A stream source must be a folder or a glob; only a glob can also match a single file.
        folder, _, file_name = self._pattern(name).rpartition("/")
        return reader.parquet(f"{folder}/{{{file_name}}}")

    def table(self, name: str) -> DataFrame:
        """Read a source table, converting empty strings and NaN to null."""
        return cleaning.blanks_to_null(self.raw(name))

    def samples(self) -> DataFrame:
        """Return the parsed rows of the current sample sheets."""
        return cleaning.parse_samples(self.raw("water_samples"))

    def readings(self) -> DataFrame:
        """Return the parsed gauge readings that have a station name."""
        return cleaning.parse_readings(self.raw("rain_readings"))

    def daily(self) -> DataFrame:
        """Aggregate rainfall by station and day, as in the silver layer."""
        return rainfall.compute_daily_totals(self.readings())

    def fact(self) -> DataFrame:
        """Join samples to daily rainfall, as in the gold layer, without writing a table."""
        return sample_rain.build_quality_fact(self.samples(), self.daily())

    def _pattern(self, name: str) -> str:
        return files.escape_glob(files.join_path(self.folder, f"{name}.parquet"))
