"""Run this package's Python code in Spark tasks without installing it on the executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from hydrospark.distributed.execution import create_scratch_dir
from hydrospark.llm import batches
from hydrospark.sources import files

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "hydrospark-tasks.zip"


def map_batches(
    df: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition's iterator of Arrow batches."""
    _distribute_package(df.sparkSession)
    return df.mapInArrow(
        lambda partition: _release_memory_after(work(partition)), schema
    )


def make_arrow_udf(
    work: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``work`` to its input columns one batch at a time."""
    _distribute_package(SparkSession.active())
    return arrow_udf(work, return_type)


def make_sliced_udf(
    work: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``work`` to one column in slices of a few megabytes."""

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            values[span] for values in arrays for span in batches.slice_by_size(values)
        )
        return _release_memory_after(map(work, slices))

    return make_arrow_udf(apply_to_slices, return_type)


def _release_memory_after(results: Iterator) -> Iterator:
    """Release unused Arrow memory at the end of a task, since the worker may then sit idle."""
    yield from results
    pa.default_memory_pool().release_unused()


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once, unless the job was submitted as an archive."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    archive_uri = files.join_path(create_scratch_dir(spark, "sources"), _ARCHIVE_NAME)
    file_system, path = files.resolve_hadoop_path(spark, archive_uri)
    out = file_system.create(path)
    out.write(zip_buffer.getvalue())
    out.close()
    sc.addPyFile(archive_uri)
