"""Reconcile the sample sheets with a second, independent transcription of the field notebooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, rint, struct, try_divide, when

from hydrospark.distributed.joins import join_aggregate
from hydrospark.functions.cells import parse_number
from hydrospark.operators.fields import explode_records
from hydrospark.schemas import DISSOLVED_SOLIDS, MEASURES, SALINITY, VISIT_KEYS

_FLOAT_TOLERANCE = 1e-9


def notebook_discrepancies(samples: DataFrame, entries: DataFrame) -> DataFrame:
    """Find measures that differ between the sheet and the notebook and classify them by ``kind``.

    The kinds are ``missing`` (empty or unparseable in the sheet), ``transposed`` (salinity and
    dissolved solids), ``decimal_shift`` and ``different``. Either transcription may be wrong, so
    nothing is corrected. Each visit's latest entry is used, with ties going to the greatest values;
    its empty or unparseable cells are skipped. ``lines`` counts the sheet rows with that value.
    """
    entry = struct("typed_at", *(parse_number(name).alias(name) for name in MEASURES))
    latest_entries = entries.groupBy(*VISIT_KEYS).agg(F.max(entry).alias("entry"))
    notebook_entry = col("entry")
    sheet_value = col("sheet_value")
    notebook_value = col("notebook_value")
    pair = (SALINITY, DISSOLVED_SOLIDS)
    is_transposed = (col(pair[0]) == notebook_entry[pair[1]]) & (
        col(pair[1]) == notebook_entry[pair[0]]
    )
    comparisons = explode_records(
        {
            "parameter": lit(name),
            "sheet_value": col(name),
            "notebook_value": notebook_entry[name],
        }
        for name in MEASURES
    )
    log_ratio = log10(try_divide(sheet_value, notebook_value))
    is_decimal_shift = (rint(log_ratio) != 0) & (
        F.abs(log_ratio - rint(log_ratio)) < _FLOAT_TOLERANCE
    )
    kind = (
        when(sheet_value.isNull(), "missing")
        .when(col("crossed") & col("parameter").isin(*pair), "transposed")
        .when(is_decimal_shift, "decimal_shift")
        .otherwise("different")
    )
    return (
        join_aggregate(
            samples.select(*VISIT_KEYS, *MEASURES), latest_entries, VISIT_KEYS, "inner"
        )
        .select(*VISIT_KEYS, is_transposed.alias("crossed"), comparisons)
        .filter(notebook_value.isNotNull() & ~sheet_value.eqNullSafe(notebook_value))
        .groupBy(
            *VISIT_KEYS, "parameter", sheet_value, notebook_value, kind.alias("kind")
        )
        .agg(count("*").alias("lines"))
    )
