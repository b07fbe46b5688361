"""Warehouse table definitions.

Tables affected by late-arriving rainfall data are partitioned by month, and raw readings by source
file, so that an update rewrites only the affected partitions.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata

from hydrospark.schemas import DAY, SAMPLE_DATE
from hydrospark.sources.warehouse import Table

BRONZE_SAMPLES = Table("bronze.coletas_agua_raw")
BRONZE_READINGS = Table("bronze.chuva_raw", partition=("source_file", "string"))
SILVER_SAMPLES = Table("silver.coletas_agua")
SILVER_DAILY = Table("silver.precipitacao_diaria", month_of=DAY)
GOLD_FACT = Table("gold.fato_qualidade_agua", month_of=SAMPLE_DATE)

SAMPLE_VERSIONS = "bronze.coletas_agua_versoes"
BULLETIN_LINES = Table("bronze.boletins", month_of="received_at")
BULLETIN_QUARANTINE = Table("bronze.boletins_quarentena", month_of="received_at")
BULLETIN_TOTALS = Table("silver.precipitacao_boletins", month_of=DAY)
VALIDATED_READINGS = Table("silver.leituras", partition=("outcome", "string"))
GAUGE_REGISTER = Table("silver.estacoes")
DAILY_REVISIONS = Table("silver.precipitacao_revisoes")


def get_station_daily_table(station: str) -> Table:
    """Return a station's daily table. A hash suffix prevents collisions of normalized names."""
    normalized = (
        unicodedata.normalize("NFKD", station)
        .encode("ascii", "ignore")
        .decode()
        .lower()
    )
    digest = hashlib.sha256(station.encode()).hexdigest()[:8]
    return Table(
        "_".join([SILVER_DAILY.name, *re.findall("[a-z0-9]+", normalized), digest])
    )
