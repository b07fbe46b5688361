"""Column names, labels and table schemas of a monitoring network.

The field sheets and gauge files use Portuguese column names, which the published tables preserve.
The constants below provide English aliases for use in code.
"""

from __future__ import annotations

SITE = "site_id"
STATION = "nomeestacao"

# Field sheets.
SAMPLE_DATE = "data_coleta"
WEATHER = "condicao_tempo"
TURBIDITY = "turbidez"
SALINITY = "salinidade"
DISSOLVED_SOLIDS = "tds"
LABELS = (WEATHER, "cor", "turbidez_qualitativa")
MEASURES = (
    "temperatura_agua_c",
    "temperatura_ar_c",
    "od",
    "ph_kit",
    "ph_sonda",
    "amonia",
    "nitrato",
    "nitrito",
    "ortofosfato",
    TURBIDITY,
    "condutividade",
    SALINITY,
    DISSOLVED_SOLIDS,
)
OBSERVATIONS = (*LABELS, *MEASURES)
SHEET_CELLS = (STATION, SAMPLE_DATE, *OBSERVATIONS)
SHEET_COLUMNS = (SITE, *SHEET_CELLS)
VISIT_KEYS = (SITE, SAMPLE_DATE)

# Values of the weather label.
DRY = "seco"
RAINY = "chuvoso"

# Allowed values per column: an inclusive range for numbers, a list for labels.
NUMBER_DOMAINS = {"ph_kit": (0.0, 14.0), "ph_sonda": (0.0, 14.0)}
LABEL_DOMAINS = {WEATHER: (DRY, RAINY)}

# Raw and parsed gauge file columns.
RAW_TIME = "datahora"
RAW_DEPTH = "valormedida"
GAUGE_FILE_COLUMNS = (STATION, RAW_TIME, RAW_DEPTH)
READING_TIME = "reading_time"
DEPTH = "rain_mm"

# Daily rainfall and the rain context of a sample.
DAY = "data"
DAILY_MM = "precipitacao_mm"
READING_COUNT = "numero_leituras"
COVERAGE = "cobertura_dados_chuva"
WET = "choveu"
LAST_RAIN_DATE = "data_ultima_chuva"
DAYS_SINCE_RAIN = "dias_desde_ultima_chuva"
STATION_DAY = (STATION, DAY)
DAILY_COLUMNS = (*STATION_DAY, DAILY_MM, READING_COUNT, COVERAGE)
RAIN_CONTEXT = (DAILY_MM, WET, DAYS_SINCE_RAIN, READING_COUNT, COVERAGE)

# Values of the coverage flag.
LOW = "baixa"
ADEQUATE = "adequada"

# Provenance of a published sample.
SOURCE = "fonte_dado"
INGESTED_AT = "data_ingestao"
FIELD_SOURCE = "Coleta de campo"

SHEET_SCHEMA = ", ".join(
    [f"{SITE} bigint", *(f"{name} string" for name in SHEET_CELLS)]
)

SOURCE_TABLES = {
    "rain_readings": (
        "nomeestacao string, datahora string, valormedida string, source_file string, "
        "received_at timestamp_ntz"
    ),
    "rain_bulletins": "file_name string, received_at timestamp_ntz, file_text string",
    "gauges": (
        "nomeestacao string, network string, municipality string, latitude double, "
        "longitude double"
    ),
    "sampling_sites": (
        "site_id bigint, river string, latitude double, longitude double, public_gauge string, "
        "own_gauge string"
    ),
    "water_samples": SHEET_SCHEMA,
    "sample_loads": f"load_id bigint, {SHEET_SCHEMA}",
    "load_log": "load_id bigint, loaded_at timestamp_ntz, note string",
    "swap_reports": "site_id bigint, data_coleta date, reported_at timestamp_ntz, remark string",
    "field_notes": (
        "site_id bigint, data_coleta date, noted_at timestamp_ntz, condicao_tempo string, "
        "cor string, turbidez_qualitativa string, remark string"
    ),
    "supply_closures": (
        "site_id bigint, closed_at timestamp_ntz, reopened_at timestamp_ntz, cause string"
    ),
    "notebook_entries": (
        "site_id bigint, data_coleta date, typed_at timestamp_ntz, "
        + ", ".join(f"{name} string" for name in MEASURES)
    ),
    "rain_forecasts": (
        "nomeestacao string, issued_at timestamp_ntz, forecast_date date, rain_chance int, "
        "forecast_mm double"
    ),
    "parameter_limits": "parametro string, lo double, hi double",
    "catalog_comments": (
        "statement_no bigint, target_table string, target_column string, comment_text string"
    ),
}
