"""Source table generators for tests. All names, notes and corrupted values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hydrospark.schemas import LABELS, MEASURES, SOURCE_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NAN = float("nan")

# The date range spans a month boundary and a DST gap in the test session's time zone.
_START = datetime(2025, 2, 20)
_DAYS = 26

_POSITIONS = {
    "Açude": (-2.0, -74.0),
    "Barra": (-2.0, -74.0),
    "Cais": (-2.0, -73.9),
    "Dique": (-2.0, -73.8),
    "Encosta": (-2.0, -73.6),
    "Leste": (0.0, 179.98),
    "Oeste": (0.0, -179.98),
    "Polo": (90.0, 0.0),
    "Quase Polo": (89.95, 170.0),
    "Sem Lugar": (None, -74.0),
    "Fora do Mapa": (358.0, -74.0),
    "Sem Número": (_NAN, _NAN),
}
_STATIONS = [*_POSITIONS, "Não Listada"]
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "AÇUDE",
    "Barra ",
    "Ac\u0327ude",
    'o "Cais"; velho',
    "#1",
]
_DEPTHS = ["0,0"] * 6 + [
    "0,02",
    "0,03",
    "0,2",
    "0.20",
    "4",
    "5,",
    ",5",
    " 10,0 ",
    "+15,0",
    "20",
]
_EDGE_CASE_DEPTHS = [None, "", " ", "NaN", "1.638,4", "1e1"]
_EDGE_CASE_DEPTHS += ["-0,05", "-30", "-0", "0,0499999999", "999,9"]
_EDGE_CASE_TIMES = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01T10:00:00",
    "2025-03-01",
    "01/03/2025 10:00:00",
    "2025-03-01 10:00:00.1234567",
    " 2025-03-01 10:00:00 ",
    "2025-03-09 02:30:00",
    "2000-01-01 00:00:00.0",
    "1969-12-31 23:59:59.5",
    "1582-10-10 12:00:00",
    "9025-03-01 10:00:00",
]
_NUMBERS = [
    "7",
    "7.0",
    "7",
    "6.5",
    "7.5",
    "7.25",
    "8",
    "6",
    "+7.",
    " 7.9 ",
    "0",
    "14",
    ".5",
    "113",
]
_EDGE_CASE_NUMBERS = [
    None,
    None,
    "",
    " ",
    "7,2",
    "NaN",
    "<0.02",
    "1e1",
    "7d",
    "7\t",
    "-1",
    "-0",
    "14.01",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "17/03/2025",
    "2025-02-30",
    "2025-3-1",
    " 2025-03-01 ",
    "2025-03-01 10:00",
]
_TEXTS = [
    None,
    "",
    " ",
    "Seco",
    "seco ",
    "límpida",
    'um "tom", leve',
    "a\nb",
    "c\\",
    "～",
    "🌧",
]


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows to one Parquet file with the source table's schema; missing columns are null."""
    columns = (column.split() for column in SOURCE_TABLES[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_network(folder: Path, **tables: Sequence[dict]) -> str:
    """Write each source table as a Parquet directory under `folder`; omitted tables are empty."""
    for name in SOURCE_TABLES:
        write_table(
            folder / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, ())
        )
    return str(folder)


def make_reading(
    station: str | None, timestamp: object, depth: str | None, **overrides: object
) -> dict:
    """Build a raw rain gauge reading with default ingestion metadata."""
    row = {
        "nomeestacao": station,
        "datahora": timestamp and str(timestamp),
        "valormedida": depth,
    }
    return (
        row
        | {"source_file": "data_1.csv", "received_at": datetime(2026, 1, 1)}
        | overrides
    )


def sample(
    site_id: int, sample_date: object, station: str | None = None, **fields: object
) -> dict:
    """Build a raw water sample row."""
    raw_fields = {"data_coleta": sample_date, "nomeestacao": station} | fields
    return {"site_id": site_id} | {
        k: None if v is None else str(v) for k, v in raw_fields.items()
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small, low-cardinality source tables so that ties and boundary cases are common."""
    rng = random.Random(seed)
    samples = _add_duplicates(rng, [_generate_sheet_line(rng) for _ in range(420)])
    samples += [
        sample(1, day, "Cais", od=3, turbidez=9) for day in ("0225-03-01", "9025-03-01")
    ]
    samples += [sample(90, None), sample(91, "2025-03-01", "Cais", od="0.1234567")]
    samples += [
        sample(
            92,
            f"2025-03-0{day}",
            "Cais",
            od=7,
            condicao_tempo=("seco", "chuvoso")[day % 2],
        )
        for day in range(1, 8)
    ]
    return {
        "rain_readings": _add_duplicates(rng, _generate_readings(rng)),
        "rain_bulletins": _generate_bulletins(rng),
        "gauges": [
            {
                "nomeestacao": name,
                "municipality": municipality,
                "latitude": lat,
                "longitude": lon,
            }
            for (name, (lat, lon)), municipality in zip(
                _POSITIONS.items(), [*"AAABBBCCCC", "", None]
            )
        ],
        "sampling_sites": _generate_sites(rng),
        "water_samples": samples,
        "sample_loads": _generate_loads(rng, samples[:120]),
        "load_log": [
            {"load_id": load_id, "loaded_at": loaded_at, "note": note}
            for load_id, loaded_at, note in [
                (2, datetime(2025, 11, 1), "primeiro"),
                (3, datetime(2026, 1, 1), ""),
                (5, datetime(2026, 1, 1), None),
                (9, datetime(2026, 1, 1, 0, 0, 1), "último"),
            ]
        ],
        "swap_reports": _add_duplicates(rng, [_generate_visit(rng) for _ in range(40)]),
        "field_notes": _add_duplicates(rng, [_generate_note(rng) for _ in range(300)]),
        "supply_closures": _add_duplicates(
            rng, [_generate_closure(rng) for _ in range(200)]
        ),
        "parameter_limits": [
            {"parametro": name, "lo": lo, "hi": hi}
            for name, lo, hi in [
                ("ph_kit", 6.0, 7.9),
                ("od", _NAN, 7.0),
                ("tds", 7.0, None),
                ("amonia", None, None),
                ("nitrato", 7.5, 6.5),
                ("TURBIDEZ", 0.0, 1.0),
            ]
        ],
        "catalog_comments": _make_comments(),
        "notebook_entries": _add_duplicates(
            rng, [_generate_notebook_entry(rng) for _ in range(200)]
        ),
        "rain_forecasts": _add_duplicates(
            rng, [_generate_forecast(rng) for _ in range(900)]
        ),
    }


def _maybe_inject_edge_case(
    rng: random.Random, value: object, edge_cases: Sequence, probability: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else value


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 12
    rng.shuffle(rows)
    return rows


def _generate_timestamp(rng: random.Random, day_offset: int | None = None) -> datetime:
    """Generate a timestamp that is often exactly or almost 1, 6 or 24 hours from another."""
    return _START + timedelta(
        days=rng.randrange(_DAYS) if day_offset is None else day_offset,
        hours=rng.choice([0, 0, 1, 2, 6, 12, 23]),
        minutes=rng.choice([0, 0, 0, 10, 50]),
        microseconds=_maybe_inject_edge_case(rng, 0, [-1, 1]),
    )


def _generate_date(rng: random.Random) -> date:
    day_offset = (
        rng.randrange(-2, _DAYS + 4)
        if rng.random() < 0.75
        else rng.randrange(-300, 300)
    )
    return _START.date() + timedelta(days=day_offset)


def _generate_gauge_cells(
    rng: random.Random, station: str, timestamp: datetime
) -> tuple:
    raw_timestamp = _maybe_inject_edge_case(
        rng, str(timestamp), [timestamp.strftime("%Y-%m-%d %H:%M:%S.%f")], 0.3
    )
    return (
        _maybe_inject_edge_case(rng, station, _EDGE_CASE_NAMES, 0.04),
        _maybe_inject_edge_case(rng, raw_timestamp, _EDGE_CASE_TIMES, 0.04),
        _maybe_inject_edge_case(rng, rng.choice(_DEPTHS), _EDGE_CASE_DEPTHS),
    )


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = [make_reading(None, _START, "1", received_at=datetime(2025, 6, 1))]
    for station in _STATIONS:
        for day_offset in range(_DAYS):
            depth_override = rng.choice(["0,0", "0,0", "0,0", "", "any", "any", "any"])
            for _ in range(rng.choice([0, 1, 4, 5, 5, 9, 14])):
                timestamp = _generate_timestamp(rng, day_offset)
                name, raw_timestamp, depth = _generate_gauge_cells(
                    rng, station, timestamp
                )
                ingestion_metadata = {
                    "source_file": rng.choice(
                        ["data_1.csv", "data_2 b+%.csv", "data_.csv"]
                    ),
                    "received_at": timestamp
                    + timedelta(
                        hours=_maybe_inject_edge_case(rng, 0, [2, 3, 24, 600], 0.25)
                    ),
                }
                depth = depth if depth_override == "any" else depth_override
                rows.append(
                    make_reading(name, raw_timestamp, depth, **ingestion_metadata)
                )
    return rows


def _generate_bulletins(rng: random.Random) -> list[dict]:
    def generate_csv_body(row_format: str, line_sep: str = "\n") -> str:
        rows = []
        for _ in range(150):
            timestamp = _generate_timestamp(rng, rng.randrange(_DAYS + 6))
            fields = _generate_gauge_cells(rng, rng.choice(_STATIONS[:4]), timestamp)
            line = row_format.format(*(field or "" for field in fields))
            rows.append(
                _maybe_inject_edge_case(rng, line, ["", " ", line[:9], line + ";"])
            )
        return line_sep.join(rows)

    header = "nomeEstacao;datahora;valorMedida"
    default_format = "{0};{1};{2}"
    nonstandard_header = " DATAHORA ;x;valorMedida;NomeEstacao"
    file_contents = {
        "data_a.csv": f"{header}\n{generate_csv_body(default_format)}\n",
        "data_b.csv": f"\ufeff{nonstandard_header}\r\n"
        + generate_csv_body("{1};;{2};{0}", "\r\n"),
        "data_c.csv": f"{header};;\n" + generate_csv_body("{0};{1};{2};;") + "\r",
        "data_header_only.csv": header,
        "data_all_cut.csv": f"{header}\nCais;2025\n\n",
        "data_empty.csv": "",
        "data_mark_only.csv": "\ufeff",
        "data_blank_first.csv": f"\n{header}\n{generate_csv_body(default_format)}",
        "data_twice.csv": f"{header};datahora\n" + generate_csv_body("{0};{1};{2};{1}"),
        "data_tabs.csv": f"{header}\n{generate_csv_body(default_format)}".replace(
            ";", "\t"
        ),
        "DATA_a.csv": f"{header}\n{generate_csv_body(default_format)}",
        "data_a.csv.tmp": "",
    }
    return [
        {
            "file_name": name,
            "received_at": datetime(
                2025, 4, 2 if name in ("data_a.csv", "data_b.csv") else 1
            ),
            "file_text": text,
        }
        for name, text in file_contents.items()
    ]


def _generate_sites(rng: random.Random) -> list[dict]:
    coordinates = [(-2.0, -73.95), (-2.01, -74.0), (0.0, 180.0), (89.99, -20.0)]
    coordinates += [(None, 0.0), (-2.0, 286.0)]
    return [
        {
            "site_id": site_id,
            "river": rng.choice(["Rio Azul", "", None]),
            "latitude": coordinates[site_id % len(coordinates)][0],
            "longitude": coordinates[site_id % len(coordinates)][1],
            "public_gauge": _maybe_inject_edge_case(
                rng, rng.choice(_STATIONS[:3]), _EDGE_CASE_NAMES, 0.25
            ),
            "own_gauge": rng.choice([*_STATIONS[:3], None, ""]),
        }
        for site_id in [*range(1, 8), *range(20, 30)]
    ]


def _generate_site_id(rng: random.Random) -> int:
    return rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8])


def _generate_sheet_line(rng: random.Random) -> dict:
    fields = {
        name: _maybe_inject_edge_case(
            rng, rng.choice(_NUMBERS), _EDGE_CASE_NUMBERS, 0.25
        )
        for name in MEASURES
    }
    fields |= {
        name: _maybe_inject_edge_case(rng, rng.choice(["seco", "chuvoso"]), _TEXTS, 0.4)
        for name in LABELS
    }
    fields["tds"] = _maybe_inject_edge_case(
        rng, fields["tds"], ["20", "21.5", "19"], 0.7
    )
    sample_date = _maybe_inject_edge_case(rng, _generate_date(rng), _EDGE_CASE_DATES)
    return sample(
        _generate_site_id(rng),
        sample_date,
        _maybe_inject_edge_case(rng, rng.choice(_STATIONS[:5]), _EDGE_CASE_NAMES),
        **fields,
    )


def _generate_loads(rng: random.Random, samples: list[dict]) -> list[dict]:
    updates = [
        {name: value}
        for name in ("od", "cor", "data_coleta")
        for value in ("7.0", "", None)
    ]
    rows = [
        row | _maybe_inject_edge_case(rng, {}, updates, 0.2) | {"load_id": load_id}
        for load_id in (2, 5, 7, 9, 12)
        for row in samples
        if rng.random() < 0.8
    ]
    return _add_duplicates(rng, rows)


def _generate_visit(rng: random.Random) -> dict:
    return {
        "site_id": _maybe_inject_edge_case(rng, _generate_site_id(rng), [None]),
        "data_coleta": _maybe_inject_edge_case(rng, _generate_date(rng), [None]),
    }


def _generate_note(rng: random.Random) -> dict:
    noted_at = rng.choice(
        [None, datetime(1960, 1, 1), datetime(2025, 4, 1), datetime(2025, 4, 1)]
    )
    return (
        _generate_visit(rng)
        | {"noted_at": noted_at}
        | {name: rng.choice(_TEXTS) for name in LABELS}
    )


def _generate_notebook_entry(rng: random.Random) -> dict:
    numbers = [*_NUMBERS, "70", "0.65", "20"]
    fields = {
        name: _maybe_inject_edge_case(
            rng, rng.choice(numbers), _EDGE_CASE_NUMBERS, 0.25
        )
        for name in MEASURES
    }
    return (
        _generate_visit(rng)
        | {"typed_at": rng.choice([None, _START, datetime(2025, 4, 1)])}
        | fields
    )


def _generate_forecast(rng: random.Random) -> dict:
    issued_at = _generate_timestamp(rng)
    return {
        "nomeestacao": _maybe_inject_edge_case(
            rng, rng.choice(_STATIONS[:5]), _EDGE_CASE_NAMES
        ),
        "issued_at": issued_at,
        "forecast_date": _maybe_inject_edge_case(
            rng, issued_at.date() + timedelta(rng.randrange(-1, 4)), [None]
        ),
        "rain_chance": _maybe_inject_edge_case(
            rng, rng.choice([0, 49, 50, 80, 100]), [None, -1, 101, 999]
        ),
        "forecast_mm": _maybe_inject_edge_case(
            rng, rng.choice([0.0, 0.4, 12.5]), [None, _NAN, -99.0], 0.3
        ),
    }


def _generate_closure(rng: random.Random) -> dict:
    closed_at = _generate_timestamp(rng)
    reopened_at = closed_at + timedelta(hours=rng.choice([-1, 0, 1, 6, 24, 60]))
    return {
        "site_id": _generate_site_id(rng),
        "closed_at": closed_at,
        "reopened_at": _maybe_inject_edge_case(
            rng, reopened_at, [None] * 12 + [datetime(9999, 12, 31)]
        ),
    }


def _make_comments() -> list[dict]:
    statements = [
        ("silver.coletas_agua", None, "Draft"),
        (
            "silver.coletas_agua",
            "",
            'It\'s "typed";\n-- see forms\\new ${spark.master} :x',
        ),
        ("silver.coletas_agua", "nomeestacao", "Named on the sheet"),
        ("silver.coletas_agua", "tds", "Draft"),
        ("silver.coletas_agua", "tds", "O₂ 'and' \\n `more`\r\n100% ${spark.master} "),
        ("silver.coletas_agua", "OD", "Wrong case"),
        ("silver.precipitacao_diaria", "nomeestacao", "Named in the gauge file"),
        ("silver.precipitacao_diaria", "precipitacao_mm", "Millimetres"),
        ("silver.precipitacao_diaria", "numero_leituras", "Lines"),
        ("silver.precipitacao_diaria", "choveu", "Not a column of this table"),
        ("gold.fato_qualidade_agua", "numero_leituras", "Lines of that day"),
        ("gold.resumo", None, "No such table"),
    ]
    return [
        {
            "statement_no": n,
            "target_table": table,
            "target_column": column,
            "comment_text": text,
        }
        for n, (table, column, text) in reversed(list(enumerate(statements)))
    ]
