"""Synthetic input tables for the tests.

All reports, locations, responses and malformed values are synthetic; none describes a real event.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from atalaya import schemas

SCHEMAS = {
    "incidents": schemas.INCIDENTS,
    "api_records": schemas.API_RECORDS,
    "api_pages": schemas.API_PAGES,
    "csv_files": schemas.CSV_FILES,
    "incident_feed": schemas.INCIDENT_FEED,
    "dashboard_filters": schemas.DASHBOARD_FILTERS,
}
CSV_HEADER = ",".join(schemas.PUBLISHED_HEADERS)

_DEFAULT_TEXT_FIELDS = {
    "cod_depto": "05",
    "departamento": "NORTE",
    "cod_muni": "05001",
    "municipio": "ALFA",
    "zona": "URBANA",
    "sexo": "MASCULINO",
    "arma_medio": "PROYECTIL",
    "modalidad_presunta": "RIÑA",
    "spoa_caracterizacion": "DOLOSO",
}


def make_incident(occurred_at: str | None = "2020-01-01", **overrides) -> dict:
    """Build a row of the incident file."""
    return {
        "fecha_hecho": occurred_at and datetime.fromisoformat(occurred_at),
        **_DEFAULT_TEXT_FIELDS,
        "cantidad": 1,
    } | overrides


def make_api_record(occurred_at: str | None = "2020-01-01", **overrides) -> dict:
    """Build a record of string values keyed by the API's field names."""
    values = {
        "fecha_hecho": occurred_at,
        **_DEFAULT_TEXT_FIELDS,
        "cantidad": "1",
    } | overrides
    return {key: values[name] for key, name in schemas.API_KEYS.items()}


def make_message(
    report_id: int, revision: int = 1, published: str = "2020-02-01", **overrides
) -> dict:
    """Build an incident feed message."""
    return {
        "report_id": report_id,
        "revision": revision,
        "published_at": datetime.fromisoformat(published),
        "withdrawn": False,
        **make_incident(fecha_hecho=date(2020, 1, 1)),
    } | overrides


def make_response(
    response_id: int, body, pull=1, offset=0, page_size=2, status: int | None = 200
) -> dict:
    """Build a response log row. An integer `body` generates a JSON array of that many records."""
    text = json.dumps([make_api_record()] * body) if isinstance(body, int) else body
    return dict(
        zip(
            schemas.API_PAGES.names,
            (response_id, pull, offset, page_size, status, text),
        )
    )


def make_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def _make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given input table under `folder` and return the folder path."""
    for table_name, rows in tables.items():
        table_dir = Path(folder, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _make_arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


# The first value in each list is by far the most frequent, so every key column is skewed.
_LOCATIONS = [
    ("05", "NORTE", "05001", "ALFA"),
    ("05", "NORTE", "05001", "ALFA NUEVA"),
    ("05", None, "05001", None),
    ("05", "NORTE", "05002", 'EL "ALTO", SUR'),
    ("76", "SUR", "76001", "ALFA"),
    ("76", "sur", "76001000", "ÁLAMO"),
    ("", "", "", ""),
    (None, "ESTE", "08001", "GAMMA"),
    ("09", "OESTE", None, "DELTA"),
]
_CATEGORIES = {
    "zona": ["URBANA", "RURAL", "RURAL", "rural", "RURAL ", "", None],
    "sexo": ["MASCULINO", "FEMENINO", "FEMENINO", "", None],
    "arma_medio": [
        "PROYECTIL",
        "FILO O PUNTA",
        "\uff21",
        "\U0001f52a",
        "*",
        "a=b",
        None,
    ],
    "modalidad_presunta": [
        "RIÑA",
        "RIN\u0303A",
        "nota,\r\ncon 2.50 \\ y más " * 90,
        "null",
        None,
    ],
    "spoa_caracterizacion": ["DOLOSO", "FEMINICIDIO", "AGRAVADO", "", "SIN DATO", None],
}
_DATE_FORMATS = [
    "%Y-%m-%dT00:00:00.000",
    "%Y/%m/%d",
    " %Y-%m-%d 23:59 ",
    "%Y-%m/%d",
    "%d/%m/%Y",
]
_INVALID_DATES = [
    "2023-02-29",
    "2019",
    "2019-03",
    "2019-3-7x",
    "2019-03-07\n",
    "0000-01-01",
    "",
    None,
]
_RAW_COUNTS = [
    "1",
    "2.5",
    "-0.5",
    "+2",
    " 02 ",
    "0",
    "1,5",
    "NaN",
    "1e2",
    "2147483647.5",
    "",
    None,
]


def _skewed_choice(rng: random.Random, choices: list):
    return choices[0] if rng.random() < 0.4 else rng.choice(choices)


def _generate_dirty_incident(rng: random.Random) -> dict:
    occurred_at = datetime(2014, 11, 1) + timedelta(
        minutes=rng.randrange(64 * 30 * 24 * 60)
    )
    row = {
        "fecha_hecho": (
            None if occurred_at.month == 7 and occurred_at.year % 2 else occurred_at
        )
    }
    row |= dict(zip(schemas.TEXT_COLUMNS, _skewed_choice(rng, _LOCATIONS)))
    row |= {name: _skewed_choice(rng, values) for name, values in _CATEGORIES.items()}
    if row["sexo"] == "FEMENINO" and rng.random() < 0.8:
        row["spoa_caracterizacion"] = "FEMINICIDIO"
    return row | {"cantidad": _skewed_choice(rng, [1, 0, -1, -2, 3, None])}


def _generate_dirty_record(
    rng: random.Random, date_formats: list[str] = _DATE_FORMATS
) -> dict:
    row = _generate_dirty_incident(rng)
    occurred_at = row.pop("fecha_hecho")
    raw_date = (
        occurred_at.strftime(_skewed_choice(rng, date_formats))
        if occurred_at
        else rng.choice(_INVALID_DATES)
    )
    return make_api_record(
        raw_date, **row | {"cantidad": _skewed_choice(rng, _RAW_COUNTS)}
    )


def _generate_dirty_body(rng: random.Random, page_size: int) -> str | None:
    records = [
        _generate_dirty_record(rng)
        for _ in range(_skewed_choice(rng, [page_size] * 6 + [0, 1, 2 * page_size]))
    ]
    for record in records[::2]:
        record |= {
            "cantidad": rng.choice([2, 2.5, 12345678.5]),
            "ZONA": "x",
            "geo": {"at": [1.5]},
        }
        del record[rng.choice(["sexo", "spoa_caracterizacion"])]
    valid_body = json.dumps(
        records, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    invalid_bodies = [
        valid_body[:-1],
        valid_body + "]",
        "[],[]",
        '{"error":true}',
        "[{},3]",
        "[null]",
        "7",
        "",
        None,
    ]
    return valid_body if rng.random() < 0.8 else rng.choice(invalid_bodies)


def _generate_dirty_pages(rng: random.Random) -> list[dict]:
    pages = []
    for response_id in range(240):
        pull = _skewed_choice(rng, range(14))
        offset = 3 * rng.randrange(4 if pull else 12)
        status = _skewed_choice(rng, [200] * 9 + [304, 400, 503, None])
        pages.append(
            make_response(
                response_id, _generate_dirty_body(rng, 3), pull, offset, 3, status
            )
        )
    return pages + [make_response(240, None, pull=99, status=None)]


def _generate_dirty_csv(rng: random.Random) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerows([[]] * rng.randrange(2) + [schemas.PUBLISHED_HEADERS])
    for _ in range(rng.randrange(30)):
        fields = list(
            _generate_dirty_record(rng, ["%d/%m/%Y", " 7/3/%Y ", "%Y-%m-%d"]).values()
        )
        writer.writerow(
            _skewed_choice(
                rng, [fields] * 4 + [fields[:-1], fields + [""], [], [""], [" "]]
            )
        )
    csv_text = rng.choice(["", "\ufeff"]) + buffer.getvalue()
    return rng.choice([csv_text, csv_text.rstrip("\r\n")])


def _generate_dirty_files(rng: random.Random) -> list[dict]:
    unusable_contents = [
        None,
        "",
        "\ufeff\r\n\n",
        CSV_HEADER,
        CSV_HEADER.replace(", ", ","),
        "a,b\n1,2",
    ]
    files = [(f"odd-{i}", text) for i, text in enumerate(unusable_contents)]
    files += [
        (f"export-{_skewed_choice(rng, range(40))}", _generate_dirty_csv(rng))
        for _ in range(40)
    ]
    return [
        dict(zip(schemas.CSV_FILES.names, (file_id, *file)))
        for file_id, file in enumerate(files)
    ]


def _generate_dirty_feed(rng: random.Random) -> list[dict]:
    messages = {}
    for _ in range(500):
        report_index = _skewed_choice(rng, range(150))
        key = (report_index - 20) * 5_000_011, rng.randrange(
            1, 5 if report_index else 400
        )
        row = _generate_dirty_incident(rng)
        occurred_at = row["fecha_hecho"]
        delay = timedelta(days=_skewed_choice(rng, [2, -40, 0, 30, 31, 800]))
        published = ((occurred_at or datetime(2017, 1, 1)) + delay).isoformat()
        row |= {
            "fecha_hecho": occurred_at and occurred_at.date(),
            "withdrawn": rng.random() < 0.2,
        }
        messages[key] = make_message(*key, published, **row)
    delivered = list(messages.values())
    delivered += [_skewed_choice(rng, delivered) for _ in range(300)]
    return rng.sample(delivered, len(delivered))


def _generate_dirty_filters(rng: random.Random) -> list[dict]:
    def sample_date():
        in_range_date = date(2014, 6, 1) + timedelta(days=rng.randrange(2200))
        return rng.choice(
            [
                None,
                in_range_date,
                in_range_date,
                in_range_date.replace(day=1),
                date.min,
                date.max,
            ]
        )

    def sample_values(values):
        return rng.choice([None, None, [], rng.choices(values, k=rng.randrange(1, 6))])

    departments = [location[1] for location in _LOCATIONS] + ["NINGUNO"]
    filter_options = [
        departments,
        *(_CATEGORIES[name] for name in ("zona", "sexo", "arma_medio")),
    ]
    rows = [
        (filter_id, sample_date(), sample_date(), *map(sample_values, filter_options))
        for filter_id in range(1, 80)
    ]
    return [dict(zip(schemas.DASHBOARD_FILTERS.names, row)) for row in [(0,), *rows]]


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small versions of all input tables with nulls, duplicates, ties, skew and malformed text."""
    rng = random.Random(seed)
    incidents = [_generate_dirty_incident(rng) for _ in range(1500)]
    new_department_incident = make_incident(
        "2019-11-03", departamento="NUEVO", cod_muni="99001"
    )
    null_location_incident = make_incident(
        "2020-05-31 23:59", departamento=None, cod_muni=None
    )
    records = [_generate_dirty_record(rng) for _ in range(600)]
    return {
        "incidents": incidents
        + incidents[:100]
        + [new_department_incident, null_location_incident],
        "api_records": records + records[:50] + [make_api_record("1900-1-1")],
        "api_pages": _generate_dirty_pages(rng),
        "csv_files": _generate_dirty_files(rng),
        "incident_feed": _generate_dirty_feed(rng),
        "dashboard_filters": _generate_dirty_filters(rng),
    }
