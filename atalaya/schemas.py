"""Column names and schemas of the input tables.

Data columns keep the Spanish names under which the reports are published.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps the published files' headers to column names, in file order.
# The ninth header has a leading space.
PUBLISHED_HEADERS = {
    "FECHA HECHO": "fecha_hecho",
    "COD_DEPTO": "cod_depto",
    "DEPARTAMENTO": "departamento",
    "COD_MUNI": "cod_muni",
    "MUNICIPIO": "municipio",
    "ZONA": "zona",
    "SEXO": "sexo",
    "ARMA MEDIO": "arma_medio",
    " MODALIDAD PRESUNTA": "modalidad_presunta",
    "SPOA_CARACTERIZACION": "spoa_caracterizacion",
    "CANTIDAD": "cantidad",
}
REPORT_COLUMNS = tuple(PUBLISHED_HEADERS.values())
TEXT_COLUMNS = REPORT_COLUMNS[1:-1]

# API field names match the column names, except that one has a leading underscore.
API_KEYS = {
    f"_{name}" if name == "modalidad_presunta" else name: name
    for name in REPORT_COLUMNS
}

# Special legal classes: the missing-value placeholder and the rare target class of the study.
UNKNOWN_CLASS = "SIN DATO"
TARGET_CLASS = "FEMINICIDIO"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_TEXT_FIELDS = dict.fromkeys(TEXT_COLUMNS, StringType())

INCIDENTS = _build_schema(
    fecha_hecho=TimestampNTZType(), **_TEXT_FIELDS, cantidad=IntegerType()
)

API_RECORDS = _build_schema(**dict.fromkeys(API_KEYS, StringType()))

CSV_RECORDS = _build_schema(**dict.fromkeys(PUBLISHED_HEADERS, StringType()))

API_PAGES = _build_schema(
    response_id=LongType(),
    pull_id=LongType(),
    page_offset=LongType(),
    page_size=IntegerType(),
    http_status=IntegerType(),
    body=StringType(),
)

CSV_FILES = _build_schema(
    file_id=LongType(), file_name=StringType(), csv_text=StringType()
)

INCIDENT_FEED = _build_schema(
    report_id=LongType(),
    revision=IntegerType(),
    published_at=TimestampNTZType(),
    withdrawn=BooleanType(),
    fecha_hecho=DateType(),
    **_TEXT_FIELDS,
    cantidad=IntegerType(),
)

DASHBOARD_FILTERS = _build_schema(
    filter_id=LongType(),
    date_from=DateType(),
    date_to=DateType(),
    departamentos=ArrayType(StringType()),
    zonas=ArrayType(StringType()),
    sexos=ArrayType(StringType()),
    armas=ArrayType(StringType()),
)


class MissingColumnError(ValueError):
    """Raised when an input is missing a column declared in its schema."""


def require_columns(
    actual_columns: Iterable[str],
    required_columns: Iterable[str],
    source: str,
    aliases: Mapping[str, str] | None = None,
) -> None:
    """Raise ``MissingColumnError`` listing any missing required columns and their aliases."""
    aliases = aliases or {}
    present_columns = {aliases.get(name, name) for name in actual_columns}
    missing_columns = [
        dict.fromkeys([name, *(alias for alias in aliases if aliases[alias] == name)])
        for name in required_columns
        if name not in present_columns
    ]
    if missing_columns:
        details = ", ".join(" or ".join(map(repr, names)) for names in missing_columns)
        raise MissingColumnError(f"Missing column in {source}: {details}")
