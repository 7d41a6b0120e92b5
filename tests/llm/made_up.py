"""Synthetic test documents. All text, insults and credentials in this directory are fake."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "fingerprint",
        "findings",
        "n_words",
        "removed",
        "length",
        "offset",
        "component_id",
    ),
    *(
        "id",
        "row",
        "label",
        "node",
        "block",
        "others",
        "start",
        "features",
        "probability",
        "count",
    ),
    *(
        "prediction",
        "_match",
        "_id",
        "_place",
        "_score",
        "_raw",
        "_features",
        "a.b",
        "c d",
    ),
)

_SYLLABLES = ["ka", "lo", "mi", "ne", "sa", "ri", "po", "wé", "zu", "ña", "gü", "fe"]


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate deterministic text of ``num_words`` words built from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, row), n_chars=len(row[1] or ""))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``CONFLICTING_COLUMNS``, filled with the sentinel value ``mine``."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result_df: DataFrame, output_columns: set[str]) -> None:
    """Assert that column names are unique and non-output conflicting columns are unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    preserved_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in output_columns
    ]
    assert {
        value for row in result_df.select(*preserved_columns).collect() for value in row
    } == {"mine"}


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "xx", "a"),
    (3, " \t\r\n\v\f", "xx", None),
    (4, generate_text(4, 60), None, "a"),
    (4, generate_text(4, 60), None, "a"),
    (5, generate_text(4, 60), "xx", "b"),
    (None, generate_text(4, 60), "xx", "b"),
    (-6, "1234 ?! \U0001f600\x00\xa0\u2028", "xx", "b"),
    (2**62, generate_text(7, 150_000), "xx", "c"),
    (8, "z" * 20_000, "xx", "c"),
]
