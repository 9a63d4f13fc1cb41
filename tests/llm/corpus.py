"""Synthetic texts and DataFrame helpers for the corpus tests."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba ko mi ren tu sal e dor fi nu lé ß".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "\ufeffÉté İstanbul ΣΟΦΟΣ 漢字 😀 a\xa0b\u2028c\x00d\x1fe\x85f",
    "again " * 70,
    "again " * 70,
    "line\n\nline\r\nline\n",
]
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# The operators' intermediate column names, a dotted name, and some output column names (uppercase).
EXTRA_COLUMNS = """
    id key host version words windows group repeat col pos hit_words known_hits _aside_0 a.b
    N_WORDS KEPT PII_SPANS SECRET_SPANS TOKEN_IDS DECODED SEVERITY FINGERPRINT SCORE CONTAMINATED
""".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate a text of random pseudo-words with few repeats."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def create_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case texts, nulls, a duplicate row and colliding column names."""
    rows = [
        (doc_id, text, "en", "host", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, generate_text(60, 1), None, None, None)] * 2
    rows += [(None, generate_text(60, 2), "en", "host", 0), (None,) * 5]
    extra_cols = (F.lit("mine").alias(name) for name in EXTRA_COLUMNS)
    return create_df(spark, rows, DOCUMENT_SCHEMA).select("*", *extra_cols)


def collect_sorted(df: DataFrame) -> list[Row]:
    """Collect all rows, sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def read_column(source_dir: str, table_name: str, column: str) -> list:
    """Read one column of a sample table, ordered by the table's first column."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column].to_pylist()
