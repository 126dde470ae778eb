"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.meter import get_executed_plan

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names that the operators use for temporary columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "spans",
    "bytes",
    "size",
    "slice",
    "first",
    "copy_no",
    "digest",
    "code",
    "_salt",
    "a.b",
)


def table(spark: SparkSession, rows, schema: pa.Schema = DOCUMENT_SCHEMA) -> DataFrame:
    """Build a DataFrame from rows, filling missing trailing values with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with collision-prone names, using a map type that Spark can neither hash nor sort."""
    return df.withColumns(
        {
            name: F.create_map(F.lit("own"), F.lit(name))
            for name in (*CONFLICTING_COLUMNS, *extra_names)
        }
    )


def count_shuffles_above_first_scan(df: DataFrame) -> int:
    """Count the exchanges above the leftmost table scan in the executed plan."""
    return get_executed_plan(df).partition("Scan")[0].count("Exchange")


def sample(sample_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate ``n_words`` random words, grouped into six-word sentences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )
    return " ".join(
        word + "." * (position % 6 == 0) for position, word in enumerate(words, 1)
    )


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in every column, empty, blank and very long texts, a duplicate row and an id collision."""
    return [
        (1, random_text(1, 60), "aa", "web"),
        (2, random_text(2, 60, "qrstuvwxyzéß"), "zz", "books"),
        (3, None, "aa", "web"),
        (4, "", None, None),
        (5, " \t\n", "zz", "Web"),
        (6, "123 ... !!!", None, "web"),
        (7, random_text(7, 60_000), "aa", "é"),
        (8, random_text(8, 30), None, None),
        (8, random_text(8, 30), None, None),
        (9, random_text(9, 30), "aa", "web"),
        (9, random_text(10, 30, "qrstuvwxyzéß"), "zz", "web"),
        (None, random_text(11, 30), "aa", "books"),
        (None, None, None, None),
        (2**63 - 1, "\N{HOSPITAL} 中文\0", None, "web"),
    ]
