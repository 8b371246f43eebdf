"""Builders for small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row node count members salt size start end data label score kept rank group spans taken "
    "target epoch host mark shard"
).split()

_SYLLABLES = "ka lo mi ru te sa no vi pe du fa zo hé gü".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_prose(seed: int, num_words: int) -> str:
    """Generate random text with no long repeated word sequences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"x{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, short and very long texts, a duplicate row, a reused ID and null IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "no\u00a0break \x00 \x1f İΣ e\u0301 😀\r\n\n 😀\r"),
        (905, random_prose(905, 30_000)),
        (906, random_prose(906, 120)),
        (906, random_prose(906, 120)),
        (907, random_prose(907, 30)),
        (907, random_prose(908, 31)),
        (None, random_prose(909, 40)),
        (None, None),
        (-(2**62), random_prose(910, 12)),
    ]


def table(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))
    extra_columns = {
        name: F.lit("clash")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return df.coalesce(3).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text)`` or ``(doc_id, text, source)``; other fields are null."""
    rows = [
        (doc_id, text, None, source[0] if source else None, None)
        for doc_id, text, *source in texts
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "doc_id long, quality int, toxic int", rows)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order for comparison."""
    return sorted(map(tuple, rows), key=repr)
