"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from functools import cache

from pyarrow import Table
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.llm.queries import TABLES

# Text edge cases: no words, unusual whitespace, non-ASCII casing and very long inputs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "one",
    "ONE",
    "...",
    "Été ÉTÉ İstanbul ΟΔΟΣ straße",
    "no break em\x1cfile\x85next line",
    "nul\x00inside é ́mark 😀👍🏽 漢字",
    "<|endoftext|> it's 1234 <|startoftext|>x",
    "same line\nsame line\n\n\nsame line\r\n \n ",
    "x" * 5000,
    "la " * 4000,
]


def reference_split_words(text: str | None, pattern: str) -> list[str]:
    """Split text into words, lowercasing ASCII letters only (pure-Python reference implementation)."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def generate_prose(rng: random.Random, num_words: int, vocabulary: int = 3000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""

    def random_word() -> str:
        word_id = int(vocabulary ** rng.random())
        return "".join(
            "bdklmnprst"[int(digit)] + "aeiou"[position]
            for position, digit in enumerate(str(word_id))
        )

    separators = [
        rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for _ in range(num_words - 1)
    ]
    return "".join(
        random_word() + separator for separator in [*separators, "."]
    ).capitalize()


@cache
def generate_long_text() -> str:
    """Generate about 3 MB of synthetic prose."""
    rng = random.Random(0)
    words = generate_prose(rng, 20_000, vocabulary=90_000).split(" ")
    return " ".join(rng.choices(words, k=420_000))


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str, partitions: int = 2
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).repartition(partitions)


def documents(
    spark: SparkSession, texts: list[str | None], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return make_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string", partitions
    )


def write_tables(spark: SparkSession, data_dir: str, **tables: list[tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Unspecified tables are empty."""
    for name, schema in TABLES.items():
        make_dataframe(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}
