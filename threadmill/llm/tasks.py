"""Utilities for running vectorised Python in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.llm.arrays import portions
from threadmill.sources.folders import materialize, staging_scope

CHUNK_BYTES = 2 * 1024 * 1024
_BYTES_PER_ROW = 256
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, Any]
Value = TypeVar("Value")


def load_once_per_worker(
    spark: SparkSession, loader: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast ``loader`` with its closure and return a getter that caches its result in each Python worker."""
    broadcast = spark.sparkContext.broadcast({"load": cloudpickle.dumps(loader)})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["load"])()
        return cache["value"]

    return get_value


def chunk_texts(texts: pa.Array, capacity: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``capacity`` bytes or tokens. An oversized text gets its own slice and is not split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    lengths = length_fn(texts).fill_null(0).to_numpy().astype(np.int64)
    return portions(lengths + _BYTES_PER_ROW, capacity)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a generator that yields mappings of column names to arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text_col: str = "text",
    capacity: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows that each hold about ``capacity`` bytes of ``text_col``."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in chunk_texts(batch[text_col], capacity)
        )

    return map_batches(df, process_chunks, schema)


def with_text_columns(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    capacity: int = CHUNK_BYTES,
    source: Column | None = None,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``source`` (``text`` by default).

    Only ``source`` and the ``beside`` columns, which are passed as extra arguments, are sent to Python. Existing
    columns of ``docs`` with the same names are replaced; all others are preserved.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def text_columns(*inputs: pa.Array) -> pa.Array:
        chunks = (
            [values[rows] for values in inputs]
            for rows in chunk_texts(inputs[0], capacity)
        )
        batches = [_to_record_batch(func(*chunk), arrow_schema) for chunk in chunks]
        structs = [batch.to_struct_array() for batch in batches]
        return pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()

    temp_col = "_" * (1 + max(map(len, docs.columns)))
    source = F.col("text").cast("string") if source is None else source
    # Mark the UDF as nondeterministic so that Catalyst does not evaluate it twice when the result is filtered.
    result_df = docs.withColumn(
        temp_col, text_columns.asNondeterministic()(source, *beside)
    )
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each Spark action. Intended for steps that write their result."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` to staging and clean up its intermediate tables and shuffle files."""
    caller_context = copy_context()
    with shuffle_cleanup(spark), staging_scope():
        return caller_context.run(materialize, build())
