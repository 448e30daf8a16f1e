"""Fold assignment and size-limited sampling of labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.limits import require_positive
from threadmill.operators.scaling import ensure_parallelism


def assign_fold(n_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its ``doc_id`` as a decimal string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash and return their ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns; rows not labelled 0 or 1 are ignored. Rows are deduplicated by
    id, keeping the maximum label and text. Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    require_positive(max_rows=max_rows)
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = ensure_parallelism(
        docs.select("doc_id", F.col("text").cast("string"))
    ).join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
