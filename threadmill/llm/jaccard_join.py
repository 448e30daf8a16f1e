"""Exact metric-space similarity join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets form an equivalence class, represented by its minimum ``doc_id``.
2. Unrelated texts are all at distance 1 from each other and from every pivot, so pivots cannot separate
   them. The initial regions therefore come from :func:`~threadmill.llm.shingles.generate_signatures`, with no
   false negatives: a set is replicated to the region of the first document with each of its signatures.
3. A region too large for one task is recursively partitioned into the Voronoi cells of sampled pivots, and the
   sets in each cell's window are replicated into it. If pivots cannot split a region, such as pages generated from
   one template, it is partitioned by its rare shingles and the remainder is split into tiles.
4. Each task continues partitioning its regions the same way, then computes exact similarities for the remaining pairs.

Shingles are compared by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from threadmill.limits import require_positive
from threadmill.llm.arrays import to_list_array, lengths_to_offsets
from threadmill.llm.regions import join_regions
from threadmill.llm.shingles import (
    PARTS_PER_SPARE,
    Similarity,
    build_shingle_sets,
    generate_signatures,
)
from threadmill.llm.tasks import Columns, map_chunks, materialize_result
from threadmill.operators.components import connected_components
from threadmill.operators.scaling import join_lookup, ensure_parallelism
from threadmill.sources.folders import materialize

BLOCK_SETS = 1024
# Salt the class lookup join so that heavily duplicated texts do not cause skew.
_NUM_SALTS = 1024


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the size, fingerprint and signature lists of each row's shingle set."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        signature_lists = [
            list(generate_signatures(shingles, similarity.percent))
            for shingles in shingle_sets
        ]
        parts, signatures = (
            [entry[field] for entries in signature_lists for entry in entries]
            for field in (0, 1)
        )
        signature_array = to_list_array(
            np.concatenate([np.zeros(0, np.int64), *signatures]),
            lengths_to_offsets(list(map(len, signatures))),
        )
        entries = pa.StructArray.from_arrays(
            [pa.array(parts, pa.int32()), signature_array], ["parts", "marks"]
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": list(map(len, shingle_sets)),
            "fingerprint": list(map(xxh3_128_digest, shingle_sets)),
            "lists": to_list_array(
                entries, lengths_to_offsets(list(map(len, signature_lists)))
            ),
        }

    schema = "doc_id long, n_shingles long, fingerprint binary, lists array<struct<parts int, marks array<long>>>"
    return map_chunks(texts, sketch_batch, schema)


def _assign_initial_regions(sketches: DataFrame) -> DataFrame:
    """Assign ``regions`` to each class's representative ``doc_id``. Similar classes share at least one region."""
    classes = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.first("lists").alias("lists")
    )
    signatures = classes.select("doc_id", F.inline("lists")).select(
        "doc_id", "parts", F.explode("marks").alias("mark")
    )
    signature_counts = signatures.groupBy("mark").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("region")
    )
    shared_signatures = materialize(signature_counts.filter("holders > 1"))

    # Similar sets share more signatures than the spare count, so each can safely drop that many of its most frequent.
    # This prevents documents that only quote the same passage from forming one oversized region.
    pruned_regions_sql = f"slice(marks.region, 1, greatest(0, size(marks) - parts div {PARTS_PER_SPARE}))"
    assignments = materialize(
        signatures.join(shared_signatures, "mark")
        .groupBy("doc_id", "parts")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "mark", "region"))).alias(
                "marks"
            )
        )
        .selectExpr("doc_id", f"array_distinct({pruned_regions_sql}) as regions")
        .selectExpr(
            "doc_id", "array_min(regions) as least", "explode(regions) as region"
        )
    )
    # Near-duplicates produce many regions with mostly the same members. Merging regions never drops a pair.
    merged = join_lookup(
        assignments,
        assignments.groupBy("region").agg(F.min("least").alias("merged")),
        ["region"],
    )
    return merged.groupBy("doc_id").agg(F.collect_set("merged").alias("regions"))


def _build_region_members(
    texts: DataFrame, regions: DataFrame, width: int
) -> DataFrame:
    """Recompute shingle sets for documents assigned to a region, which is cheaper than storing every set."""

    def add_shingles(batch: pa.RecordBatch) -> Columns:
        shingles = [
            shingle_set.tobytes()
            for shingle_set in build_shingle_sets(batch["text"], width)
        ]
        return {
            "doc_id": batch["doc_id"],
            "regions": batch["regions"],
            "shingles": shingles,
        }

    sets = map_chunks(
        texts.join(regions, "doc_id"),
        add_shingles,
        "doc_id long, regions array<long>, shingles binary",
    )
    return sets.filter("length(shingles) > 0").selectExpr(
        "explode(regions) region", "doc_id", "true home", "shingles"
    )


def _similarity_join(
    docs: DataFrame, similarity: Similarity, spanning: bool, block_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id``, ``n_shingles`` and ``class_id``, and the similar pairs of classes."""
    require_positive(block_sets=block_sets)
    texts = ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    valid_sketches = sketches.filter("n_shingles > 0 and doc_id is not null")
    members = _build_region_members(
        texts, _assign_initial_regions(valid_sketches), similarity.shingle_words
    )

    salt = F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_SALTS))
    min_id_sql = "min(min(doc_id)) over (partition by fingerprint)"
    class_ids = valid_sketches.groupBy("fingerprint", salt.alias("salt")).agg(
        F.expr(min_id_sql).alias("first")
    )
    classes = join_lookup(
        sketches.withColumn("salt", salt), class_ids, ["fingerprint", "salt"], "left"
    ).selectExpr(
        "doc_id", "n_shingles", "if(first < doc_id, first, doc_id) as class_id"
    )
    return classes, join_regions(members, similarity, spanning, block_sets)


def find_similar_documents(
    docs: DataFrame, similarity: Similarity = Similarity(), block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return all document pairs with similar ``text``, as ids ``left`` < ``right`` and their ``similarity``.

    Documents with identical shingle sets are paired only with their representative (minimum id), at similarity
    1, and only the representative is paired with other sets. See :func:`cluster_documents` for edge cases.
    """

    def build_pairs() -> DataFrame:
        classes, pairs = _similarity_join(docs, similarity, False, block_sets)
        ordered = pairs.selectExpr(
            "least(left, right) as left", "greatest(left, right) as right", "similarity"
        )
        duplicates = classes.filter("class_id < doc_id").selectExpr(
            "class_id", "doc_id", "1d"
        )
        return (
            ordered.union(duplicates)
            .groupBy("left", "right")
            .agg(F.max("similarity").alias("similarity"))
        )

    return materialize_result(docs.sparkSession, build_pairs)


def cluster_documents(
    docs: DataFrame, similarity: Similarity = Similarity(), block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` per row.

    ``component_id`` is the minimum id in the connected component, and ``class_id`` the minimum id with the same
    shingle set. Either may be the row's own id. Runtime is linear, not quadratic, in the size of a near-duplicate
    cluster. ``block_sets`` limits how much each task holds in memory and does not affect the result.

    Text that is null or has no words yields an empty set and matches nothing. Rows sharing an id count as one
    document with the edges of all their texts, and rows with a null id are not clustered. Long texts need
    about 30 times their size in memory. Other columns are ignored, and empty input returns no rows.
    """

    def build_clusters() -> DataFrame:
        classes, pairs = _similarity_join(docs, similarity, True, block_sets)
        edges = pairs.select("left", "right").union(
            classes.select("doc_id", "class_id")
        )
        roots = connected_components(edges).withColumnRenamed("node", "doc_id")
        return classes.join(roots, "doc_id", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(root, doc_id) as component_id", "class_id"
        )

    return materialize_result(docs.sparkSession, build_clusters)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Drop rows whose near-duplicate cluster contains a smaller ``doc_id``, leaving the rest unchanged.

    Rows with the same id and text are deduplicated to one.
    """
    clusters = cluster_documents(docs, similarity)
    duplicate_ids = clusters.filter("component_id < doc_id").select("doc_id")
    representatives = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    ids_are_unique = clusters.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return (
        representatives
        if ids_are_unique
        else representatives.dropDuplicates(["doc_id", "text"])
    )
