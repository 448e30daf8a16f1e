"""Find search topics whose video results overlap.

All public functions take ``videos``, the distinct ``topic`` and ``video_id`` pairs after the per-topic cap.
That cap bounds the size of the arrays built here.

Pairs are found exactly by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With every topic's
videos sorted by ascending frequency, two topics that share t videos share one outside the last t - 1 of
both. A topic's most frequent videos are therefore used to verify candidate pairs, but never to generate them.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from threadmill.functions.constants import constant_lookup, constant_table
from threadmill.limits import require_positive
from threadmill.operators.components import connected_components
from threadmill.operators.scaling import force_repartition, join_lookup
from threadmill.sources.folders import materialize

MIN_SHARED_VIDEOS = 20
TOPICS_PER_SLICE = 256

_PICKS = "pick_no int, topic string, gain bigint, covered bigint"


def _build_video_sets(videos: DataFrame, min_shared: int) -> DataFrame:
    """Return each topic's video count (``size``) and the videos it shares with any other topic (``common``).

    Topics with fewer than ``min_shared`` shared videos cannot form a pair and are dropped.
    """
    frequencies = (
        videos.groupBy("video_id")
        .agg(F.count("*").alias("finders"))
        .filter("finders > 1")
    )
    common_sql = "sort_array(collect_list(nvl2(finders, struct(finders, video_id), null))) as common"
    return (
        join_lookup(videos, frequencies, ["video_id"], "left")
        .groupBy("topic")
        .agg(F.count("*").alias("size"), F.expr(common_sql))
        .filter(F.size("common") >= min_shared)
    )


def _explode_prefix_videos(
    video_sets: DataFrame, min_shared: int, *columns: str
) -> DataFrame:
    prefix_sql = f"inline(slice(common, 1, size(common) - {min_shared - 1}))"
    slices_sql = f"int(ceil(finders / {TOPICS_PER_SLICE})) as slices"
    return video_sets.selectExpr("topic", *columns, prefix_sql).selectExpr(
        "* except (finders)", slices_sql
    )


def _join_candidates(probes: DataFrame, rare: DataFrame, condition: str) -> DataFrame:
    """Join probe topics (``a``) to topics (``b``) with the same prefix video, salting the key to avoid skew."""
    salted = probes.selectExpr(
        "video_id", "pmod(hash(topic), slices) as slice", "struct(*) as a"
    )
    replicated = rare.selectExpr(
        "video_id", "explode(sequence(0, slices - 1)) as slice", "struct(*) as b"
    )
    joined = force_repartition(salted, "video_id", "slice").join(
        replicated, ["video_id", "slice"]
    )
    return joined.filter(condition).select("a.topic", "b.topic")


def _verify_candidates(
    candidates: DataFrame, video_sets: DataFrame, min_shared: int
) -> DataFrame:
    """Return the candidate pairs that share at least ``min_shared`` videos, with the columns of both sets."""
    pairs = candidates.toDF("topic_a", "topic_b").distinct()
    id_sets = video_sets.withColumn("common", F.col("common.video_id"))
    for side in "ab":
        suffixed = id_sets.toDF(*(f"{column}_{side}" for column in video_sets.columns))
        pairs = join_lookup(pairs, suffixed, [f"topic_{side}"])
    shared_count = F.size(F.array_intersect("common_a", "common_b")).cast("bigint")
    return pairs.withColumn("shared", shared_count).filter(
        F.col("shared") >= min_shared
    )


def find_overlapping_topics(
    videos: DataFrame, min_shared: int = MIN_SHARED_VIDEOS
) -> DataFrame:
    """Return all topic pairs that share at least ``min_shared`` videos, with their Jaccard similarity."""
    require_positive(min_shared=min_shared)
    video_sets = materialize(
        _build_video_sets(materialize(videos.select("topic", "video_id")), min_shared)
    )
    prefixes = _explode_prefix_videos(video_sets, min_shared)
    return _verify_candidates(
        _join_candidates(prefixes, prefixes, "a.topic < b.topic"),
        video_sets,
        min_shared,
    ).selectExpr(
        "topic_a",
        "topic_b",
        "shared",
        "size_a as videos_a",
        "size_b as videos_b",
        "shared / (size_a + size_b - shared) as jaccard",
    )


def _find_group_representatives(video_sets: DataFrame, min_shared: int) -> DataFrame:
    """Pre-cluster topics cheaply by comparing each against two pivot topics per high-frequency prefix video."""
    hot_prefixes = _explode_prefix_videos(video_sets, min_shared).filter("slices > 1")
    pivot_exprs = (
        F.min_by("topic", F.xxhash64(F.lit(seed), "video_id", "topic"))
        for seed in range(2)
    )
    pivots = hot_prefixes.groupBy("video_id").agg(F.array(*pivot_exprs).alias("pivots"))
    candidates = join_lookup(hot_prefixes, pivots, ["video_id"]).selectExpr(
        "topic", "explode(pivots)"
    )
    edges = _verify_candidates(candidates, video_sets, min_shared).select(
        "topic_a", "topic_b"
    )
    return connected_components(edges).toDF("topic", "head")


def _find_spanning_edges(videos: DataFrame, min_shared: int) -> DataFrame:
    """Return enough edges between overlapping topics to connect every cluster.

    Topics with the same representative (``head``) are already connected and form a group (``family``). For
    each video, only topics outside its largest group probe for matches, so a large group of similar topics
    costs one edge per topic rather than one per pair.
    """
    video_sets = materialize(_build_video_sets(videos, min_shared))
    representatives = _find_group_representatives(video_sets, min_shared)
    grouped_sets = video_sets.join(representatives, "topic", "left").withColumn(
        "family", F.coalesce("head", "topic")
    )
    prefixes = _explode_prefix_videos(grouped_sets, min_shared, "family")
    group_sizes = prefixes.groupBy("video_id", "family").agg(F.count("*").alias("n"))
    largest_groups = group_sizes.groupBy("video_id").agg(
        F.expr("max_by(family, struct(n, family)) as largest")
    )
    probes = join_lookup(prefixes, largest_groups, ["video_id"]).filter(
        "family != largest"
    )
    cross_group_sql = (
        "a.family != b.family and (a.topic < b.topic or b.family = a.largest)"
    )
    edges = _verify_candidates(
        _join_candidates(probes, prefixes, cross_group_sql), video_sets, min_shared
    )
    return representatives.union(edges.select("topic_a", "topic_b"))


def cluster_topics(
    topics: DataFrame, videos: DataFrame, min_shared: int = MIN_SHARED_VIDEOS
) -> DataFrame:
    """Assign each of the distinct ``topics`` to its connected component in the overlap graph, with its size."""
    require_positive(min_shared=min_shared)
    videos = materialize(videos.select("topic", "video_id"))
    roots = connected_components(_find_spanning_edges(videos, min_shared)).toDF(
        "topic", "root"
    )
    members = topics.join(roots, "topic", "left").selectExpr(
        "topic", "coalesce(root, topic) as first_topic"
    )
    cluster_sizes = (
        members.join(videos, "topic", "left")
        .groupBy("first_topic")
        .agg(
            F.count_distinct("topic").alias("topics"),
            F.count_distinct("video_id").alias("videos"),
        )
    )
    return join_lookup(members, cluster_sizes, ["first_topic"])


def _select_best_candidate(
    candidates: DataFrame, covered: dict[str, int]
) -> Row | None:
    """Return the topic with the highest marginal ``gain``, with its uncovered videos in ``offer``."""
    covered_weight = constant_lookup(covered, "bigint")
    return (
        candidates.withColumn(
            "offer",
            F.filter("offer", lambda video: covered_weight(video.video_id).isNull()),
        )
        .withColumn(
            "gain",
            F.expr("aggregate(offer.worth, 0L, (total, worth) -> total + worth)"),
        )
        .orderBy(F.desc("gain"), "topic")
        .first()
    )


def greedy_cover(videos: DataFrame, worth: DataFrame, picks: int = 12) -> DataFrame:
    """Select up to ``picks`` topics by greedy weighted maximum coverage, weighting videos by ``worth``.

    Each iteration selects the topic whose uncovered videos have the highest total weight, using one
    shuffle-free scan that returns a single row.
    """
    require_positive(picks=picks)
    candidates = materialize(
        join_lookup(videos.select("topic", "video_id"), worth, ["video_id"])
        .groupBy("topic")
        .agg(F.collect_list(F.struct("video_id", "worth")).alias("offer"))
    )
    covered: dict[str, int] = {}
    selected = []
    for pick_no in range(1, picks + 1):
        best = _select_best_candidate(candidates, covered)
        if best is None or best.gain <= 0:
            break
        covered.update(best.offer)
        total_weight = sum(covered.values())
        selected.append(
            {
                "pick_no": pick_no,
                "topic": best.topic,
                "gain": best.gain,
                "covered": total_weight,
            }
        )
    return constant_table(videos.sparkSession, selected, _PICKS)
