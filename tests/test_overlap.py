"""Tests for topic overlap, clustering and greedy set cover against brute-force results."""

import random
from itertools import combinations

import pytest

from tests.builders import collect_sorted
from threadmill.operators import overlap
from threadmill.operators.components import connected_components


def _make_topic_videos(make, videos_by_topic):
    pairs = [
        (topic, str(video))
        for topic, videos in videos_by_topic.items()
        for video in videos
    ]
    return make.columns(
        topic=[topic for topic, _ in pairs], video_id=[video for _, video in pairs]
    )


def _reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("min_shared", [1, 4])
def test_pairs_and_clusters_are_exact_with_popular_videos(
    make, monkeypatch, min_shared
):
    monkeypatch.setattr(overlap, "TOPICS_PER_SLICE", 4)
    rng = random.Random(min_shared)
    videos_by_topic = {
        f"t{n:02}": {
            *rng.sample(range(5, 50), rng.randrange(7)),
            *rng.sample(range(5), rng.randrange(5)),
        }
        for n in range(70)
    }
    edges = [
        (a, b)
        for a, b in combinations(videos_by_topic, 2)
        if len(videos_by_topic[a] & videos_by_topic[b]) >= min_shared
    ]
    videos = _make_topic_videos(make, videos_by_topic)

    pairs = overlap.find_overlapping_topics(videos, min_shared)
    assert collect_sorted(pairs, "topic_a", "topic_b", "shared") == [
        (a, b, len(videos_by_topic[a] & videos_by_topic[b])) for a, b in edges
    ]
    clusters = overlap.cluster_topics(
        make.columns(topic=list(videos_by_topic)), videos, min_shared
    )
    assert dict(
        collect_sorted(clusters, "topic", "first_topic")
    ) == _reference_components(videos_by_topic, edges)


@pytest.mark.parametrize("held", [30, 27])
def test_dense_topic_cluster_has_no_redundant_spanning_edges(make, held):
    rng = random.Random(held)
    videos_by_topic = {
        f"t{n:04}": {*rng.sample(range(30), held), f"own{n // 2}"} for n in range(1000)
    }
    assert (
        overlap._find_spanning_edges(
            _make_topic_videos(make, videos_by_topic), 20
        ).count()
        == len(videos_by_topic) - 1
    )


def test_connected_components_handles_long_paths_and_hubs(make):
    path = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    components = connected_components(
        make.columns(a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    roots = _reference_components({node for edge in edges for node in edge}, edges)
    assert collect_sorted(components) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_greedy_cover_counts_each_video_once_and_stops_at_zero_gain(make):
    videos = _make_topic_videos(make, {"b": "xy", "a": "xz", "c": "x", "d": "w"})
    video_weights = make.columns(video_id=["x", "y", "z"], worth=[10, 2, 2])
    assert collect_sorted(overlap.greedy_cover(videos, video_weights)) == [
        (1, "a", 12, 12),
        (2, "b", 2, 14),
    ]
