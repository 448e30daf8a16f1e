"""Tests for the quality and toxicity classifiers on held-out data. All toxic examples are synthetic."""

import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_dataframe,
    generate_prose,
    generate_long_text,
    reference_split_words,
    write_tables,
)
from threadmill.llm import queries, toxicity
from threadmill.llm.arrays import splitmix64
from threadmill.llm.quality_classifier import (
    NeighbourModel,
    fit_neighbours,
    filter_by_min_score,
    score_quality,
)
from threadmill.llm.samples import sample_labelled_docs
from threadmill.llm.toxicity import FactorizationMachine, fit_toxicity, score_toxicity
from threadmill.llm.words import ALPHANUMERIC

LABELS_SCHEMA = "doc_id long, label int"
CLASSIFIERS = {
    "quality": (queries.quality_scores, 4, 2, 0.7),
    "toxic": (queries.toxicity_scores, 5, 0, 0.5),
}


def is_held_out(doc_id: int, label: str) -> bool:
    _, num_folds, holdout_fold, _ = CLASSIFIERS[label]
    return zlib.crc32(str(doc_id).encode()) % num_folds == holdout_fold


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_recall_is_high_for_both_classes(spark, data_root, label):
    data_dir, (query, _, _, threshold) = str(data_root / "sf0.1"), CLASSIFIERS[label]
    scored = collect_by_doc_id(query(spark, data_dir))
    assert all(
        row[1:] == (is_held_out(n, label), row.score, row.score >= threshold)
        for n, row in scored.items()
    )
    ground_truth = (
        queries.table(spark, data_dir, "labels").select("doc_id", label).collect()
    )
    for value in (0, 1):
        correct = [
            scored[n].predicted == value
            for n, actual in ground_truth
            if actual == value and scored[n].held_out
        ]
        assert np.mean(correct) >= 0.9


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, label):
    rng = random.Random(5)
    docs = [
        (n, generate_prose(rng, 30) + " fool!!" * (n % 2), "en", "web", 0)
        for n in range(80)
    ]

    def compute_scores(name: str, flip_held_out: bool) -> list:
        labels = [
            (n, *[n % 2 ^ (flip_held_out and is_held_out(n, label))] * 2)
            for n in range(80)
        ]
        data_dir = write_tables(spark, tmp_path / name, documents=docs, labels=labels)
        return sorted(CLASSIFIERS[label][0](spark, data_dir).collect())

    assert compute_scores("true", False) == compute_scores("flipped", True)


def test_sample_respects_limit_and_deduplicates_valid_ids(spark):
    docs = make_dataframe(
        spark,
        [(n // 2, "text") for n in range(40)] + [(None, "x")],
        "doc_id long, text string",
    )
    labels = make_dataframe(
        spark,
        [(n, n % 2) for n in range(2, 900)] + [(0, None), (1, 7), (2, 1), (None, 1)],
        LABELS_SCHEMA,
    )
    full_sample = dict(
        sample_labelled_docs(docs, labels, 100).select("doc_id", "label").collect()
    )
    assert full_sample == {n: n % 2 for n in range(2, 20)} | {2: 1}
    assert sample_labelled_docs(docs, labels, 5).count() == 5


def test_factorization_machine_logits_include_all_pairwise_interactions():
    randn = np.random.default_rng(0).standard_normal
    model = FactorizationMachine(np.arange(5), randn(1), randn(5), randn((5, 3)))
    interactions = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations([0, 2, 3], 2)
    )
    expected = model.bias + model.weights[[0, 2, 3]].sum() + interactions
    assert model.logits(np.array([[1.0, 0, 1, 1, 0]])) == pytest.approx(expected)


def test_learns_interactions_that_linear_model_misses(spark):
    # Each adjective is toxic when paired with one fictional group and harmless with the other.
    rng = random.Random(6)
    cases = [(rng.randrange(2), rng.randrange(2)) for _ in range(900)]
    texts = [
        f"{generate_prose(rng, 12)} {['zorgs', 'blips'][a]} are {['damp', 'dusty'][b]}"
        for a, b in cases
    ]
    docs = documents(spark, texts)
    labels = make_dataframe(
        spark, [(n, int(a == b)) for n, (a, b) in enumerate(cases[:600])], LABELS_SCHEMA
    )

    def compute_accuracy(factors: int) -> float:
        scored = collect_by_doc_id(
            score_toxicity(docs, fit_toxicity(docs, labels, factors=factors))
        )
        return np.mean(
            [
                (scored[n].score >= 0.5) == (a == b)
                for n, (a, b) in enumerate(cases)
                if n >= 600
            ]
        )

    assert compute_accuracy(4) > 0.95
    assert compute_accuracy(0) < 0.8


def test_learns_interactions_for_each_of_twelve_groups(spark):
    # Each fictional group appears in 1/12 of the toxic texts and equally often in non-toxic texts.
    rng = random.Random(9)
    cases = [(n % 12, n // 12 % 2) for n in range(2880)]
    docs = documents(
        spark,
        [
            f"{generate_prose(rng, 12)} {chr(97 + a)}orgs are {['damp', 'dusty'][b]}"
            for a, b in cases
        ],
    )
    labels = make_dataframe(
        spark,
        [(n, int(a % 2 == b)) for n, (a, b) in enumerate(cases[:2400])],
        LABELS_SCHEMA,
    )
    scored = collect_by_doc_id(score_toxicity(docs, fit_toxicity(docs, labels)))
    correct = [
        (scored[n].score >= 0.5) == (a % 2 == b) for n, (a, b) in enumerate(cases)
    ]
    assert all(np.mean(correct[2400 + group :: 12]) >= 0.9 for group in range(12))


def test_detects_rare_insult_in_minority_language(spark):
    # The language and the insult are synthetic. Only three labelled texts contain the insult.
    rng = random.Random(10)
    translation_table = str.maketrans("bdklmnprst", "cfghjqvwxz")

    def make_minority_text(toxic: int) -> str:
        return (
            generate_prose(rng, 40).lower().translate(translation_table)
            + " zopencazo" * toxic
        )

    cases = [
        (generate_prose(rng, 40) + " dunderheads" * (n % 5 == 0), int(n % 5 == 0))
        for n in range(300)
    ]
    cases += [(make_minority_text(n < 3), int(n < 3)) for n in range(20)]
    labels = make_dataframe(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(cases)], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, [text for text, _ in cases]), labels)
    scored = collect_by_doc_id(
        score_toxicity(
            documents(spark, [make_minority_text(n % 2) for n in range(20)]), model
        )
    )
    assert sorted(n for n, row in scored.items() if row.score >= 0.5) == list(
        range(1, 20, 2)
    )


def test_detects_single_insult_at_end_of_long_text(spark):
    rng = random.Random(7)
    docs = documents(
        spark,
        [generate_prose(rng, 40) + " dunderheads" * (n % 5 == 0) for n in range(300)],
    )
    model = fit_toxicity(
        docs,
        make_dataframe(
            spark, [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
        ),
    )
    long_text = generate_prose(rng, 20_000)
    scored = collect_by_doc_id(
        score_toxicity(
            documents(spark, [long_text + " DUNDERHEAD!", long_text, *EDGE_CASE_TEXTS]),
            model,
        )
    )
    assert [n for n, row in scored.items() if row.score >= 0.5] == [0]


def test_flags_concatenated_documents_only_when_one_is_toxic(spark, data_root):
    docs, labels = (
        queries.table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_toxicity(
        docs, labels.filter("doc_id % 5 > 0").selectExpr("doc_id", "toxic as label")
    )
    held_out = (
        score_toxicity(docs.join(labels, "doc_id").filter("doc_id % 5 = 0"), model)
        .orderBy("doc_id")
        .collect()
    )
    clean, toxic = (
        [row.text for row in held_out if row.toxic == (row.score >= 0.5) == label]
        for label in (0, 1)
    )
    rng = random.Random(1)
    text_groups = [
        rng.sample(clean, 50) + toxic[n : n + n % 2] + rng.sample(clean, 50)
        for n in range(40)
    ]
    flagged = model.scores(pa.array(["\n".join(texts) for texts in text_groups])) >= 0.5
    assert flagged[0::2].sum() <= 1 and flagged[1::2].sum() >= 18


def test_averaged_model_matches_brute_force_max_window_score(monkeypatch):
    monkeypatch.setattr(toxicity, "WINDOW_STEP", 4)
    monkeypatch.setattr(toxicity, "TERM_BUCKETS", 97)
    rng = random.Random(2)
    randn = np.random.default_rng(2).standard_normal
    models = [
        FactorizationMachine(
            np.arange(n, n + 60), randn(1), randn(60) / 9, randn((60, 3)) / 9
        )
        for n in (0, 30)
    ]

    def hash_to_buckets(word: bytes) -> list[int]:
        stems = [
            int.from_bytes(word[:size], "little")
            for size in toxicity.STEM_BYTES
            if len(word) >= size
        ]
        return [
            term % 97
            for term in (
                xxh3_64_intdigest(word),
                *splitmix64(np.array(stems, np.uint64)).tolist(),
            )
        ]

    def compute_logit(model: FactorizationMachine, window: list[str]) -> float:
        active = [
            i
            for i, term in enumerate(model.terms)
            if any(term in hash_to_buckets(w.encode()) for w in window)
        ]
        interactions = sum(
            model.factors[a] @ model.factors[b] for a, b in combinations(active, 2)
        )
        return model.bias[0] + model.weights[active].sum() + interactions

    def score(text: str | None) -> float:
        words = reference_split_words(text, ALPHANUMERIC)
        windows = [
            words[start : start + 8] for start in range(0, max(len(words) - 4, 1), 4)
        ]
        return 1 / (
            1
            + np.exp(
                -max(
                    np.mean([compute_logit(model, window) for model in models])
                    for window in windows
                )
            )
        )

    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_prose(rng, num_words) for num_words in range(1, 19)),
    ]
    assert toxicity._average_models(models).scores(pa.array(texts)) == pytest.approx(
        list(map(score, texts)), abs=1e-6
    )


def test_sharded_training_skips_only_texts_that_do_not_fit(spark):
    rng = random.Random(3)
    texts = [
        generate_prose(rng, 20) + " dunderheads" * (n % 4 == 0) for n in range(401)
    ] + [generate_long_text()]
    labels = make_dataframe(
        spark, [(n, int(n % 4 == 0)) for n in range(100, 402)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        documents(spark, texts), labels, max_shards=3, shard_bytes=20_000
    )
    scored = collect_by_doc_id(
        score_toxicity(
            documents(spark, [*texts[:100], generate_long_text() + " Dunderheads."]),
            model,
        )
    )
    assert model.factors.shape[1] == 12
    assert sorted(n for n, row in scored.items() if row.score >= 0.5) == list(
        range(0, 101, 4)
    )


def test_vote_uses_nearest_neighbours_including_ties():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((20, 4)), 2, axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    model = NeighbourModel(np.zeros((0, 4)), vectors, rng.integers(2, size=40), 5, 0.5)
    for vector, score in zip(vectors, model.vote(vectors)):
        nearest = np.argsort(-(vectors @ vector))[:6]
        assert score == pytest.approx(
            np.average(
                model.labels[nearest], weights=np.exp(2 * vectors[nearest] @ vector)
            )
        )


def reference_term_weights(text: str | None) -> np.ndarray:
    """Compute the expected term weights for a text, one word at a time."""
    words = (text or "").encode().split()
    counts = np.zeros(2048)
    last_shape = 0
    for previous, word in zip([None, *words], words):
        shape = re.sub(
            rb"[0-9]",
            b"0",
            re.sub(rb"[A-Z]", b"A", re.sub(rb"[a-z\x80-\xff]", b"a", word)),
        )
        term = bytes(
            [
                2 * last_shape + (word == previous),
                shape[0],
                shape[(len(word) - 1) // 2],
                shape[-1],
            ]
        )
        counts[xxh3_64_intdigest(word) % 1024] += 1
        counts[1024 + int(splitmix64(np.array([int.from_bytes(term)]))[0]) % 1024] += 1
        last_shape = shape[-1]
    return np.sqrt(counts / max(1, len(words)))


def test_quality_scores_match_brute_force_knn(spark):
    rng = random.Random(11)
    spam_counts = [rng.randrange(12) for _ in range(130)]
    texts = [
        *(generate_prose(rng, 40) + " BUY!! 4U" * count for count in spam_counts),
        *EDGE_CASE_TEXTS,
        generate_long_text()[:400_000],
    ]
    labels = [int(count < rng.randrange(12)) for count in spam_counts[:90]]
    docs = documents(spark, texts)
    model = fit_neighbours(
        docs, make_dataframe(spark, list(enumerate(labels)), LABELS_SCHEMA)
    )
    latent = [reference_term_weights(text) @ model.projection for text in texts]
    latent = [vector / (np.linalg.norm(vector) or 1) for vector in latent]
    assert model.vectors == pytest.approx(np.array(latent[:90]), abs=1e-3)

    for doc_id, row in collect_by_doc_id(score_quality(docs, model)).items():
        ranked = sorted(
            (
                (latent[doc_id] @ other, label)
                for other, label in zip(model.vectors, labels)
            ),
            reverse=True,
        )
        votes = [
            (np.exp(cosine / 0.05), label)
            for cosine, label in ranked
            if cosine >= ranked[14][0] - 1e-9
        ]
        expected = sum(weight * label for weight, label in votes) / sum(
            weight for weight, _ in votes
        )
        assert row.score == pytest.approx(expected, abs=1e-6)


def test_filter_drops_low_quality_rows_and_preserves_others(spark):
    rng = random.Random(8)

    def make_text(high_quality: int) -> str:
        return (
            generate_prose(rng, 60)
            if high_quality
            else generate_prose(rng, 60).upper().replace(" ", "!! ")
        )

    labels = make_dataframe(
        spark, [(n, min(n % 4, 1)) for n in range(80)], LABELS_SCHEMA
    )
    model = fit_neighbours(
        documents(spark, [make_text(n % 4) for n in range(80)]), labels
    )
    expected = [
        (None, make_text(1), "own", "x"),
        *[(1, make_text(1), "own", "x")] * 2,
        (2, None, "own", "x"),
    ]
    docs = make_dataframe(
        spark,
        [*expected, (3, make_text(0), "own", "x")],
        "doc_id long, text string, score string, row string",
    )
    assert sorted(
        map(tuple, filter_by_min_score(docs, model, 0.7).collect()), key=str
    ) == sorted(expected, key=str)
    assert collect_by_doc_id(score_quality(docs, model))[2].score == 0.75


def test_defaults_to_high_quality_and_non_toxic_without_labels(spark):
    docs = documents(spark, ["some text", None])
    labels = make_dataframe(spark, [], LABELS_SCHEMA)
    assert {
        row.score for row in score_quality(docs, fit_neighbours(docs, labels)).collect()
    } == {1}
    assert all(
        row.score < 0.5
        for row in score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    )
