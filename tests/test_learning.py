"""Tests for model training, with evaluation on held-out rows."""

import random
from collections import Counter
from itertools import combinations, product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted
from tests.comparison import QUERIES, run_duckdb_query
from tests.traffic import measure_shuffle_bytes
from threadmill.functions.emoji import EmojiNames
from threadmill.models.classes import TaskClasses
from threadmill.models.training import ModelTables
from threadmill.plans import learn, themes
from threadmill.queries.sql_terms import (
    COLLECTION_CTES,
    LABEL_COLUMNS,
    STORE_CTES,
    build_model_label_ctes,
)
from threadmill.schemas import LABEL_TASKS
from threadmill.sources.dataset import Dataset
from threadmill.sources.tables import Table

EMOTION_CLASSES = TaskClasses((0, 1), ("sadness", "joy"), (0, 0))
SYNTHETIC_WORDS = list(map("".join, product(ascii_lowercase, repeat=3)))


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "task, size, floor",
    [(task, "sf0.01", 0.10) for task in LABEL_TASKS]
    + [(task, "sf0.1", 0.20 if task == "intention" else 0.25) for task in LABEL_TASKS],
)
def test_trained_model_beats_majority_class_baseline(
    spark, data_root, task, size, floor
):
    data_dir = str(data_root / size)
    rows = QUERIES[f"learn_{task}"](spark, data_dir).collect()
    eligible_rows_sql = f"""WITH {STORE_CTES} SELECT result_no, {task}, result_no % 5 = 0 FROM results
        WHERE comment IS NOT NULL AND {task} IN (SELECT label FROM model_classes WHERE task = '{task}')"""
    assert sorted(row[:3] for row in rows) == sorted(
        run_duckdb_query(eligible_rows_sql, data_dir)
    )

    train_label_counts = Counter(row.weak_label for row in rows if not row.held_out)
    held_out = [row for row in rows if row.held_out]
    ((majority_label, _),) = train_label_counts.most_common(1)
    gain = sum(
        (row.predicted == row.weak_label) - (majority_label == row.weak_label)
        for row in held_out
    ) / len(held_out)
    assert gain >= floor
    assert {row.predicted for row in rows} <= set(train_label_counts)


def test_training_excludes_held_out_rows_and_unknown_labels(make, tmp_path):
    rows = [{"comment": "tears", "emotion": "sadness"}] * 4 + [
        {"comment": "smile", "emotion": "joy"}
    ]
    edge_cases = [
        {"comment": "smile", "emotion": "Joy"},
        {"comment": None, "emotion": "joy"},
        {"comment": "", "emotion": "sadness"},
    ]
    evaluation = learn.train_and_evaluate(
        make.results(*rows * 3, *edge_cases), EMOTION_CLASSES, "emotion", str(tmp_path)
    )
    assert collect_sorted(evaluation.predictions, "predicted") == ["sadness"] * 16
    assert collect_sorted(evaluation.accuracy) == [
        ("emotion", None, 3, 0.0),
        ("emotion", "joy", 3, 0.0),
    ]


def test_trained_model_does_not_truncate_text(make, tmp_path):
    rows = [
        {"comment": "x " * 600 + word, "emotion": emotion}
        for word, emotion in [("tears", "sadness"), ("smile", "joy")]
    ]
    evaluation = learn.train_and_evaluate(
        make.results(*rows * 10), EMOTION_CLASSES, "emotion", str(tmp_path)
    )
    assert evaluation.predictions.filter("predicted != weak_label").isEmpty()


def test_trained_model_uses_full_vocabulary(make, tmp_path):
    rng = random.Random(2)
    words = SYNTHETIC_WORDS[:10_000]
    rows = [
        {
            "comment": " ".join(rng.sample(words[n % 2 :: 2], 2)),
            "emotion": EMOTION_CLASSES.labels[n % 2],
        }
        for n in range(20_000)
    ]
    evaluation = learn.train_and_evaluate(
        make.results(*rows), EMOTION_CLASSES, "emotion", str(tmp_path)
    )
    assert evaluation.accuracy.filter("expected is null").first().accuracy > 0.95


def test_partially_saved_model_is_not_loaded(spark, make, tmp_path):
    with pytest.raises(FileNotFoundError):
        learn.load_models(spark, str(tmp_path), ["emotion"])
    classes, weights = make.plain_models()
    learn.save_and_reload(ModelTables(classes, weights), ["emotion"], str(tmp_path))
    Table(spark, str(tmp_path / "model_classes")).replace(
        classes.withColumn("label", F.lit("newer"))
    )
    assert (
        learn.load_models(spark, str(tmp_path), ["emotion"])["emotion"].labels
        == EMOTION_CLASSES.labels
    )


def test_empty_training_set_predicts_null_or_unknown(make, tmp_path):
    results = make.table(
        "stored_results", [{"result_no": 5, "comment": "x", "emotion": "joy"}]
    )
    assert collect_sorted(
        learn.train_and_evaluate(
            results, EMOTION_CLASSES, "emotion", str(tmp_path / "a")
        ).predictions,
        "predicted",
    ) == [None]
    samples = make.table(
        "language_samples",
        [{"sample_id": 0, "text": "x", "lang": "en"}, {"sample_id": 1, "text": "x"}],
    )
    assert (
        collect_sorted(
            learn.learn_languages(samples, str(tmp_path / "b")).predictions, "predicted"
        )
        == ["unknown"] * 2
    )


def test_trained_detector_is_accurate_deterministic_and_loadable(
    spark, make, data_root, tmp_path
):
    data_dir = data_root / "sf0.1"
    edge_cases = [
        {"sample_id": -1, "text": "12 👍", "lang": "en"},
        {"sample_id": -2},
        {"sample_id": -5, "text": "ქართული"},
    ]
    samples = (
        Dataset(spark, data_dir)
        .table("language_samples")
        .union(make.table("language_samples", edge_cases))
    )
    evaluation = learn.learn_languages(samples, str(tmp_path))
    predicted = dict(collect_sorted(evaluation.predictions, "sample_id", "predicted"))
    assert (
        predicted[-1] == "unknown"
        and -2 not in predicted
        and predicted[-5] != "unknown"
    )

    held_out = collect_sorted(
        samples.filter(
            r"sample_id % 5 = 0 and lang is not null and text rlike '\\p{L}'"
        ),
        "sample_id",
        "lang",
    )
    accuracy = sum(predicted[sample_id] == lang for sample_id, lang in held_out) / len(
        held_out
    )
    assert accuracy >= 0.95
    assert collect_sorted(
        evaluation.accuracy.filter("expected is null"), "accuracy"
    ) == [pytest.approx(accuracy)]

    rerun = learn.learn_languages(samples.repartition(5), str(tmp_path / "again"))
    assert (
        dict(collect_sorted(rerun.predictions, "sample_id", "predicted")) == predicted
    )
    detector = learn.load_detector(spark, str(tmp_path))
    assert collect_sorted(
        detector.tag(make.comments(("a", "this is what they have"))), "lang"
    ) == ["en"]


def test_backfilled_labels_agree_with_pretrained_models(spark, sample):
    labels = {
        row.record_no: row
        for row in QUERIES["learned_label_backfill"](spark, sample).collect()
    }
    expected = run_duckdb_query(
        f"""WITH {STORE_CTES}, {build_model_label_ctes("records")}
        SELECT record_no, {LABEL_COLUMNS}
        FROM records JOIN model_labels USING (comment) ANTI JOIN results USING (comment_id)""",
        sample,
    )
    assert sorted(labels) == sorted(row[0] for row in expected)
    for col_index, task in enumerate(LABEL_TASKS, 1):
        ((majority_label,),) = run_duckdb_query(
            f"WITH {STORE_CTES} SELECT mode({task}) FROM results", sample
        )
        gain = sum(
            (labels[row[0]][task] == row[col_index])
            - (majority_label == row[col_index])
            for row in expected
        )
        assert gain / len(expected) >= 0.10


def test_collection_with_trained_detector_approximates_pretrained_detector(
    spark, sample
):
    rows_by_key = {
        row[:3]: row
        for row in QUERIES["collect_with_learned_detector"](spark, sample).collect()
    }
    threads = run_duckdb_query(
        f"""WITH {COLLECTION_CTES} SELECT video_id, page_no, item_no, comment_id, comment, lang
        FROM tagged SEMI JOIN listed USING (video_id) WHERE in_chain ORDER BY ALL""",
        sample,
    )
    kept_per_video = Counter()
    confusion_matrix = Counter()
    for *thread, lang in threads:
        if kept_per_video[thread[0]] < 1000:
            row = rows_by_key.pop(tuple(thread[:3]))
            assert row == (*thread, row.predicted, row.predicted == "en")
            assert (row.predicted == "unknown") != any(map(str.isalpha, row.comment))
            kept_per_video[row.video_id] += row.kept
            confusion_matrix[lang == "en", row.kept] += lang != "unknown"
    assert not rows_by_key
    for is_english in (True, False):
        assert confusion_matrix[is_english, is_english] >= 0.85 * (
            confusion_matrix[is_english, True] + confusion_matrix[is_english, False]
        )


def test_streamed_page_labels_agree_with_pretrained_models(spark, sample):
    rows = sorted(QUERIES["stream_pages_to_labels"](spark, sample).collect())
    expected = run_duckdb_query(
        f"""WITH {COLLECTION_CTES}, {build_model_label_ctes("kept")}
        SELECT video_id, pos, comment_id, text, {LABEL_COLUMNS} FROM kept JOIN model_labels USING (comment) ORDER BY ALL""",
        sample,
    )
    assert [row[:4] for row in rows] == [row[:4] for row in expected]
    for col_index, task in enumerate(LABEL_TASKS, 4):
        ((majority_label,),) = run_duckdb_query(
            f"WITH {STORE_CTES} SELECT mode({task}) FROM results", sample
        )
        gain = sum(
            (actual[task] == row[col_index]) - (majority_label == row[col_index])
            for actual, row in zip(rows, expected)
        )
        assert gain / len(expected) >= 0.10


def collect_themes(make, texts, folder):
    comments = make.comments(*((None, " ".join(words)) for words in texts))
    return collect_sorted(
        themes.discover_themes(comments, EmojiNames({}), str(folder)),
        F.sort_array("keywords"),
        "n",
    )


def test_finds_subjects_each_covering_a_quarter_of_comments(make, tmp_path):
    rng = random.Random(5)
    subjects = [SYNTHETIC_WORDS[start : start + 6] for start in range(0, 24, 6)]
    texts = [
        rng.sample(subjects[n % 4], 3) + rng.sample(SYNTHETIC_WORDS[24:88], 3)
        for n in range(1200)
    ]
    assert collect_themes(make, texts, tmp_path) == [(words, 300) for words in subjects]


def test_finds_subject_with_keywords_outside_top_thousand_words(make, tmp_path):
    rng = random.Random(6)
    subject = SYNTHETIC_WORDS[:6]
    filler = SYNTHETIC_WORDS[6:1206]
    texts = [rng.sample(filler, 6) for _ in range(12_000)]
    texts += [rng.sample(subject, 3) + rng.sample(filler, 3) for _ in range(60)]
    assert collect_themes(make, texts, tmp_path) == [(None, 12_000), (subject, 60)]


def test_search_expands_until_all_subjects_are_found(make, tmp_path):
    rng = random.Random(7)
    subjects = [SYNTHETIC_WORDS[start : start + 8] for start in range(0, 720, 8)]
    texts = [rng.sample(words, 4) for words in subjects for _ in range(60)]
    assert collect_themes(make, texts, tmp_path) == [(words, 60) for words in subjects]


def test_finds_hundreds_of_equally_frequent_subjects(make, tmp_path):
    rng = random.Random(9)
    subjects = [SYNTHETIC_WORDS[start : start + 6] for start in range(0, 1800, 6)]
    texts = [list(triple) for words in subjects for triple in combinations(words, 3)]
    rng.shuffle(texts)
    assert collect_themes(make, texts, tmp_path) == [(words, 20) for words in subjects]


def test_finds_rare_subject_when_vocabulary_spans_many_blocks(
    make, tmp_path, monkeypatch
):
    monkeypatch.setattr("threadmill.models.subjects.WORDS_PER_BLOCK", 2048)
    rng = random.Random(8)
    subject = SYNTHETIC_WORDS[:6]
    filler = [word + suffix for word in SYNTHETIC_WORDS for suffix in "xy"]
    texts = [rng.sample(filler, 6) for _ in range(8000)]
    texts += [
        rng.sample(subject, 3) + rng.sample(SYNTHETIC_WORDS[6:], 3) for _ in range(60)
    ]
    texts += [[subject[0], *rng.sample(filler, 5)] for _ in range(10)]
    assert collect_themes(make, texts, tmp_path) == [(None, 8000), (subject, 70)]


def test_texts_are_not_reshuffled_on_every_iteration(make, tmp_path):
    rng = random.Random(3)
    subjects = [SYNTHETIC_WORDS[start : start + 6] for start in range(0, 72, 6)]

    def measure_discovery_shuffle(count):
        texts = [
            rng.sample(subjects[n % 12], 4) + rng.sample(SYNTHETIC_WORDS[72:200], 4)
            for n in range(count)
        ]
        discovered, shuffle_bytes = measure_shuffle_bytes(
            lambda: collect_themes(make, texts, tmp_path / str(count))
        )
        assert discovered == [(words, count // 12) for words in subjects]
        return shuffle_bytes

    assert (
        measure_discovery_shuffle(24_000) - measure_discovery_shuffle(6000)
    ) / 18_000 < 300


def test_subjects_are_independent_of_block_partitioning(make, tmp_path, monkeypatch):
    rng = random.Random(5)
    subjects = [SYNTHETIC_WORDS[start : start + 6] for start in range(0, 24, 6)]
    # 73 words give 73 dimensions. That is prime, so the dimensions cannot be partitioned evenly.
    texts = [
        rng.sample(subjects[n % 4], 3) + rng.sample(SYNTHETIC_WORDS[24:73], 3)
        for n in range(1200)
    ]

    def fit_weights(folder):
        assert collect_themes(make, texts, folder) == [
            (words, 300) for words in subjects
        ]
        model = learn.load_models(make.spark, str(folder), ["subject"])["subject"]
        return {
            row[:2]: row[2]
            for row in collect_sorted(model.table, "label_pos", "token", "weight")
        }

    baseline_weights = fit_weights(tmp_path / "whole")
    monkeypatch.setattr("threadmill.models.subjects.WORDS_PER_BLOCK", 16_384)
    assert fit_weights(tmp_path / "cut") == pytest.approx(baseline_weights, abs=1)


def test_finds_synthetic_subjects_despite_spam(make, tmp_path):
    rng = random.Random(4)
    subjects = [[first + second for second in "abcdef"] for first in "abcdefghijkl"]
    filler = [first + second + "x" for first in "mnopqrst" for second in "mnopqrst"]
    texts = [
        " ".join(rng.sample(subjects[n % 12], 3) + rng.sample(filler, 3))
        for n in range(1200)
    ]
    comments = make.comments(
        *((None, text) for text in [*texts, *["buy my spam"] * 600, "", None])
    )
    discovered = themes.discover_themes(comments, EmojiNames({}), str(tmp_path))
    groups = collect_sorted(discovered, F.sort_array("keywords"), "n")
    assert groups == [(None, 601), *((words, 100) for words in subjects)]


def test_too_few_comments_yield_no_subjects(make, tmp_path):
    discovered = themes.discover_themes(
        make.comments(("a", "just one")), EmojiNames({}), str(tmp_path)
    )
    assert collect_sorted(discovered) == [(None, None, 1, 1.0, "just one")]
