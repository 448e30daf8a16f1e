"""Tests for the model backends and parity between them."""

import json
import os
import random
import sys
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.builders import make_page_chain, collect_sorted, thread
from tests.traffic import measure_shuffle_bytes
from threadmill.limits import collect_bounded
from threadmill.models import pretrained, weights
from threadmill.models.batch import (
    BatchModel,
    build_entailment_model,
    to_batch_model,
    predict_in_batches,
)
from threadmill.models.labeller import Labeller
from threadmill.models.language import LanguageDetector
from threadmill.models.mllib import FittedModel
from threadmill.operators import scaling, scoring
from threadmill.operators.collection import tag_page_languages, detect_thread_languages
from threadmill.schemas import LABEL_TASKS
from threadmill.sources.dataset import Dataset


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_joined_models_match_inline_models(data):
    tables = data.table("model_classes"), data.table("model_weights")
    joined = weights.load_weight_models(
        *tables, ["language", *LABEL_TASKS], max_inline_rows=3
    )
    assert all(model.inline is None for model in joined.values())

    pages = data.table("thread_pages")
    detector = LanguageDetector(joined.pop("language"))
    assert collect_sorted(detect_thread_languages(pages, detector)) == collect_sorted(
        detect_thread_languages(pages, data.detector())
    )
    texts = data.table("stored_comments").select("record_no", "comment")
    inline = data.labeller()
    assert collect_sorted(
        replace(inline, models=joined).logits(texts)
    ) == collect_sorted(inline.logits(texts))


def test_models_over_broadcast_limit_are_sharded_and_match_inline_models(
    data, monkeypatch
):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", 50)
    tables = data.table("model_classes"), data.table("model_weights")
    sharded = weights.load_weight_models(
        *tables, ["language", *LABEL_TASKS], max_inline_rows=3
    )
    assert all(model.parts > 1 for model in sharded.values())

    pages = data.table("thread_pages")
    detector = LanguageDetector(sharded.pop("language"))
    assert collect_sorted(detect_thread_languages(pages, detector)) == collect_sorted(
        detect_thread_languages(pages, data.detector())
    )
    texts = data.table("stored_comments").select("record_no", "comment")
    inline = data.labeller()
    assert collect_sorted(
        replace(inline, models=sharded).logits(texts)
    ) == collect_sorted(inline.logits(texts))


@pytest.mark.parametrize("task_bytes, bytes_per_token", [(1000, 0), (60, 3)])
def test_large_detector_avoids_per_token_shuffle(
    make, monkeypatch, task_bytes, bytes_per_token
):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", task_bytes)
    rng = random.Random(1)
    words = ["de", "en", "es", "fr", "xx"]
    texts = [
        [" ".join(rng.choices(words, k=200)) for _ in range(50)] + ["", "xx"]
        for _ in range(20)
    ]
    pages = make.table(
        "thread_pages",
        make_page_chain("v", *([thread(text) for text in page] for page in texts), []),
    )
    model = weights.load_weight_models(
        *make.plain_models(), ["language"], max_inline_rows=3
    )["language"]
    tagged = tag_page_languages(pages, LanguageDetector(model))
    rows, shuffle_bytes = measure_shuffle_bytes(
        lambda: collect_sorted(tagged, "page_no", "threads")
    )
    assert rows == collect_sorted(
        tag_page_languages(pages, make.rule().detector), "page_no", "threads"
    )
    assert shuffle_bytes <= bytes_per_token * 200_000


def test_detector_without_weights_returns_unknown(make):
    classes, weight_table = make.plain_models()
    other_task_weights = weight_table.filter("task != 'language'")
    model = weights.load_weight_models(
        classes, other_task_weights, ["language", *LABEL_TASKS], max_inline_rows=3
    )["language"]
    tagged = LanguageDetector(model).tag(make.comments(("a", "en"), ("b", None)))
    assert collect_sorted(tagged, "lang", "score") == [("unknown", None)] * 2


def test_task_without_classes_returns_no_label(make):
    classes, weight_table = make.plain_models()
    tables = classes.filter("task = 'sentiment'"), weight_table
    labeller = Labeller.from_tables(make.table("emoji_names", []), *tables)
    comments = make.comments(("a", "good joy game en"))
    assert collect_sorted(labeller.label(comments), *LABEL_TASKS) == [
        ("5 stars", None, None, None)
    ]
    assert collect_sorted(
        scoring.classify(comments, labeller, "emotion"), "emotion", "probability"
    ) == [(None, None)]
    assert collect_sorted(
        scoring.predict_theme(comments, labeller), "theme", "score"
    ) == [(None, None)]
    assert (
        collect_sorted(
            scoring.truncation_report(comments, labeller), "texts", "labels_changed"
        )
        == [(1, 0)] * 4
    )
    assert collect_sorted(
        LanguageDetector.from_tables(*tables).tag(comments), "lang", "score"
    ) == [("unknown", None)]


def test_size_limits_are_checked_before_collecting_tables(data, monkeypatch):
    monkeypatch.setattr(weights, "MAX_INLINE_CELLS", 5)
    assert data.detector().model.inline is None
    with pytest.raises(ValueError, match="at most 2 names"):
        collect_bounded(data.table("emoji_names"), 2, "names")


@pytest.mark.parametrize("batch_size", [1, 100])
def test_logits_are_independent_of_batch_size(data, batch_size):
    texts = data.table("stored_comments").select("record_no", "comment")
    native = data.labeller(["sentiment"])
    batched = replace(
        native,
        models={"sentiment": to_batch_model([native.models["sentiment"]], batch_size)},
    )
    assert collect_sorted(batched.logits(texts)) == collect_sorted(native.logits(texts))


def test_to_batch_model_rejects_unsupported_models(make):
    task_models = make.labeller().models
    for unsupported in (
        [replace(task_models["emotion"], inline=None)],
        [task_models["emotion"], task_models["theme"]],
    ):
        with pytest.raises(ValueError, match="can run in batches"):
            to_batch_model(unsupported)


def test_partial_final_batch_drops_no_rows():
    texts = ["x" * length for length in range(17, 0, -1)]
    logits = predict_in_batches(
        lambda batch: [[len(text), len(batch)] for text in batch], texts, 2, 8
    )
    assert logits[:, 0].tolist() == list(range(17, 0, -1))
    assert Counter(logits[:, 1]) == {8: 16, 1: 1}


@pytest.mark.parametrize("answer", [[[1.0]], [[1.0, np.nan]]])
def test_rejects_wrong_shape_or_non_finite_logits(answer):
    with pytest.raises(ValueError):
        predict_in_batches(lambda _: answer, ["text"], 2, 8)


def test_custom_model_is_loaded_once_per_worker(spark, tmp_path):
    load_log = tmp_path / "loads.txt"

    def load():
        with load_log.open("a") as file:
            file.write(f"{os.getpid()}\n")
        return lambda texts: [[len(text)] for text in texts]

    texts = spark.range(0, 400, numPartitions=40).selectExpr("string(id) as comment")
    assert (
        len(BatchModel(["length"], load).add_logits(texts, "logits").collect()) == 400
    )
    worker_pids = load_log.read_text().split()
    assert len(worker_pids) == len(set(worker_pids)) < 40


def test_all_models_in_a_spark_task_run_in_one_worker(make):
    def load():
        return lambda texts: [[os.getpid(), len(text)] for text in texts]

    custom_labeller = replace(
        make.labeller(),
        models={task: BatchModel(["worker", "length"], load) for task in LABEL_TASKS},
    )
    rows = custom_labeller.logits(
        make.comments(("a", "one"), ("b", "😂"), ("c", None))
    ).collect()
    assert sorted(row.theme_logits[1] for row in rows) == [len("one"), len(":joy:")]
    assert all(
        row[f"{task}_logits"] == row.theme_logits
        for row in rows
        for task in LABEL_TASKS
    )


def test_zero_shot_themes_compare_entailment_within_each_pair(make):
    pair_logits = {
        "about Gaming": [6, 0, 5],
        "about Music": [-1, -1, 1],
        "about Movies": [0, 0, 0],
    }

    def load():
        return lambda pairs: [pair_logits[hypothesis] for _, hypothesis in pairs]

    model = build_entailment_model(
        ["Gaming", "Music", "Movies"],
        load,
        entailment_index=2,
        template="about {}",
        batch_size=2,
    )
    labeller = Labeller(make.labeller().emoji, {"theme": model})
    assert collect_sorted(
        labeller.label(make.comments(("a", "x"), ("b", ""))), "theme"
    ) == ["Music", "Music"]


def test_labeller_supports_fitted_mllib_classifier(make):
    examples = make.columns(tokens=[["joy"], ["tears"]], label=[1.0, 0.0])
    fitted = Pipeline(
        stages=[CountVectorizer(inputCol="tokens", outputCol="features"), NaiveBayes()]
    ).fit(examples)
    labeller = Labeller(
        make.labeller().emoji, {"emotion": FittedModel(["sadness", "joy"], fitted)}
    )
    labelled = labeller.label(make.comments(("a", "😂"), ("b", "Tears")))
    assert collect_sorted(labelled, "comment_id", "emotion") == [
        ("a", "joy"),
        ("b", "sadness"),
    ]


@pytest.fixture
def model_folder(tmp_path):
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": {"1": "yes", "0": "no"}, "pad_token_id": 3})
    )
    return tmp_path


def test_onnx_network_receives_padded_and_truncated_token_ids(
    model_folder, monkeypatch
):
    tokenizer = Tokenizer(models.WordPiece({"[UNK]": 0, "a": 1, "##b": 2, "[PAD]": 3}))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_folder / "tokenizer.json"))
    (model_folder / "model.onnx").touch()
    echo_session = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="input_ids")],
        run=lambda _, feed: [*feed.values()],
    )
    monkeypatch.setattr(
        onnxruntime, "InferenceSession", lambda *_, providers: echo_session
    )

    network = pretrained.load_network(str(model_folder), budget=3)
    assert network(["ab ab", "z"]).tolist() == [[1, 2, 1], [0, 3, 3]]
    assert network([("a a a a", "z")]).tolist() == [[1, 1, 0]]
    assert pretrained.load_pretrained_classifier(str(model_folder)).labels == (
        "no",
        "yes",
    )


def test_torch_network_returns_logits_in_class_order(model_folder, monkeypatch):
    def classify(items, **options):
        assert options["max_length"] == 128 and options["function_to_apply"] == "none"
        return [
            [
                {"label": "yes", "score": len(item["text_pair"])},
                {"label": "no", "score": -1},
            ]
            for item in items
        ]

    fake_torch = SimpleNamespace(
        cuda=SimpleNamespace(is_available=lambda: False), float32=None
    )
    monkeypatch.setitem(sys.modules, "torch", fake_torch)
    monkeypatch.setitem(
        sys.modules, "transformers", SimpleNamespace(pipeline=lambda *_, **__: classify)
    )
    assert pretrained.load_network(str(model_folder), 128)(
        [("text", "Art")]
    ).tolist() == [[-1, 3]]
