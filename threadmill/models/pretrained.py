"""Pretrained transformer models with their own subword tokenizers.

Each model is a directory available at the same path on every node, such as a shared mount or an archive
distributed with ``spark-submit --archives``. Models with ``model.onnx`` and ``tokenizer.json`` run on ONNX Runtime.
All others run on PyTorch and Transformers, which must be installed on the workers. Both backends use the GPU that
Spark assigned to the task, falling back to the node's first GPU and then to the CPU.
"""

import json
import os
import sys
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import TaskContext, cloudpickle

from threadmill.models.batch import BATCH_SIZE, BatchModel, build_entailment_model
from threadmill.models.weights import PAIR_BUDGET, TEXT_BUDGET
from threadmill.schemas import CLASSIFIER_TASKS

# Pickle this module by value so the package does not need to be installed on workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The default candidate themes. Ties are broken in this order.
THEMES = (
    "Gaming",
    "Music",
    "Movies",
    "TV Shows",
    "Education",
    "Technology",
    "DIY",
    "Art",
    "Sports",
    "Comedy",
    "Vlogs",
    "Food",
    "Beauty",
    "Health",
    "News",
    "Animals",
    "Science",
    "Motivation",
    "Travel",
    "Unboxing",
)

Network = Callable[[list[str] | list[tuple[str, str]]], np.ndarray]


def _gpu_index() -> int:
    task_context = TaskContext.get()
    gpu_resource = task_context.resources().get("gpu") if task_context else None
    return int(gpu_resource.addresses[0]) if gpu_resource else 0


def _load_onnx_network(folder: Path, budget: int) -> Network:
    import onnxruntime
    from tokenizers import Tokenizer

    # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(str(folder / "tokenizer.json"))
    tokenizer.enable_truncation(budget)
    tokenizer.enable_padding(pad_id=_load_config(folder).get("pad_token_id") or 0)

    task_context = TaskContext.get()
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = task_context.cpus() if task_context else 1
    providers: list = ["CPUExecutionProvider"]
    if "CUDAExecutionProvider" in onnxruntime.get_available_providers():
        providers.insert(0, ("CUDAExecutionProvider", {"device_id": _gpu_index()}))
    session = onnxruntime.InferenceSession(
        str(folder / "model.onnx"), options, providers=providers
    )
    encoding_fields = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }
    input_fields = {
        model_input.name: encoding_fields[model_input.name]
        for model_input in session.get_inputs()
    }

    def predict(inputs: list) -> np.ndarray:
        encodings = tokenizer.encode_batch(inputs)
        input_feed = {
            name: np.array(
                [getattr(encoding, field) for encoding in encodings], dtype=np.int64
            )
            for name, field in input_fields.items()
        }
        return session.run(None, input_feed)[0]

    return predict


def _load_torch_network(folder: Path, budget: int) -> Network:
    try:
        import torch
        import transformers
    except ImportError as exc:
        raise ImportError(
            f"{folder} has no model.onnx, so it needs torch and transformers"
        ) from exc

    use_gpu = torch.cuda.is_available()
    classifier = transformers.pipeline(
        "text-classification",
        model=str(folder),
        device=_gpu_index() if use_gpu else -1,
        torch_dtype=torch.float16 if use_gpu else torch.float32,
    )
    labels = _labels(folder)

    def predict(inputs: list) -> np.ndarray:
        items = [
            item if isinstance(item, str) else {"text": item[0], "text_pair": item[1]}
            for item in inputs
        ]
        predictions = classifier(
            items,
            batch_size=len(items),
            top_k=None,
            function_to_apply="none",
            truncation=True,
            max_length=budget,
        )
        label_scores = (
            {entry["label"]: entry["score"] for entry in prediction}
            for prediction in predictions
        )
        return np.array(
            [[scores[label] for label in labels] for scores in label_scores]
        )

    return predict


def _load_config(folder: Path) -> dict:
    return json.loads((folder / "config.json").read_text(encoding="utf-8"))


def _labels(folder: Path) -> list[str]:
    # A saved config omits ``id2label`` when it matches these two default labels.
    id2label = _load_config(folder).get("id2label", {"0": "LABEL_0", "1": "LABEL_1"})
    return [id2label[str(index)] for index in range(len(id2label))]


def load_network(folder: str, budget: int) -> Network:
    """Load a model as a function from texts or text pairs to raw logits, truncating inputs to ``budget`` tokens."""
    path = Path(folder)
    return (
        _load_onnx_network if (path / "model.onnx").exists() else _load_torch_network
    )(path, budget)


def load_pretrained_classifier(
    folder: str, batch_size: int = BATCH_SIZE, budget: int = TEXT_BUDGET
) -> BatchModel:
    """Load a sequence classifier, reading the class names from its config."""
    return BatchModel(
        _labels(Path(folder)), partial(load_network, folder, budget), batch_size
    )


def load_pretrained_models(
    root: str,
    batch_size: int = BATCH_SIZE,
    themes: Sequence[str] = THEMES,
    entailment_index: int = 0,
    template: str = "{}",
) -> dict[str, BatchModel]:
    """Load the models in the ``sentiment``, ``emotion``, ``intention`` and ``theme`` subdirectories of ``root``."""
    models = {
        task: load_pretrained_classifier(f"{root}/{task}", batch_size)
        for task in CLASSIFIER_TASKS
    }
    load_pair_model = partial(load_network, f"{root}/theme", PAIR_BUDGET)
    return {
        **models,
        "theme": build_entailment_model(
            themes, load_pair_model, entailment_index, template
        ),
    }
