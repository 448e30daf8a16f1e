"""Convert arrays of logits to probabilities and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.binding import let
from threadmill.functions.constants import constant_array


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def softmax(logits: Column) -> Column:
    """Compute class probabilities, subtracting the maximum logit first to avoid overflow."""
    exp_logits = let(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda logit: F.exp(logit - max_logit)),
    )
    return let(
        exp_logits,
        lambda exps: let(
            array_sum(exps), lambda total: F.transform(exps, lambda x: x / total)
        ),
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability: ``sigmoid(a - b)`` is the softmax of ``a`` within ``(a, b)``."""
    return 1 / (1 + F.exp(-log_odds))


def argmax_index(logits: Column) -> Column:
    """Return the zero-based index of the maximum logit (the first on ties), or null for an empty array."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def argmax_label(logits: Column, labels: Sequence[str]) -> Column:
    """Return the label at :func:`argmax_index`."""
    return F.get(constant_array(labels, "string"), argmax_index(logits))


def lead(logits: Column) -> Column:
    """Return the margin between the top two logits, or null if there are fewer than two."""
    return let(
        F.sort_array(logits, asc=False),
        lambda ranked: F.get(ranked, 0) - F.get(ranked, 1),
    )


def argsort_descending(logits: Column) -> Column:
    """Return the indices sorted by descending logit, breaking ties by ascending index."""
    sort_keys = F.transform(
        logits,
        lambda logit, index: F.struct((-logit).alias("cost"), index.alias("index")),
    )
    return F.sort_array(sort_keys)["index"]


def is_valid_logits(logits: Column, num_classes: int) -> Column:
    """Check that the array is non-empty and has exactly one finite value per class. Never returns null."""
    all_finite = F.forall(logits, lambda logit: F.abs(logit) < float("inf"))
    return (
        (F.size(logits) == num_classes) & F.lit(num_classes > 0) & all_finite
    ).eqNullSafe(True)


def pair_log_odds(pairs: Column) -> Column:
    """Compute ``entailment - other`` for each ``(entailment, other)`` pair; non-pair entries become null."""
    return F.transform(
        pairs, lambda pair: F.when(F.size(pair) == 2, pair[0].cast("double") - pair[1])
    )
