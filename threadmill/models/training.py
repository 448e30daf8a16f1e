"""Train lightweight models from labelled texts.

The models are naive Bayes classifiers. Training is deterministic and takes a single counting pass over
the texts for any number of tasks. It produces the same two tables as the pretrained models, so a trained
model is a drop-in replacement for one of them.
"""

import math
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from threadmill.functions.constants import constant_array, constant_table
from threadmill.limits import collect_bounded
from threadmill.models.classes import MAX_CLASSES
from threadmill.models.weights import HUNDREDTHS
from threadmill.schemas import TABLE_SCHEMAS
from threadmill.sources.folders import materialize
from threadmill.sources.tables import empty_table


class ModelTables(NamedTuple):
    """Model tables with the ``model_classes`` and ``model_weights`` schemas."""

    classes: DataFrame
    weights: DataFrame


def _compute_task_weights(
    counts: DataFrame, task: str, classes: list[Row]
) -> DataFrame:
    """Compute the per-class token weights for a task.

    A weight is the log ratio of a token's observed to expected count in a class, smoothed towards the
    expected count. Weights are shrunk using the G statistic of those counts, down to zero for tokens whose
    variation is no greater than noise. This matters when labels are noisy.
    """
    num_classes = len(classes)
    smoothed_total = sum(row.occurrences + 1 for row in classes)
    shares = [
        {"label": row.label, "share": (row.occurrences + 1) / smoothed_total}
        for row in classes
    ]
    cells_expr = (
        "transform(shares, c -> (zeroifnull(by_label[c.label]) as n, c.share as share))"
    )
    g_statistic = "2 * aggregate(cells, 0D, (g, c) -> g + if(c.n = 0, 0, c.n * ln(c.n / (c.share * total))))"
    log_lift = (
        f"ln((c.n + {num_classes} * c.share) / ((total + {num_classes}) * c.share))"
    )
    weights = f"transform(cells, c -> bigint(round({HUNDREDTHS} * (1 - {num_classes - 1} / g) * {log_lift})))"
    return (
        counts.filter((F.col("task") == task) & F.isnotnull("token"))
        .groupBy("task", "token")
        .agg(
            F.expr("map_from_entries(collect_list((label, n))) as by_label"),
            F.sum("n").alias("total"),
        )
        .withColumn(
            "shares", constant_array(shares, "struct<label: string, share: double>")
        )
        .withColumn("cells", F.expr(cells_expr))
        .withColumn("g", F.expr(g_statistic))
        .filter(f"g > {num_classes - 1}")
        .selectExpr("task", "token", f"posexplode({weights}) as (label_pos, weight)")
        .filter("weight != 0")
        .selectExpr("task", "label_pos", "token", "weight", "0L as other_weight")
    )


def train(examples: DataFrame) -> ModelTables:
    """Train one model per ``task`` on rows of ``label`` and ``tokens``.

    Every token is counted once per example, with no limit on vocabulary size.
    """
    spark = examples.sparkSession
    # Append a null sentinel token to each example, so that its count is the number of examples.
    occurrences = examples.selectExpr(
        "task", "label", "explode(array_append(array_distinct(tokens), null)) as token"
    )
    counts = materialize(
        occurrences.groupBy("task", "label", "token").agg(F.count("*").alias("n"))
    )
    totals = counts.groupBy("task", "label").agg(
        F.expr("sum(if(token is null, n, 0)) as examples"),
        F.expr("sum(if(token is null, 0, n)) as occurrences"),
    )
    classes_by_task = defaultdict(list)
    for row in sorted(collect_bounded(totals, MAX_CLASSES, "different labels")):
        classes_by_task[row.task].append(row)

    class_rows = [
        {
            "task": task,
            "label_pos": position,
            "label": row.label,
            "bias": round(HUNDREDTHS * math.log(row.examples)),
        }
        for task, classes in classes_by_task.items()
        for position, row in enumerate(classes)
    ]
    class_table = constant_table(spark, class_rows, TABLE_SCHEMAS["model_classes"])
    weight_tables = (
        _compute_task_weights(counts, task, classes)
        for task, classes in classes_by_task.items()
    )
    return ModelTables(
        class_table,
        reduce(
            DataFrame.union,
            weight_tables,
            empty_table(spark, TABLE_SCHEMAS["model_weights"]),
        ),
    )
