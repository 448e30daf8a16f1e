"""Class labels and biases for each classification task."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.limits import collect_bounded

MAX_CLASSES = 10_000


@dataclass(frozen=True)
class TaskClasses:
    """The classes of one task, ordered by ``label_pos``. Biases are logits scaled by 100 and stored as integers."""

    positions: tuple[int, ...] = ()
    labels: tuple[str, ...] = ()
    biases: tuple[int, ...] = ()

    def contain(self, label_col: str) -> Column:
        """Check whether ``label_col`` exactly matches one of the labels. The result is never null."""
        return F.col(label_col).isin(*self.labels).eqNullSafe(True)


def load_classes(classes_df: DataFrame) -> dict[str, TaskClasses]:
    """Load a ``model_classes`` table, keyed by task. Missing tasks default to an empty ``TaskClasses``."""
    rows = collect_bounded(
        classes_df.select("task", "label_pos", "label", "bias"),
        MAX_CLASSES,
        "model classes",
    )
    rows_by_task = defaultdict(list)
    for task, *values in sorted(set(rows)):
        rows_by_task[task].append(values)
    return defaultdict(
        TaskClasses,
        {task: TaskClasses(*zip(*values)) for task, values in rows_by_task.items()},
    )
