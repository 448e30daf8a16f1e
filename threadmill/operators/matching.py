"""Match collected comments to the earliest model output at or after their collection time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.scaling import add_prefix_aggregates, join_lookup

SCORING_DEADLINE = timedelta(hours=24)
MICROSECONDS_PER_BLOCK = 60_000_000


def match_earliest_outputs(
    records: DataFrame, outputs: DataFrame, deadline: timedelta = SCORING_DEADLINE
) -> DataFrame:
    """Match each record to its comment's earliest output between ``collected_at`` and the deadline.

    Unmatched records are flagged ``overdue``. This is a forward as-of join: each comment's timeline is scanned
    in reverse while carrying the nearest output, which avoids a many-to-many join of records and outputs.
    """
    timeline = (
        outputs.selectExpr("comment_id", "scored_at as moment", "output_id")
        .unionByName(
            records.selectExpr("comment_id", "collected_at as moment"),
            allowMissingColumns=True,
        )
        .filter("comment_id is not null")
        .groupBy("comment_id", "moment")
        .agg(F.min("output_id").alias("output_id"))
        .selectExpr(
            "comment_id",
            "moment as collected_at",
            "-unix_micros(moment) as countdown",
            "nvl2(output_id, struct(moment as scored_at, output_id), null) as now",
        )
    )
    block = F.expr(f"countdown div {MICROSECONDS_PER_BLOCK}")
    deadline_micros = deadline // timedelta(microseconds=1)
    matches = (
        add_prefix_aggregates(
            timeline, ["comment_id"], "countdown", block, {"later": F.col("now")}, F.min
        )
        .selectExpr("comment_id", "collected_at", "coalesce(now, later) as answer")
        .filter(
            f"unix_micros(answer.scored_at) - unix_micros(collected_at) <= {deadline_micros}"
        )
    )
    return join_lookup(
        records, matches, ["comment_id", "collected_at"], "left"
    ).selectExpr(
        "record_no",
        "comment_id",
        "answer.output_id",
        "answer.scored_at",
        "answer is null as overdue",
    )
