"""Run the discover, collect and label stages as one restartable job."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from threadmill.limits import require_positive
from threadmill.models.labeller import Labeller
from threadmill.operators.collection import CollectionRule, parse_video_ids
from threadmill.operators.discovery import distinct_topics
from threadmill.plans.collect import WORKING_STORE, collect_comments
from threadmill.plans.discover import discover_videos
from threadmill.plans.fetch import (
    DistinctVideosGoal,
    IncompleteFetchError,
    PageSource,
    CommentCapGoal,
    resolve_pages,
)
from threadmill.plans.label import label_comments
from threadmill.schemas import RESULT_RECORD_SCHEMA, TABLE_SCHEMAS, VIDEOS_PER_TOPIC
from threadmill.sources.folders import exists, touch
from threadmill.sources.id_list import read_id_lines
from threadmill.sources.tables import Table, empty_table

log = logging.getLogger(__name__)

STAGES = ("discover", "collect", "label")
_RESULTS_SCHEMA = (
    f"video_id string, pos bigint, comment_id string, {RESULT_RECORD_SCHEMA}"
)


@dataclass(frozen=True)
class TopicsToLabelsPipeline:
    """End-to-end pipeline from search topics to labelled comments, starting with empty stores.

    Each stage reads the previous stage's data under ``output`` and writes a completion marker to ``output/finished``.
    Completed stages are never rerun, so a restart resumes at the first unfinished one. A stage that
    exhausts its request quota writes no marker and stops the run.
    """

    topics: DataFrame
    searches: PageSource
    threads: PageSource
    rule: CollectionRule
    labeller: Labeller
    output: str
    category: str | None = None
    videos_per_topic: int = VIDEOS_PER_TOPIC
    json_copies: bool = False

    def __post_init__(self) -> None:
        require_positive(videos_per_topic=self.videos_per_topic)

    def run(self, stages: Sequence[str] = STAGES) -> DataFrame:
        """Run the requested ``stages`` that are unfinished and return the results written so far."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
        spark = self.topics.sparkSession
        first_skipped = None
        for stage, run_stage in zip(
            STAGES, (self._discover, self._collect, self._label)
        ):
            marker_path = f"{self.output}/finished/{stage}"
            if exists(spark, marker_path):
                log.info("The stage %s is already finished", stage)
            elif stage not in stages:
                first_skipped = first_skipped or stage
            elif first_skipped:
                raise RuntimeError(
                    f"the stage {stage} needs the stage {first_skipped} to finish first"
                )
            else:
                try:
                    run_stage()
                except IncompleteFetchError as error:
                    log.warning("The stage %s stays open: %s", stage, error)
                    break
                touch(spark, marker_path)
        return Table(spark, f"{self.output}/results", _RESULTS_SCHEMA).read()

    def _discover(self) -> None:
        selected_topics = distinct_topics(self.topics, self.category)
        goal = DistinctVideosGoal(self.videos_per_topic)
        pages = resolve_pages(
            selected_topics, self.searches, goal, f"{self.output}/searches"
        )
        discover_videos(
            self.topics, pages, self.output, self.category, self.videos_per_topic
        )

    def _collect(self) -> None:
        spark = self.topics.sparkSession
        lines = read_id_lines(spark, f"{self.output}/video_ids")
        goal = CommentCapGoal(self.rule)
        pages = resolve_pages(
            parse_video_ids(lines), self.threads, goal, f"{self.output}/threads"
        )
        empty_comments = empty_table(spark, TABLE_SCHEMAS["stored_comments"])
        collect_comments(
            lines,
            pages,
            empty_comments,
            self.rule,
            self.output,
            self.json_copies,
            run_name="collect",
        )

    def _label(self) -> None:
        spark = self.topics.sparkSession
        comments = Table(spark, f"{self.output}/comments", WORKING_STORE).read()
        empty_results = empty_table(spark, TABLE_SCHEMAS["stored_results"])
        passthrough_cols = ("video_id", "pos")
        label_comments(
            comments,
            empty_results,
            self.labeller,
            self.output,
            carry=passthrough_cols,
            json_copy=self.json_copies,
        )
