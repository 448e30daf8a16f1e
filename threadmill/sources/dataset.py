"""Access to a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.emoji import EmojiNames
from threadmill.functions.unicode_emoji import UnicodeEmoji
from threadmill.models.builtin import build_default_detector
from threadmill.models.classes import TaskClasses, load_classes
from threadmill.models.labeller import Labeller
from threadmill.models.language import LanguageDetector
from threadmill.models.weights import load_weight_models
from threadmill.operators.collection import CollectionRule
from threadmill.operators.scaling import ensure_parallelism
from threadmill.schemas import LABEL_TASKS, TABLE_SCHEMAS
from threadmill.session import run_concurrently
from threadmill.sources.folders import exists
from threadmill.sources.tables import Table

BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


class Dataset:
    """The tables in :data:`threadmill.schemas.TABLE_SCHEMAS`, each a ``<name>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the table exists in this dataset."""
        return exists(self.spark, f"{self.folder}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def store(self, name: str) -> Table:
        """Return a table that jobs can append to. It reads as empty until the first run creates it."""
        return Table(self.spark, f"{self.folder}/{name}.parquet", TABLE_SCHEMAS[name])

    def texts(self, name: str) -> DataFrame:
        """Read a table with enough partitions to use all cores for CPU-heavy parsing or scoring."""
        return ensure_parallelism(self.table(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, limiting the micro-batch size to fit the cluster."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch is None:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE
            )
        else:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def classes(self) -> dict[str, TaskClasses]:
        """Load the model classes for each task."""
        return load_classes(self.table("model_classes"))

    def emoji(self) -> EmojiNames:
        """Load the dataset's emoji names, falling back to the built-in names."""
        return (
            EmojiNames.from_table(self.table("emoji_names"))
            if self.has("emoji_names")
            else UnicodeEmoji()
        )

    def detector(self) -> LanguageDetector:
        """Load the pretrained language detector, or the built-in one if the dataset has no models."""
        if not self.has("model_classes"):
            return build_default_detector(self.spark)
        return LanguageDetector.from_tables(
            self.table("model_classes"), self.table("model_weights")
        )

    def english_rule(self) -> CollectionRule:
        """Build the default collection rule using the dataset's language detector."""
        return CollectionRule(self.detector())

    def labeller(self, tasks: Sequence[str] = LABEL_TASKS) -> Labeller:
        """Build a labeller from the pretrained models for ``tasks``."""
        classes = self.table("model_classes")
        weights = self.table("model_weights")
        return Labeller(
            *run_concurrently(
                self.spark,
                self.emoji,
                lambda: load_weight_models(classes, weights, tasks),
            )
        )
