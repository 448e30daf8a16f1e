"""Raw pages partitioned by page band, so that reading a page range skips unrelated files."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.pages import BAND_COLUMN, Feed, page_band
from threadmill.schemas import TABLE_SCHEMAS
from threadmill.sources.tables import Table


class PageTable(Table):
    """A feed's raw pages. Each commit is partitioned by :func:`~threadmill.operators.pages.page_band`."""

    def __init__(self, spark: SparkSession, root: str, feed: Feed):
        options = {"partitionBy": BAND_COLUMN, "recursiveFileLookup": "true"}
        super().__init__(
            spark, root, TABLE_SCHEMAS[f"{feed.name}_pages"], options=options
        )

    def store(self, rows: DataFrame, path: str, **aggregates: Column) -> dict[str, Any]:
        """See :meth:`Table.store`."""
        return super().store(
            rows.withColumn(BAND_COLUMN, page_band(F.col("page_no"))),
            path,
            **aggregates,
        )

    def banded(self) -> DataFrame:
        """Return the pages with their file's band (null if unpartitioned). Filtering on the band prunes files."""
        pages = self.read()
        path = F.col("_metadata.file_path") if self.locations() else F.lit("")
        return pages.withColumn(
            BAND_COLUMN,
            F.regexp_extract(path, rf"/{BAND_COLUMN}=(\d+)/[^/]+$", 1).try_cast("int"),
        )
