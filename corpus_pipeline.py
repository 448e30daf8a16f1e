"""Five-stage pipeline that converts raw documents to binary token files.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also holds the labels and
benchmark tables. Each stage processes the full output of the previous one, and all but the last return the columns
of ``docs``. All stages process texts without truncation, accept nulls in any column, and return an empty DataFrame
for empty input. Extra columns pass through the first four stages unchanged, regardless of their names.

Usage: ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.decontamination import decontaminate
from threadmill.llm.jaccard_join import drop_near_duplicates
from threadmill.llm.mixing import plan_mix
from threadmill.llm.quality_classifier import filter_by_min_score
from threadmill.llm.queries import (
    MIN_QUALITY,
    fit_quality_model,
    source_weights,
    table,
    tokenize_to_files,
)
from threadmill.llm.token_files import AS_STORED, read_token_files
from threadmill.operators.scaling import ensure_parallelism
from threadmill.session import build_session
from threadmill.sources.folders import scratch_folder, staging_folder, staging_scope
from threadmill.sources.tables import Table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality classifier score is below the threshold.

    All tied neighbours count towards the score, and duplicate rows are kept or dropped together. The score of a null
    or empty text is the fraction of labelled documents marked as good. If there are no labels, all rows are kept.
    """
    return filter_by_min_score(
        ensure_parallelism(docs), fit_quality_model(docs, sf_dir), MIN_QUALITY
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate clusters of documents linked by at least 80% Jaccard similarity of their five-word shingles.

    Each cluster keeps its lowest ``doc_id``. Rows with the same id and text are reduced to one. Rows with a null
    text, no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the texts, and drop documents that contain nothing else.

    Overlapping passages are removed together, and ``n_chars`` is updated to match the cleaned text. Null and empty
    texts are unchanged, and duplicate rows are cleaned identically.
    """
    cleaned = decontaminate(ensure_parallelism(docs), table(spark, sf_dir, "benchmark"))
    return cleaned.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the target source weights, and shuffle them into shards.

    A null source is treated as a separate source. Texts that are null or have no words are never sampled, duplicate
    rows count as separate documents, and ties are broken by a hash of id and text.
    """
    return plan_mix(docs, source_weights).rows(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files, by default to a scratch directory, and return the document listing read back from them.

    Rows keep their stored order, including duplicate rows and ids, so that sorting does not undo the mixing stage.
    A null or empty text yields only the end-of-text token. Columns other than id and text are dropped.
    """
    return tokenize_to_files(docs, folder or scratch_folder(spark), AS_STORED)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


@staging_scope()
def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage reads the previous stage's output from Parquet.

    If ``folder`` is given, each output is persisted there in a table named after its stage, and an interrupted run
    resumes from the first incomplete stage. Otherwise only the token files are kept, until the application ends.
    """
    docs = table(spark, sf_dir, "documents")
    root = folder or staging_folder(spark)
    *transform_stages, (write_stage_name, write_stage) = STAGES
    for name, stage in transform_stages:
        stage_table = Table(spark, f"{root}/{name}")
        if not stage_table.writes():
            with staging_scope():
                stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()

    token_table = Table(spark, f"{folder or scratch_folder(spark)}/{write_stage_name}")
    if not token_table.writes():
        with token_table.writing(0, full=True) as output_dir:
            write_stage(spark, docs, sf_dir, output_dir)
    return read_token_files(spark, *token_table.paths(), with_ids=False)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = ArgumentParser(
        description="Turn a table of documents into binary token files."
    )
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the stages and the token files")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    output_df = run(build_session(args.local), args.data, args.output)
    output_df.selectExpr("count(*) as documents", "sum(n_tokens) as tokens").show()


if __name__ == "__main__":
    main()
