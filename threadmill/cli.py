"""Collect, filter and label video comments with Apache Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from threadmill.models.batch import BATCH_SIZE
from threadmill.models.builtin import build_default_detector
from threadmill.models.labeller import Labeller
from threadmill.models.language import LanguageDetector
from threadmill.models.pretrained import load_pretrained_models
from threadmill.operators.collection import CollectionRule, parse_video_ids
from threadmill.operators.discovery import distinct_topics
from threadmill.operators.pages import SEARCH, THREADS, Feed
from threadmill.plans import (
    collect,
    discover,
    fetch,
    imports,
    instalments,
    label,
    learn,
    prepare,
    relabel,
    restore,
    stages,
)
from threadmill.plans.portions import SAVE_SECONDS, CheckpointInterval
from threadmill.queries import all_queries
from threadmill.schemas import (
    COMMENTS_PER_VIDEO,
    ENGLISH,
    LABEL_TASKS,
    TABLE_SCHEMAS,
    VIDEOS_PER_TOPIC,
)
from threadmill.session import build_session
from threadmill.sources.dataset import Dataset
from threadmill.sources.id_list import read_id_lines
from threadmill.sources.json_arrays import export_comment_array, export_result_array
from threadmill.sources.json_pieces import ARRAY, FORMS, read_json_folder
from threadmill.sources.live import LiveService
from threadmill.sources.page_store import PageTable
from threadmill.sources.services import RecordedService
from threadmill.sources.tables import Table, save
from threadmill.sources.topics import DEFAULT_CATEGORY, default_topics
from threadmill.streaming import collection, discovery, labelling, monitors

ALL_CATEGORIES = "all"

_OPTIONS = {
    "--category": {
        "default": DEFAULT_CATEGORY,
        "help": f"topic category, or '{ALL_CATEGORIES}'",
    },
    "--default-topics": {
        "action": "store_true",
        "help": "use the built-in phrases instead of search_topics",
    },
    "--videos": {"type": int, "default": VIDEOS_PER_TOPIC, "help": "videos per topic"},
    "--ids": {"help": "text list of video ids, instead of video_id_lines"},
    "--language": {"default": ENGLISH, "help": "language of the comments to keep"},
    "--detector": {
        "help": "folder of the learn-languages command, instead of model_weights"
    },
    "--cap": {"type": int, "default": COMMENTS_PER_VIDEO, "help": "comments per video"},
    "--merge": {
        "action": "store_true",
        "help": "merge by comment id instead of appending",
    },
    "--live": {
        "type": int,
        "metavar": "N",
        "help": "fetch from the site, at most N requests per feed",
    },
    "--allowance": {
        "type": int,
        "required": True,
        "help": "requests that this run may make",
    },
    "--pages": {
        "help": "pages saved by the fetch or file-pages command, instead of thread_pages"
    },
    "--recorded": {
        "action": "store_true",
        "help": "let thread_pages answer the requests instead of the site",
    },
    "--comments": {
        "help": "comment store, instead of stored_comments; a missing one is empty"
    },
    "--results": {
        "help": "results store, instead of stored_results; a missing one is empty"
    },
    "--comment-files": {
        "required": True,
        "help": "JSON file of comments, or a folder of them",
    },
    "--result-files": {"help": "JSON file of results, or a folder of them"},
    "--format": {
        "choices": FORMS,
        "default": ARRAY,
        "help": "one array per file, or JSON Lines as exported",
    },
    "--pretrained": {
        "help": "folder of four downloaded models, instead of model_weights"
    },
    "--learned": {
        "help": "folder of four models saved by the learn command, instead of model_weights"
    },
    "--batch-size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "texts per call of a downloaded model",
    },
    "--save-seconds": {
        "type": float,
        "default": SAVE_SECONDS,
        "help": "save the results about this often",
    },
    "--portion-rows": {"type": int, "help": "save after this many comments instead"},
    "--only-missing": {
        "action": "store_true",
        "help": "label only comments that have no result",
    },
    "--stage": {
        "choices": stages.STAGES,
        "action": "append",
        "help": "run only this stage; may be repeated",
    },
    "--json": {
        "action": "store_true",
        "help": "also save comments and results as JSON Lines",
    },
    "--every": {
        "help": "keep running with this interval, such as '1 minute', instead of catching up once"
    },
}

# Stream name -> (job, input tables, names of additional keyword arguments).
_STREAMS = {
    "labels": (labelling.label_incoming_comments, ["stored_comments"], ["labeller"]),
    "daily-sentiment": (
        labelling.aggregate_daily_sentiment,
        ["stored_comments"],
        ["labeller"],
    ),
    "scoring-delay": (
        labelling.match_model_outputs,
        ["stored_comments", "model_outputs"],
        [],
    ),
    "videos": (discovery.track_videos, ["search_pages"], []),
    "comments": (collection.upsert_threads, ["thread_pages"], ["detector", "language"]),
    "capped-comments": (collection.collect_capped, ["thread_pages"], ["rule"]),
    "labelled-comments": (
        collection.collect_capped,
        ["thread_pages"],
        ["rule", "labeller"],
    ),
    "languages": (monitors.monitor_languages, ["thread_pages"], ["detector"]),
    "fetch-health": (
        monitors.monitor_fetch_health,
        ["search_pages", "thread_pages"],
        [],
    ),
}


def _resolve_topics(data: Dataset, args: Namespace) -> tuple[DataFrame, str | None]:
    topics = (
        default_topics(data.spark)
        if args.default_topics
        else data.table("search_topics")
    )
    return topics, None if args.category == ALL_CATEGORIES else args.category


def _pages(data: Dataset, args: Namespace, feed: Feed) -> fetch.PageSource:
    return (
        data.texts(f"{feed.name}_pages")
        if args.live is None
        else LiveService(feed, args.live)
    )


def _get_store(data: Dataset, path: str | None, name: str) -> Table:
    return (
        data.store(name)
        if path is None
        else Table(data.spark, path, TABLE_SCHEMAS[name])
    )


def _get_stores(data: Dataset, args: Namespace) -> tuple[Table, Table]:
    return _get_store(data, args.comments, "stored_comments"), _get_store(
        data, args.results, "stored_results"
    )


def _lines(data: Dataset, args: Namespace) -> DataFrame:
    return (
        data.table("video_id_lines")
        if args.ids is None
        else read_id_lines(data.spark, args.ids)
    )


def _get_detector(data: Dataset, args: Namespace) -> LanguageDetector:
    if args.detector:
        return learn.load_detector(data.spark, args.detector)
    detector = data.detector()
    return detector if detector.model.labels else build_default_detector(data.spark)


def _build_collection_rule(data: Dataset, args: Namespace) -> CollectionRule:
    return CollectionRule(_get_detector(data, args), args.language, args.cap)


def _get_labeller(data: Dataset, args: Namespace) -> Labeller:
    if args.pretrained:
        return Labeller(
            data.emoji(), load_pretrained_models(args.pretrained, args.batch_size)
        )
    if args.learned:
        return Labeller(
            data.emoji(), learn.load_models(data.spark, args.learned, LABEL_TASKS)
        )
    return data.labeller()


def _files(data: Dataset, args: Namespace) -> DataFrame:
    files = read_json_folder(
        data.spark, args.comment_files, "comments", form=args.format
    )
    if args.result_files:
        files = files.union(
            read_json_folder(data.spark, args.result_files, "results", form=args.format)
        )
    return files


def _discover(data: Dataset, args: Namespace) -> None:
    """Discover video ids for the search topics."""
    topics, category = _resolve_topics(data, args)
    selected_topics = distinct_topics(topics, category)
    goal = fetch.DistinctVideosGoal(args.videos)
    pages = fetch.resolve_pages(
        selected_topics, _pages(data, args, SEARCH), goal, f"{args.output}/searches"
    )
    discover.discover_videos(topics, pages, args.output, category, args.videos)


def _fetch(data: Dataset, args: Namespace) -> None:
    """Fetch missing pages for the listed videos from the site."""
    service = LiveService(THREADS, args.allowance)
    collect.fetch_remaining(
        _lines(data, args), service, _build_collection_rule(data, args), args.output
    )


def _collect(data: Dataset, args: Namespace) -> None:
    """Collect comments for the listed videos."""
    lines = _lines(data, args)
    rule = _build_collection_rule(data, args)
    source = (
        PageTable(data.spark, args.pages, THREADS).banded()
        if args.pages
        else _pages(data, args, THREADS)
    )
    pages = fetch.resolve_pages(
        parse_video_ids(lines),
        source,
        fetch.CommentCapGoal(rule),
        f"{args.output}/threads",
    )
    store = _get_store(data, args.comments, "stored_comments")
    if args.merge:
        collect.merge_comments(lines, pages, store.read(), rule, args.output)
    else:
        collect.collect_comments(lines, pages, store, rule, args.output)


def _collect_next(data: Dataset, args: Namespace) -> None:
    """Collect and store comments for the listed videos within the request quota, resuming from the last run."""
    recorded = (
        RecordedService(THREADS, data.table("thread_pages")) if args.recorded else None
    )
    service = recorded or LiveService(THREADS, args.allowance)
    store = _get_store(data, args.comments, "stored_comments")
    instalments.collect_next(
        _lines(data, args),
        store,
        service,
        _build_collection_rule(data, args),
        args.allowance,
        args.output,
    )


def _partition_pages(data: Dataset, args: Namespace) -> None:
    """Append the recorded thread pages to a table partitioned by page range for faster reads during collection."""
    PageTable(data.spark, args.output, THREADS).append(data.table("thread_pages"))


def _prepare(data: Dataset, args: Namespace) -> None:
    """Detect the language of every fetched comment and replace emoji with names in target-language comments."""
    prepare.prepare_texts(
        data.table("thread_pages"),
        args.output,
        _get_detector(data, args),
        data.emoji(),
        args.language,
    )


def _label(data: Dataset, args: Namespace) -> None:
    """Predict the four labels for the stored comments."""
    comments, results = _get_stores(data, args)
    job = label.label_missing if args.only_missing else label.label_comments
    job(
        comments.read(),
        results,
        _get_labeller(data, args),
        args.output,
        CheckpointInterval(args.save_seconds, args.portion_rows),
    )


def _relabel(data: Dataset, args: Namespace) -> None:
    """Relabel stale results whose text has changed or whose labels do not match the models' labels."""
    store_dfs = (store.read() for store in _get_stores(data, args))
    interval = CheckpointInterval(args.save_seconds, args.portion_rows)
    relabel.relabel_stale(*store_dfs, _get_labeller(data, args), args.output, interval)


def _export_arrays(data: Dataset, args: Namespace) -> None:
    """Export each store as one indented JSON array, for single-machine runs."""
    comments, results = _get_stores(data, args)
    export_comment_array(comments.read(), f"{args.output}/comment_file")
    export_result_array(results.read(), f"{args.output}/result_file")


def _run(data: Dataset, args: Namespace) -> None:
    """Run the three-stage pipeline, resuming from the first incomplete stage."""
    topics, category = _resolve_topics(data, args)
    sources = _pages(data, args, SEARCH), _pages(data, args, THREADS)
    models = _build_collection_rule(data, args), _get_labeller(data, args)
    pipeline = stages.TopicsToLabelsPipeline(
        topics, *sources, *models, args.output, category, args.videos, args.json
    )
    pipeline.run(args.stage or stages.STAGES)


def _import_files(data: Dataset, args: Namespace) -> None:
    """Load JSON files into typed tables."""
    files = _files(data, args)
    imports.import_comment_files(files, args.output)
    if args.result_files:
        imports.import_result_files(files, data.classes(), args.output)


def _label_files(data: Dataset, args: Namespace) -> None:
    """Label comments from JSON files."""
    label.label_files(_files(data, args), _get_labeller(data, args), args.output)


def _restore(data: Dataset, args: Namespace) -> None:
    """Rebuild the labelled corpus from JSON comment and result files."""
    restore.restore_corpus(_files(data, args), data.emoji(), args.output)


def _train_language_detector(data: Dataset, args: Namespace) -> None:
    """Train and evaluate a language detector on the manually labelled samples."""
    learn.learn_languages(data.texts("language_samples"), args.output)


def _train_and_label(data: Dataset, args: Namespace) -> None:
    """Train four lightweight models on the stored results and backfill labels for unlabelled comments."""
    comments, results = _get_stores(data, args)
    learn.backfill_labels(
        comments.read(), results.read(), data.classes(), data.labeller(), args.output
    )


def _run_stream(data: Dataset, args: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive."""
    job, tables, arg_names = _STREAMS[args.name]
    factories = {
        "labeller": _get_labeller,
        "detector": _get_detector,
        "rule": _build_collection_rule,
        "language": lambda *_: args.language,
    }
    job_kwargs = {name: factories[name](data, args) for name in arg_names}
    job(
        *map(data.stream, tables), **job_kwargs, output=args.output, every=args.every
    ).wait()


def _run_query(data: Dataset, args: Namespace) -> None:
    """Save the result of a named query and show its first rows."""
    save(all_queries()[args.name](data.spark, data.folder), args.output).rows.show()


def build_parser() -> ArgumentParser:
    """Build the command-line argument parser."""
    parser = ArgumentParser("threadmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Dataset, Namespace], None], *options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(action=action)
        return subparser

    search_opts = ("--category", "--default-topics", "--videos")
    model_opts = ("--pretrained", "--learned", "--batch-size")
    filter_opts = ("--detector", "--language", "--cap")
    file_opts = ("--comment-files", "--result-files", "--format")
    store_opts = ("--comments", "--results")
    checkpoint_opts = ("--save-seconds", "--portion-rows")
    add_command("discover", _discover, *search_opts, "--live")
    add_command("fetch", _fetch, "--ids", *filter_opts, "--allowance")
    add_command(
        "collect",
        _collect,
        "--ids",
        "--pages",
        "--comments",
        *filter_opts,
        "--merge",
        "--live",
    )
    add_command(
        "collect-next",
        _collect_next,
        "--ids",
        "--comments",
        *filter_opts,
        "--allowance",
        "--recorded",
    )
    add_command("file-pages", _partition_pages)
    add_command("prepare", _prepare, "--detector", "--language")
    add_command(
        "label", _label, *store_opts, "--only-missing", *checkpoint_opts, *model_opts
    )
    add_command("relabel", _relabel, *store_opts, *checkpoint_opts, *model_opts)
    add_command("export-arrays", _export_arrays, *store_opts)
    add_command(
        "run",
        _run,
        "--stage",
        "--json",
        *search_opts,
        *filter_opts,
        "--live",
        *model_opts,
    )
    add_command("import-files", _import_files, *file_opts)
    add_command("label-files", _label_files, *file_opts, *model_opts)
    add_command("restore", _restore, *file_opts)
    add_command("learn-languages", _train_language_detector)
    add_command("learn", _train_and_label, *store_opts)
    add_command(
        "stream", _run_stream, "--every", *filter_opts, *model_opts
    ).add_argument("name", choices=_STREAMS)
    add_command("query", _run_query).add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("threadmill").setLevel(logging.INFO)
    try:
        args.action(Dataset(build_session(args.local), args.data), args)
    except fetch.IncompleteFetchError as error:
        raise SystemExit(
            f"{error}; run the same command again when the allowance is renewed"
        ) from None
