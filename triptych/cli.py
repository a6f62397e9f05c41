"""Command-line interface with one subcommand per job. Arguments are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from triptych.jobs import (
    answers,
    compaction,
    exports,
    graph,
    predictions,
    refresh,
    season,
    sketches,
)
from triptych.jobs.run_book import run_book
from triptych.plans.catalog import discover_queries
from triptych.session import build_session
from triptych.sources.csv_files import write_csv
from triptych.sources.storage import require_absent, save_table
from triptych.streaming.activity import follow_feed_activity
from triptych.streaming.answers import follow_lookups, follow_predictions
from triptych.streaming.ingest import ingest_feed, ingest_socket
from triptych.streaming.match_board import follow_match_board
from triptych.streaming.season import follow_feed
from triptych.streaming.sketches import follow_sketches

Job = Callable[..., object]


def save_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_path: str,
    *,
    csv: bool = False,
) -> None:
    """Run a predefined query on a directory of Parquet tables and write the result as Parquet or CSV with a header."""
    require_absent(spark, output_path)
    write = write_csv if csv else save_table
    write(discover_queries()[name](spark, data_dir), output_path)


COMMANDS: dict[str, Job] = {
    "count-recognition": sketches.count_recognition,
    "count-far-starts": sketches.count_far_starts,
    "average-strokes": sketches.average_strokes,
    "count-short-misses": sketches.count_short_misses,
    "quarantine-sketches": sketches.quarantine_sketches,
    "convert-sketches": sketches.convert_sketches,
    "type-stats": sketches.type_stats,
    "follow-sketches": follow_sketches,
    "build-adjacency": graph.build_adjacency,
    "update-ranks": graph.update_ranks,
    "rank-nodes": graph.rank_nodes,
    "refresh-ranks": graph.refresh_ranks,
    "ingest-archive": season.ingest_archive,
    "ingest-feed": ingest_feed,
    "ingest-socket": ingest_socket,
    "compact-ingest": compaction.compact_ingest,
    "compute-metrics": season.compute_metrics,
    "score-csv-files": season.score_csv_files,
    "cluster-players": season.cluster_players,
    "answer-requests": answers.answer_requests,
    "run-book": run_book,
    "split-feed": exports.split_feed,
    "export-timeline": exports.export_timeline,
    "export-profiles": exports.export_profiles,
    "unpack-profiles": exports.unpack_profiles,
    "publish-directory": exports.publish_directory,
    "store-archive": refresh.store_archive,
    "merge-feed": refresh.merge_feed,
    "fit-predictions": predictions.fit_predictions,
    "refresh-predictions": predictions.refresh_predictions,
    "follow-feed": follow_feed,
    "follow-match-board": follow_match_board,
    "follow-feed-activity": follow_feed_activity,
    "follow-lookups": follow_lookups,
    "follow-predictions": follow_predictions,
}


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    return {"type": date.fromisoformat if annotation is date else annotation}


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Job, **extra: dict[str, Any]
) -> None:
    """Add a job's positional parameters as required arguments and its keyword-only parameters as options."""
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        kwargs = _get_argparse_kwargs(parameter.annotation) | extra.get(
            parameter.name, {}
        )
        if parameter.kind is parameter.KEYWORD_ONLY:
            option = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )
        else:
            subparser.add_argument(parameter.name, **kwargs)


def _add_subcommand(
    subparsers: Any, name: str, job: Job, epilog: str | None = None
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job).replace("`", "")
    formatter = argparse.RawDescriptionHelpFormatter
    summary = description.splitlines()[0]
    return subparsers.add_parser(
        name,
        help=summary,
        description=description,
        epilog=epilog,
        formatter_class=formatter,
    )


def build_job_parser(
    program: str, jobs: Mapping[str, Job]
) -> tuple[argparse.ArgumentParser, Any]:
    """Build a parser with one subcommand per job. Also return the subparsers so callers can add more."""
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        _add_job_arguments(_add_subcommand(subparsers, name, job), job)
    return parser, subparsers


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser with one subcommand per job, plus ``query`` for the predefined queries."""
    parser, subparsers = build_job_parser("triptych", COMMANDS)
    queries = discover_queries()
    epilog = "queries:" + "".join(
        f"\n  {name}\n      {inspect.getdoc(query)}" for name, query in queries.items()
    )
    query_parser = _add_subcommand(subparsers, "query", save_query, epilog)
    _add_job_arguments(
        query_parser, save_query, name={"choices": queries, "metavar": "name"}
    )
    return parser


def run_job(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    """Run a job, awaiting termination if it is a streaming query. Invalid arguments fail before Spark starts."""
    arguments = vars(parser.parse_args(argv))
    app_name = f"{parser.prog} {arguments.pop('command')}"
    job = arguments.pop("job")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("triptych").setLevel(logging.INFO)
    try:
        result = job(build_session(app_name), **arguments)
    except (FileExistsError, FileNotFoundError) as exc:
        raise SystemExit(f"{app_name}: {exc}") from exc
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI."""
    run_job(build_parser(), argv)
