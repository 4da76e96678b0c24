"""CLI: ``reelforge JOB DATA_DIR [options]``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Any, get_args, get_origin, get_type_hints

from reelforge.jobs import TOPICS, Job
from reelforge.session import build_session
from reelforge.sources import files

Topics = Mapping[str, Sequence[Job]]

# Job parameters for which no CLI option is generated.
_NON_CLI_PARAMS = ("spark", "data_dir", "lookup")

# These options are required because a wrong default could cause data loss.
_REQUIRED_OPTION_HELP = {
    "output_dir": "where to save; may be data_dir",
    "since": "the first day of the ratings to treat as new",
}


def _get_job_description(job: Job) -> str:
    return inspect.getdoc(job).replace("``", "'")


def _index_jobs_by_name(topics: Topics) -> dict[str, Job]:
    return {job.__name__: job for jobs in topics.values() for job in jobs}


def _format_job_list(topics: Topics) -> str:
    lines = []
    for topic, jobs in topics.items():
        lines += ["", f"{topic}:"]
        lines += [
            f"  {job.__name__:26}{_get_job_description(job).splitlines()[0]}"
            for job in jobs
        ]
    return "\n".join(lines)


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    arg_type = next(iter(get_args(annotation)), annotation)
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if arg_type is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {
        "type": arg_type,
        "nargs": "+" if get_origin(annotation) is Sequence else None,
    }


def _add_options(parser: argparse.ArgumentParser, job: Job, today: date) -> None:
    parser.add_argument("data_dir", help="the folder of the input tables")
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        flag = "--" + name.replace("_", "-")
        if name in _NON_CLI_PARAMS:
            continue
        if name in _REQUIRED_OPTION_HELP:
            parser.add_argument(
                flag,
                required=True,
                help=_REQUIRED_OPTION_HELP[name],
                **_get_argument_kwargs(type_hints[name]),
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(name, **_get_argument_kwargs(type_hints[name]))
        else:
            default = today if name == "run_date" else parameter.default
            parser.add_argument(
                flag,
                default=default,
                help=f"default: {default}",
                **_get_argument_kwargs(type_hints[name]),
            )
    parser.add_argument(
        "--result", help="a new folder to write all result rows to, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print; default: 20"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )


def build_parser(today: date, topics: Topics = TOPICS) -> argparse.ArgumentParser:
    raw_formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "reelforge", epilog=_format_job_list(topics), formatter_class=raw_formatter
    )
    subparsers = parser.add_subparsers(
        dest="job",
        required=True,
        metavar="JOB",
        help="a job below; JOB --help has its options",
    )
    for name, job in _index_jobs_by_name(topics).items():
        subparser = subparsers.add_parser(
            name, description=_get_job_description(job), formatter_class=raw_formatter
        )
        _add_options(subparser, job, today)
    return parser


def main(argv: Sequence[str] | None = None, topics: Topics = TOPICS) -> None:
    parser = build_parser(datetime.now(UTC).date(), topics)
    options = vars(parser.parse_args(argv))
    job_name, master, result_dir, show_limit = map(
        options.pop, ("job", "master", "result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelforge").setLevel(logging.INFO)

    spark = build_session(master)
    if result_dir is not None and files.exists(spark, result_dir):
        parser.exit(
            1,
            f"{job_name}: {result_dir} exists already; --result needs a new folder.\n",
        )
    try:
        result_df = _index_jobs_by_name(topics)[job_name](spark, **options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{job_name}: {error}\n")
    if result_dir is not None:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    result_df.show(show_limit, truncate=40)
