"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from moodwire.catalog import REPORT_JOBS
from moodwire.functions.periods import Period
from moodwire.models.market import tone_before_returns
from moodwire.plans.ingestion.load import import_table, reload_mentions, run_ingestion
from moodwire.plans.ingestion.resume import load_new_files
from moodwire.plans.serving.workflow import run_workflow
from moodwire.plans.themes.monthly import stored_theme_reach
from moodwire.session import build_session
from moodwire.sources.archive import archive_files
from moodwire.sources.tables import CSV_OPTIONS
from moodwire.streaming.follow import follow_feeds

COMMANDS = (
    run_workflow,
    run_ingestion,
    load_new_files,
    follow_feeds,
    archive_files,
    import_table,
    reload_mentions,
    *REPORT_JOBS,
    stored_theme_reach,
    tone_before_returns,
)
ARGUMENT_PARSERS = {date: date.fromisoformat, Period: Period.parse}
SAVE_OPTIONS = {"parquet": {}, "json": {}, "csv": {"header": "true", **CSV_OPTIONS}}


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict[str, object]:
    """Build ``add_argument`` kwargs from a parameter's type annotation and default."""
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        return {"action": "store_true"}
    kwargs: dict[str, object] = {}
    if typing.get_origin(param_type) is Sequence:
        param_type, kwargs["nargs"] = typing.get_args(param_type)[0], "+"
    kwargs["type"] = ARGUMENT_PARSERS.get(param_type, param_type)
    if param_type is Period:
        return {
            **kwargs,
            "default": parameter.default,
            "metavar": "FIRST_DAY..LAST_DAY",
        }
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def build_parser(jobs: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    common = parent_parser.add_argument_group("options of every command")
    common.add_argument(
        "--save", metavar="PATH", help="write the result instead of showing it"
    )
    common.add_argument(
        "--format", choices=SAVE_OPTIONS, default="parquet", help="used by --save"
    )
    common.add_argument(
        "--conf",
        type=_setting,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser = argparse.ArgumentParser(
        prog="moodwire", description="News tone analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            parents=[parent_parser],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=job)
        for parameter in _get_job_parameters(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argparse_kwargs(parameter),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable] = COMMANDS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("moodwire").setLevel(logging.INFO)
    job = args.command
    spark = build_session(f"moodwire {job.__name__}", dict(args.conf or ()))
    result = job(
        spark, **{p.name: getattr(args, p.name) for p in _get_job_parameters(job)}
    )
    if isinstance(result, DataFrame) and args.save:
        result.write.save(args.save, args.format, **SAVE_OPTIONS[args.format])
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result is not None:
        print(result)
