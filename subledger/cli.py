"""Command-line interface: ``python -m subledger JOB DATA_DIR [options]``. Options map to a job's keyword arguments."""

import argparse
import inspect
import json
import logging
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from subledger.jobs import Job, all_jobs, get_job_summary
from subledger.session import build_session
from subledger.settings import DEFAULTS


def _parse_timestamp(text: str) -> datetime:
    if text == "now":
        return datetime.now(UTC)
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _unwrap_optional(hint: Any) -> Any:
    return (
        next(arg for arg in get_args(hint) if arg is not NoneType)
        if isinstance(hint, UnionType)
        else hint
    )


def _record(cls: type, text: str) -> Any:
    """Deserialize a dataclass instance from a JSON object containing a subset of its fields."""
    datetime_fields = {
        field.name for field in fields(cls) if _unwrap_optional(field.type) is datetime
    }
    return cls(
        **{
            name: _parse_timestamp(value) if name in datetime_fields else value
            for name, value in json.loads(text).items()
        }
    )


def _get_option_types(job: Job) -> dict[str, Any]:
    option_types = {}
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.kind is parameter.VAR_KEYWORD:
            option_types |= get_type_hints(get_args(parameter.annotation)[0])
        else:
            option_types[parameter.name] = _unwrap_optional(parameter.annotation)
    return option_types


def _get_argparse_kwargs(hint: Any) -> dict[str, Any]:
    if hint is bool:
        return {"action": "store_true"}
    if hint in (int, float, str):
        return {"type": hint}
    if hint is datetime:
        return {"type": _parse_timestamp, "metavar": "TIME"}
    if get_origin(hint) is tuple:
        return {"type": get_args(hint)[0], "nargs": "+"}
    if is_dataclass(hint):
        names = ", ".join(field.name for field in fields(hint))
        return {
            "type": lambda text: _record(hint, text),
            "metavar": "JSON",
            "help": f"an object with any of {names}",
        }
    return {"type": json.loads, "metavar": "JSON"}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="subledger", description="Run one of the shop's data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        subparser = subparsers.add_parser(
            name, help=get_job_summary(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "data_dir",
            help="a folder of tables, or the output folder of an earlier job",
        )
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="write the result here as Parquet instead of showing it",
        )
        option_types = _get_option_types(job)
        if "settings" in option_types:
            subparser.add_argument(
                "--as-of",
                type=_parse_timestamp,
                metavar="TIME",
                help="an ISO 8601 time, or 'now'",
            )
        for option, hint in option_types.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_get_argparse_kwargs(hint),
            )
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    options = dict(vars(args))
    job_name = options.pop("job")
    data_dir = options.pop("data_dir")
    save_dir = options.pop("save")
    if as_of := options.pop("as_of", None):
        options["settings"] = replace(options.get("settings", DEFAULTS), as_of=as_of)
    result = all_jobs()[job_name](spark, data_dir, **options)
    if save_dir:
        result.write.parquet(save_dir)
    else:
        result.show(truncate=60)


def main() -> None:
    args = build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("subledger").setLevel(logging.INFO)
    with build_session(f"subledger {args.job}") as spark:
        run_command(spark, args)
