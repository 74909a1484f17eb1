"""Command-line interface: ``python -m signalyard list | describe JOB | run JOB INPUT``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from types import UnionType
from typing import Any

from signalyard.jobs import get_all_jobs
from signalyard.session import build_session


def _convert_value(value: Any, type_hint: Any) -> Any:
    """Convert a parsed JSON value to the type declared in a job's signature."""
    origin = typing.get_origin(type_hint)
    type_args = typing.get_args(type_hint)
    if value is None:
        return None
    if origin is UnionType:
        return _convert_value(value, type_args[0])
    if origin is Mapping:
        return {
            _convert_value(key, type_args[0]): _convert_value(item, type_args[1])
            for key, item in value.items()
        }
    if origin is Sequence:
        return [
            _convert_value(item, type_args[0])
            for item in (value if isinstance(value, list) else [value])
        ]
    if type_hint is datetime:
        timestamp = datetime.fromisoformat(value)
        return (
            timestamp.astimezone(timezone.utc)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=timezone.utc)
        )
    if type_hint is date:
        return date.fromisoformat(value)
    if dataclasses.is_dataclass(type_hint) or hasattr(type_hint, "_fields"):
        field_types = typing.get_type_hints(type_hint)
        return type_hint(
            **{
                name: _convert_value(item, field_types.get(name))
                for name, item in value.items()
            }
        )
    return type_hint(value) if type_hint in (int, str) else value


def parse_settings(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments for ``job``. Values may be JSON or plain text."""
    type_hints = typing.get_type_hints(job)
    settings = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in type_hints:
            raise SystemExit(f"{job.__name__} has no setting {name!r}")
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        settings[name] = _convert_value(value, type_hints[name])
    return settings


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_all_jobs()
    parser = argparse.ArgumentParser(prog="signalyard")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it is for")
    describe_parser = subparsers.add_parser(
        "describe", help="show a job's settings and what it writes"
    )
    run_parser = subparsers.add_parser(
        "run", help="run a job and show the start of its result"
    )
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "input",
        help="the folder of tables, or the files or database that the job starts from",
    )
    run_parser.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="such as out_dir=/lake/alerts"
    )
    run_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    job = jobs[args.job]
    if args.command == "describe":
        print(
            inspect.getdoc(job),
            "",
            *list(inspect.signature(job).parameters.values())[1:],
            sep="\n",
        )
        return
    settings = parse_settings(job, args.settings)
    result_df = job(build_session(args.job), args.input, **settings)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
