"""Run one corpus job over a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from minutebook.llm import jobs
from minutebook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="minutebook.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if inspect.getfullargspec(job).args == ["spark", "data_dir"]:
            command = commands.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            command.add_argument("data_dir", help="folder of the input tables")
            command.add_argument("output", help="a new folder for the result")
            for option, default in (job.__kwdefaults__ or {}).items():
                arg_type = str if default is None else type(default)
                command.add_argument(
                    f"--{option.replace('_', '-')}", type=arg_type, default=default
                )
            command.set_defaults(job=job)

    args = parser.parse_args(argv)
    options = {name: getattr(args, name) for name in args.job.__kwdefaults__ or {}}
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.job(spark, args.data_dir, **options).write.parquet(args.output)


if __name__ == "__main__":
    main()
