"""Run one corpus job on a folder of tables, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martforge.llm import queries
from martforge.session import create_session

JOBS = {
    name: job
    for name, job in vars(queries).items()
    if inspect.getmodule(job) is queries
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = ArgumentParser(prog="python -m martforge.llm", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        command = commands.add_parser(name, help=inspect.getdoc(job).splitlines()[0])
        command.add_argument(
            "data_dir", help="the folder with the tables, as <name>.parquet"
        )
        command.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
