"""Run a job from the command line: ``python -m matinee JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from matinee.plans import jobs
from matinee.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in sorted(jobs().items())
    )
    parser = argparse.ArgumentParser(
        "matinee",
        description="Run one of the chain's jobs and show the first rows of its result.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=sorted(jobs()), metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--output-dir", help="where the job keeps its tables and models"
    )
    parser.add_argument(
        "--today",
        type=date.fromisoformat,
        help="the day to report on; by default the current date",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = jobs()[args.job]
    job_kwargs = {}
    for name in ("output_dir", "today"):
        if name in inspect.signature(job).parameters:
            job_kwargs[name] = getattr(args, name)
        elif getattr(args, name):
            parser.error(f"{args.job} does not take --{name.replace('_', '-')}")
    spark = SparkSession.getActiveSession() or build_session()
    result = job(spark, args.data_dir, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(truncate=60)


if __name__ == "__main__":
    main()
