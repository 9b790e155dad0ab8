"""Run one job: ``python -m cartwright JOB --input DIR --output DIR``, or through spark-submit."""

import argparse
import inspect
from datetime import date

from pyspark.sql import SparkSession

from cartwright.jobs import JOBS
from cartwright.session import build_session
from cartwright.sources.folders import job_folder, replace_folder
from cartwright.sources.scratch import discard_materialized, own_intermediates


def dates(text: str) -> list[date]:
    """Parse a comma-separated list of ISO dates."""
    return [date.fromisoformat(day) for day in text.split(",")]


# Optional job parameters, mapped to their command-line parser and help text.
OPTIONS = {
    "batches": (int, "number of batches to cut the newly received rows into"),
    "deliveries": (int, "number of batches to replay the newly received rows in"),
    "max_batch_bytes": (int, "most bytes of a feed's files that one batch may take"),
    "backfill": (
        dates,
        "first days of the months to rebuild, as YYYY-MM-DD with commas between",
    ),
    "kept_versions": (int, "number of newest versions that do not expire"),
    "cutoff": (
        date.fromisoformat,
        "first day that the model may not learn from, as YYYY-MM-DD",
    ),
    "last_month": (
        date.fromisoformat,
        "any day of the last month to close, as YYYY-MM-DD",
    ),
    "baseline_dir": (str, "folder that holds the baseline, or is to hold it"),
    "secret": (str, "key of the pseudonyms; it is safer in CARTWRIGHT_RELEASE_SECRET"),
    "seed": (str, "any text; another one draws another sample"),
    "table": (str, "name of the input table"),
}


def parse_arguments(argv: list[str] | None = None) -> argparse.Namespace:
    """Parse the job name, input and output paths, and job-specific options."""
    parser = argparse.ArgumentParser(
        prog="cartwright", description="Run one of the shop's jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder that belongs to this job"
        )
        for option in OPTIONS.keys() & inspect.signature(job).parameters:
            arg_type, help_text = OPTIONS[option]
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=arg_type, default=argparse.SUPPRESS, help=help_text
            )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job and write the returned DataFrame to ``result`` in its output directory."""
    job = JOBS[args.job]
    output_dir = job_folder(spark, args.job, args.output)
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    with own_intermediates(spark):
        replace_folder(job(spark, args.input, **options), f"{output_dir}/result")


def main() -> None:
    """Run the command-line interface."""
    args = parse_arguments()
    with build_session(f"cartwright {args.job}") as spark:
        try:
            run(spark, args)
        finally:
            discard_materialized(spark)


if __name__ == "__main__":
    main()
