"""Run a job from the command line: ``python -m reelwright JOB --source-dir FOLDER [options]``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from reelwright.clock import parse_time
from reelwright.jobs import discover_jobs
from reelwright.session import build_session

OPTION_TYPES = {
    int: int,
    float: float,
    datetime: parse_time,
    datetime | None: parse_time,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="reelwright", description="Audience analytics for a video service."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source-dir",
            required=True,
            help="the folder that holds the source tables",
        )
        subparser.add_argument(
            "--result-dir",
            help="a new folder for the result as Parquet; without it, rows are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation is bool:
                type_kwargs = {"action": argparse.BooleanOptionalAction}
            else:
                type_kwargs = {"type": OPTION_TYPES.get(parameter.annotation, str)}
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.name == "as_of":
                # Required because a fixed default time would give every scheduled run the same run id.
                subparser.add_argument(
                    flag,
                    required=True,
                    help="the time of the run, in ISO 8601",
                    **type_kwargs,
                )
            else:
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **type_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
