"""Command-line entry point: run a job on a data directory and publish its result."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rarecast import plans, streaming
from rarecast.session import build_session
from rarecast.settings import Settings
from rarecast.sources.outputs import publish

log = logging.getLogger("rarecast")

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="rarecast",
        description="Clean, profile and model patient cohorts with a rare binary outcome.",
        epilog="jobs:\n" + "\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the input tables"
    )
    parser.add_argument("out_dir", metavar="OUT_DIR", help="the folder to write to")
    parser.add_argument(
        "--settings", metavar="FILE", help="a TOML file that overrides defaults"
    )
    parser.add_argument(
        "--saved", metavar="PATH", help="an earlier run's model or stage to use"
    )
    return parser


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    out_dir: str,
    settings: Settings | None = None,
    saved_path: str | None = None,
) -> DataFrame:
    """Run a job by name and publish its result under ``out_dir``/results."""
    options = {"settings": settings, "out_dir": out_dir, "saved": saved_path}
    job_params = inspect.signature(JOBS[name]).parameters
    if saved_path and "saved" not in job_params:
        raise ValueError(f"{name} does not start from a saved model or stage")
    result = JOBS[name](
        spark, data_dir, **{k: v for k, v in options.items() if v and k in job_params}
    )
    return publish(result, f"{out_dir}/results/{name}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit status: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        settings = Settings.from_file(args.settings) if args.settings else None
        dirs = args.data_dir, args.out_dir
        result = run_job(build_session(), args.job, *dirs, settings, args.saved)
    except Exception:
        log.exception("%s failed", args.job)
        return 1
    result.show(truncate=40)
    return 0


if __name__ == "__main__":
    sys.exit(main())
