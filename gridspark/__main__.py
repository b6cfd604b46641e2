"""Run a registered job: `python -m gridspark JOB DATA_DIR [--output FOLDER]`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from gridspark.plans.registry import all_jobs
from gridspark.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = all_jobs()
    summaries = (
        f"  {name:28}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="gridspark",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the Parquet tables"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    parser.add_argument("--cores", type=int, help="run locally on this many threads")
    args = parser.parse_args(argv)

    result_df = jobs[args.job](build_session(args.cores), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
