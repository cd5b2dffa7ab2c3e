"""Run a corpus job on a directory of Parquet tables: ``python -m reelsync.llm JOB DATA_DIR [--result FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from reelsync.llm import jobs
from reelsync.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(jobs, inspect.isfunction)
    jobs_by_name = {
        name: job
        for name, job in functions
        if job.__module__ == jobs.__name__ and not name.startswith("_")
    }
    jobs_help = "\n".join(
        f"  {name:<23}{inspect.getdoc(job)}" for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        prog="reelsync.llm",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--result",
        help="a new folder for the result as Parquet, instead of showing its first rows",
    )
    args = parser.parse_args(argv)
    result_df = jobs_by_name[args.job](build_session(args.master), args.data_dir)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
