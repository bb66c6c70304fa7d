"""CLI for corpus jobs: ``python -m shelfcast.llm JOB FOLDER OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from shelfcast.llm import queries
from shelfcast.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its rows as Parquet."""
    jobs = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="shelfcast.llm",
        description="Run a corpus job on Spark.",
        epilog=f"jobs:\n{jobs}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "folder", metavar="FOLDER", help="holds the tables, as <name>.parquet"
    )
    parser.add_argument(
        "output", metavar="OUTPUT", help="gets the new folder rows, and any files"
    )
    parser.add_argument(
        "--earlier", metavar="MANIFEST", help="a saved manifest to append to"
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    if args.earlier and "earlier" not in parameters:
        parser.error(f"{args.job} does not take --earlier")
    path_options = {"output": f"{args.output}/files", "earlier": args.earlier}
    job_kwargs = {
        name: path for name, path in path_options.items() if name in parameters
    }
    job(build_session(), args.folder, **job_kwargs).write.parquet(f"{args.output}/rows")


if __name__ == "__main__":
    main()
