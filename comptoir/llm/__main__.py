"""Runs one corpus job and writes its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from comptoir.llm import jobs
from comptoir.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job."""
    functions = inspect.getmembers(jobs, inspect.isfunction)
    jobs_by_name = {
        name: job
        for name, job in functions
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(prog="comptoir.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder with the tables documents, labels and embeddings",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    options = parser.parse_args(argv)
    jobs_by_name[options.job](
        build_session(options.master), options.corpus
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
