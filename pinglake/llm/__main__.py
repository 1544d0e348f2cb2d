"""Run a corpus job on a data folder, and show or save its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pinglake.llm.jobs import JOBS
from pinglake.session import build_session
from pinglake.sources.lakes import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = ArgumentParser(prog="python -m pinglake.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("folder", help="the data folder")
    parser.add_argument("--save", metavar="PATH", help="write all rows to a new folder")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    result_df = jobs_by_name[args.job](spark, args.folder)
    if args.save:
        write_parquet(result_df, args.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
