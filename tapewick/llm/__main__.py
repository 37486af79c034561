"""Run one corpus query on a data directory and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tapewick.llm.queries import QUERIES
from tapewick.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="python -m tapewick.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="the folder with the tables, each as <name>.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    options = parser.parse_args(argv)
    queries_by_name[options.query](
        build_session(f"tapewick {options.query}"), options.data_dir
    ).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
