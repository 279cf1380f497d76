"""Apply one corpus operator to the whole tables of a folder."""

import argparse
from collections.abc import Sequence

from curbledger.cli import add_query_arguments, discover_queries, run_query
from curbledger.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    choices = discover_queries([queries])
    parser = argparse.ArgumentParser(
        description=__doc__, epilog=f"Names: {', '.join(choices)}"
    )
    add_query_arguments(parser, choices)
    run_query(parser.parse_args(argv))


if __name__ == "__main__":
    main()
