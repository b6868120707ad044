"""Apply one corpus operator to a folder of tables and write its result as Parquet.

python -m bomcast.llm texts_without_repeats SOURCE TARGET
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from bomcast.llm import queries
from bomcast.session import build_session

COMMANDS = [
    queries.page_texts,
    queries.token_counts,
    queries.document_languages,
    queries.texts_without_repeats,
    queries.toxicity_scores,
    queries.near_copy_components,
    queries.reply_examples,
    queries.exact_copies,
    queries.benchmark_leaks,
    queries.sampled_encodings,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Fail without overwriting if the target already exists."""
    parser = argparse.ArgumentParser(
        "python -m bomcast.llm", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "source", help="a folder of Parquet tables, or catalog:DATABASE"
        )
        subparser.add_argument("target", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(args.query.__name__)
    args.query(spark, args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
