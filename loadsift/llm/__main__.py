"""Run one corpus operator with its production settings, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from loadsift.llm import queries
from loadsift.session import get_session

QUERIES = (
    queries.document_languages,
    queries.page_texts,
    queries.document_licenses,
    queries.exact_copies,
    queries.near_copies,
    queries.documents_without_repeats,
    queries.training_mix,
    queries.document_pieces,
    queries.chat_examples,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loadsift.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument("tables", help="the folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
