"""Run a predefined corpus query: ``python -m roadflow.llm QUERY DATA OUT``."""

import argparse

from roadflow.llm import queries
from roadflow.session import build_session

_QUERIES = (
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.repeated_substrings,
    queries.near_duplicate_groups,
    queries.near_document_fingerprints,
    queries.personal_data,
    queries.leaked_secrets,
    queries.formatted_conversations,
    queries.curriculum_mix,
    queries.packed_sequences,
)


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="roadflow.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data", help="folder with the text tables")
        subparser.add_argument("out", help="new Parquet folder for the result")
    args = parser.parse_args()
    args.query(build_session(args.query.__name__), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
