"""CLI for the text operators: `python -m starlens.llm <job> <tables> <output>`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from starlens.llm import queries
from starlens.session import build_session

JOBS = (
    queries.url_verdicts,
    queries.page_texts,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.simhash_groups,
    queries.repeated_bytes,
    queries.benchmark_contamination,
    queries.pseudonymised_documents,
    queries.document_tokens,
    queries.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="starlens.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("tables", help="a folder of <table>.parquet")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    args.job(build_session(args.job.__name__), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
