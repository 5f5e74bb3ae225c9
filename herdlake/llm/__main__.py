"""Command-line entry point: ``python -m herdlake.llm NAME INPUT_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from herdlake.llm import queries
from herdlake.session import build_session, fallback_settings, partition_settings
from herdlake.sources import files
from herdlake.sources.outputs import DatasetFolder
from herdlake.sources.workspace import stage

COMMANDS = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.exact_copies,
        queries.near_copy_classes,
        queries.repeated_passages,
        queries.secret_findings,
        queries.dropout_segmentations,
        queries.stored_tokens,
        queries.packed_pieces,
        queries.document_shards,
        queries.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "herdlake.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "input_dir", help="a folder of documents, labels or embeddings"
        )
        subparser.add_argument(
            "output_dir", help="the folder in which to publish the result"
        )
    args = parser.parse_args(argv)

    spark = build_session(f"herdlake {args.name}")
    output = DatasetFolder(spark, args.output_dir)
    settings = partition_settings(spark, files.total_bytes(spark, args.input_dir))
    with fallback_settings(spark, settings), output.publish() as version_dir:
        query = COMMANDS[args.name]
        if query is queries.stored_tokens:
            query = partial(query, store_dir=files.child(version_dir, "tokens"))
        stage(query(spark, args.input_dir), version_dir, args.name)
    output.read(args.name).show(truncate=40)


if __name__ == "__main__":
    main()
