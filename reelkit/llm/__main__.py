"""Run a predefined corpus query: ``python -m reelkit.llm NAME --tables FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelkit.llm import queries
from reelkit.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_scores,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.license_matches,
        queries.exact_duplicates,
        queries.simhash_groups,
        queries.source_mix,
        queries.token_counts,
        queries.encoded_documents,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="reelkit.llm", description="Run a ready-made corpus query."
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](spark or build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
