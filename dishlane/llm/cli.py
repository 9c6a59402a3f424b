"""CLI for the corpus operators. ``python -m dishlane.llm <query> ...`` runs a query and prints its output directory."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dishlane.llm import queries
from dishlane.runtime import build_session
from dishlane.sources import versions

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        queries.url_verdicts,
        queries.page_main_text,
        queries.document_languages,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.template_line_dedup,
        queries.near_duplicates,
        queries.simhash_duplicates,
        queries.benchmark_leaks,
        queries.sequence_packing,
        queries.tokenizer_alignment,
        queries.exact_vector_search,
        queries.embedding_clusters,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_folder_parser(
        "Apply one corpus operator to a folder of Parquet tables."
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    args = parser.parse_args(argv)
    print(publish_result(args.name, QUERIES[args.name], args.data_dir, args.output))


def build_folder_parser(description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=description)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents.parquet and the other tables",
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets a new version of the result"
    )
    return parser


def publish_result(name: str, query: Query, data_dir: str, output_dir: str) -> str:
    """Write the query result as a new Parquet version under ``output_dir`` and return that version's path."""
    spark = SparkSession.getActiveSession() or build_session(f"dishlane {name}")
    with versions.publish(spark, output_dir, query=name, source=data_dir) as path:
        query(spark, data_dir).write.parquet(path)
    return path
