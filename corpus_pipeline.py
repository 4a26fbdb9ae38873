"""Convert a raw corpus to training tokens: filter toxic documents, deduplicate, mix sources, and encode.

Each stage takes a Spark session, the previous stage's output, and the directory containing
``documents.parquet`` and ``labels.parquet``. To run the full pipeline:

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelkit.llm import exact_dedup, piece_codec, queries, simhash, toxicity
from reelkit.session import build_session
from reelkit.sources.scratch import scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus in ``tables_dir`` and drop the documents it flags."""
    model = toxicity.fit_toxicity(
        queries.read_documents(spark, tables_dir),
        queries.read_labels(spark, tables_dir, "toxic"),
    )
    return toxicity.drop_toxic(docs, model)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping one row with the smallest id. Null text counts as empty."""
    return exact_dedup.drop_exact_duplicates(
        docs, queries.create_temp_digest_index(spark)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per SimHash near-duplicate group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Resample documents according to the default source mix. Documents without words are dropped."""
    return queries.build_default_mix(docs).documents(docs, with_schedule=False)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each row's text with its verified SentencePiece ids. Null or empty text produces no ids."""
    return piece_codec.encode_documents(
        docs, piece_codec.load_codec(queries.TOKENIZER)
    ).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared scratch directory.

    Extra columns pass through every stage, and an empty corpus produces an empty result.
    """
    docs = queries.read_documents(spark, tables_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into training tokens."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
