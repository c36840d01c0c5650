"""Build a filtered, deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes (spark, docs, sf_dir). All but the last return `DOCUMENT_COLUMNS` and ignore any
other column. Every stage returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py FOLDER_OF_TABLES NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shelfledger.llm import queries
from shelfledger.llm.line_dedup import drop_repeated_lines
from shelfledger.llm.mixing import mix_sources
from shelfledger.llm.near_dedup import drop_near_duplicates
from shelfledger.llm.quality import evaluate_quality
from shelfledger.llm.vocabulary import resolve_tokenizer_path
from shelfledger.session import build_session
from shelfledger.storage.scratch import materialize, own_scratch, staging

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules. Drops null and empty texts but keeps duplicates."""
    evaluated = evaluate_quality(
        docs, resolve_tokenizer_path(queries.FERTILITY_VOCABULARY)
    )
    return evaluated.filter("kept").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents and recompute `n_chars`, keeping every row.

    A text that is null or has all of its lines removed becomes an empty string.
    """
    updated_columns = {
        "text": col("kept_text"),
        "n_chars": length("kept_text").cast("long"),
    }
    deduplicated = drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    return deduplicated.withColumns(updated_columns).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """One row of each class of near duplicates. Repeated rows, and all empty texts, are a class."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source weights, up to three copies each. Drops empty documents."""
    mix = mix_sources(docs.select(*DOCUMENT_COLUMNS), queries.rotating_weights)
    return mix.rows().select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids with round-trip digests. Null texts yield no tokens."""
    return queries.compute_round_trip_digests(docs).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materializing each result in shared scratch storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_transform) = STAGES
    with staging(spark) as stage:
        for _, transform in upstream_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line and clean up its scratch files."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenised corpus")
    args, spark = parser.parse_args(), build_session()
    with own_scratch(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
