"""Queries that run each operator, given a Spark session and a directory of corpus tables.

Vocabularies are loaded from TOKENIZER_DIR. Queries that can be expressed in plain SQL are followed
by an equivalent DuckDB query, which expects views named after the tables.
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, crc32, sha2

from shelfledger.llm import bpe
from shelfledger.llm.batches import create_local_df
from shelfledger.llm.line_dedup import drop_repeated_lines
from shelfledger.llm.main_text import extract_main_text, fit_feature_weights
from shelfledger.llm.mixing import Source, Weights, mix_sources, word_count
from shelfledger.llm.near_dedup import cluster_near_duplicates
from shelfledger.llm.quality import evaluate_quality
from shelfledger.llm.token_counts import count_tokens
from shelfledger.llm.toxicity import get_positive_examples, fit_toxicity, score_toxicity
from shelfledger.llm.url_filter import apply_url_rules
from shelfledger.llm.vocabulary import resolve_tokenizer_path
from shelfledger.storage.files import Folder
from shelfledger.storage.scratch import materialize

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "word_bpe_49k.json"
FERTILITY_VOCABULARY = "piece_bpe_32k.model"

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

SMALL_TABLE_BYTES = 64 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet`, repartitioning a single small file to avoid running as one task."""
    path = f"{data_dir.rstrip('/')}/{table_name}.parquet"
    df = spark.read.parquet(path)
    if len(df.inputFiles()) == 1 and Folder(spark, path).size() < SMALL_TABLE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed a 512-token context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_VOCABULARY), limit=512
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "n_whole_tokens"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page's URL. URLs that match no rule are allowed."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(pages, rules).drop("url")


_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS_SQL = f"""
WITH rules (host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` labels.

    The remaining labels provide the positive examples and the class prior. All documents are used
    as unlabelled data. A document with a null ID has no label and is not held out.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    fold = crc32(col("doc_id").cast("string")) % 5
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(fold != 0)
    prior = train_labels.agg(avg("toxic")).first()[0] or 0.0
    positives = get_positive_examples(docs, train_labels.filter("toxic = 1"))
    scored_df = score_toxicity(docs, fit_toxicity(positives, docs, prior))
    return scored_df.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "score", "predicted"
    )


def rotating_weights(sources: list[Source]) -> Weights:
    """Assign the weights 1, 2, 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling results for a corpus-sized mix using `rotating_weights`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("words"))
    )
    mix = mix_sources(
        sizes_df, rotating_weights, size=col("words"), key=("doc_id", "words")
    )
    targets_df = broadcast(mix.sources.withColumnRenamed("source", "target_source"))
    joined_df = mix.documents.join(
        targets_df, col("source").eqNullSafe(col("target_source"))
    )
    return joined_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def compute_round_trip_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode documents, adding SHA-256 digests of the token IDs and decoded text."""
    path = resolve_tokenizer_path(ENCODING_VOCABULARY)
    digest_cols = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return bpe.encode(docs, path, with_decoded=True).withColumns(digest_cols)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    digests_df = compute_round_trip_digests(
        read_corpus_table(spark, data_dir, "documents")
    )
    return digests_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and token metrics, and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return evaluate_quality(docs, resolve_tokenizer_path(FERTILITY_VOCABULARY)).drop(
        "text", "lang"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, returning per-document line counts and a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(doc_id, -9223372036854775808) AS id,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents),
lines AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        {_LOWER}) AS key
    FROM (SELECT row_no, doc_id, id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM texts)),
frequent AS (
    SELECT key, max(id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (id != keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no)
        FILTER (keeper IS NULL OR id = keeper), '')) AS kept_sha256
FROM lines LEFT JOIN frequent USING (key)
GROUP BY row_no, doc_id
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a block classifier fitted on the same pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_feature_weights(pages))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates, which is named by its lowest id."""
    clusters_df = cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters_df.select("doc_id", "class_id")
