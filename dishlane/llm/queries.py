"""Queries that apply the corpus operators to the tables in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.llm.alignment import align_tokenizers
from dishlane.llm.centroids import cluster_vectors
from dishlane.llm.decontamination import find_leaks, is_contaminated
from dishlane.llm.html_text import extract_main_text
from dishlane.llm.kd_search import quantize, find_top_inner_products
from dishlane.llm.language import LanguageModel
from dishlane.llm.line_templates import drop_template_lines
from dishlane.llm.near_duplicates import near_duplicate_links
from dishlane.llm.packing import tokenize_and_chunk, pack_chunks
from dishlane.llm.quality import QualityModel
from dishlane.llm.simhash import simhash_components
from dishlane.llm.token_links import count_links, summarize_alignments
from dishlane.llm.toxicity import ToxicityModel
from dishlane.llm.url_rules import apply_url_rules
from dishlane.operators.frames import create_literal_table
from dishlane.runtime import materialize_as_parquet

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
MIN_GOOD_SCORE = 0.3
MIN_TOXIC_SCORE = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(
    tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE
) -> str:
    """Return the path to a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and report the dropped lines for each document.

    A long line is kept in the first document that contains it, so the corpus does not lose shared prose.
    """
    cleaned = drop_template_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        keep_first="long",
    )
    return cleaned.withColumn("n_dropped", F.size("dropped_lines"))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(tokenizer_dir)
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find the top 20 other embeddings by inner product after quantizing to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return find_top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20, skip_own_id=True
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels outside a 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    trusted = read_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    model = QualityModel.fit(trusted.select("doc_id"), docs)
    return _predict_from_scores(model.transform(docs), held_out, MIN_GOOD_SCORE)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the rule that matched."""
    rules = create_literal_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels outside a 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(
        ~held_out & F.isnotnull("toxic")
    )
    model = ToxicityModel.fit(docs, labels.select("doc_id", "toxic"))
    return _predict_from_scores(model.transform(docs), held_out, MIN_TOXIC_SCORE)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the matching items and positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with_leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return with_leaks.select("doc_id", is_contaminated().alias("contaminated"), "leaks")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, whether another member precedes it, and its link count."""
    return near_duplicate_links(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the language labels outside a 25% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    predicted = LanguageModel.fit(docs.filter(~held_out)).transform(docs)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming radius 3)."""
    components = simhash_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and summarize the corpus frequency of their links."""
    paths = resolve_tokenizer_path(tokenizer_dir), resolve_tokenizer_path(
        tokenizer_dir, PIECE_TOKENIZER_FILE
    )
    alignments = materialize_as_parquet(
        align_tokenizers(read_table(spark, data_dir, "documents"), *paths)
    )
    return summarize_alignments(alignments, count_links(alignments))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to 1/64 and assign them to 16 clusters using three iterations of exact k-means."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    clustering = cluster_vectors(vectors, dimensions=64, k=16, iterations=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    clusters = clustering.clusters.select(
        "cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )
    enriched = clustering.assignments.join(F.broadcast(clusters), "cluster")
    return enriched.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _predict_from_scores(
    scored: DataFrame, held_out: Column, min_score: float
) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
