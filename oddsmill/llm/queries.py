"""Jobs that run each operator on a corpus directory and return a compact, auditable result.

A corpus directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages``
and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.llm.capture_index import build_capture_index
from oddsmill.llm.clustering import cluster_vectors
from oddsmill.llm.decontamination import find_contamination
from oddsmill.llm.documents import read_table
from oddsmill.llm.hard_negatives import mine_hard_negatives
from oddsmill.llm.jaccard_join import near_duplicate_groups
from oddsmill.llm.language import identify_languages, train_language_model
from oddsmill.llm.line_dedup import clean_lines
from oddsmill.llm.packing import split_into_pieces, assign_pieces_to_sequences
from oddsmill.llm.permutation_index import find_nearest_neighbours
from oddsmill.llm.quality import assess_quality
from oddsmill.llm.secret_scan import SECRET_PATTERNS, find_secrets
from oddsmill.llm.token_files import read_token_files, write_token_files
from oddsmill.llm.tokens import load_vocabulary
from oddsmill.llm.toxicity import score_toxicity, train_toxicity_model
from oddsmill.llm.warc import read_archives, resolve_revisits, write_archives

PACKING_VOCABULARY = "word_bpe_49k.json"
FILE_VOCABULARY = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3


def held_out() -> Column:
    """Flag documents in the 25% holdout set, which no model is trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on the training split and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "spans")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed sequences of 2048 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Assign document pieces to sequences, with a token id checksum and, if `with_ids`, the ids."""
    pieces = split_into_pieces(
        docs, load_vocabulary(docs.sparkSession, PACKING_VOCABULARY, tokenizer_dir)
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return assign_pieces_to_sequences(
        checksummed if with_ids else checksummed.drop("ids")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every document with each benchmark item that it contains."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality filter."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessments = assess_quality(read_table(spark, data_dir, "documents"))
    return assessments.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of pattern matches."""
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read them back, replacing token ids with a checksum."""
    vocabulary = load_vocabulary(spark, FILE_VOCABULARY, tokenizer_dir)
    token_dir = write_token_files(
        read_table(spark, data_dir, "documents"), vocabulary, output_dir
    )
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates at Jaccard similarity 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, similarity=0.85
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of the training split and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out()))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(), "score", predicted)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its cleaned text."""
    cleaned = clean_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and return each page's entry in the merged capture index."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = write_archives(pages, F.lit(DEFAULT_RUN_TIME), output_dir)
    index = resolve_revisits(
        build_capture_index(read_archives(spark, archive_dir, payloads=False))
    )
    record_cols = "payload_bytes", "payload_digest", "record_type", "refers_to"
    return index.select("page_id", *record_cols, "url_key", "visit", "part", "position")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 20
) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each row whose id is divisible by `every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % every == 0), embeddings
    )


def embedding_triplets(
    spark: SparkSession, data_dir: str, every: int = 100
) -> DataFrame:
    """Mine positives and their hard negatives for each row whose id is divisible by `every`."""
    return build_training_triplets(read_table(spark, data_dir, "embeddings"), every)


def build_training_triplets(embeddings: DataFrame, every: int = 100) -> DataFrame:
    """Build the `embedding_triplets` output from a DataFrame of labelled embeddings."""
    return mine_hard_negatives(
        embeddings.filter(F.col("vec_id") % every == 0), embeddings
    )


def embedding_clusters(
    spark: SparkSession, data_dir: str, dimensions: int = 64, seed: int = 2
) -> DataFrame:
    """Assign vectors to 40 clusters over five iterations, with inertias and centroid digests."""
    embeddings = read_table(spark, data_dir, "embeddings")
    assignments, clusters = cluster_vectors(embeddings, dimensions, seed=seed)
    # With one row for each of the 40 clusters, the global window and the broadcast are cheap.
    cluster_stats = clusters.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        "sum(inertia) OVER () AS inertia",
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    joined = assignments.join(F.broadcast(cluster_stats), "cluster")
    return joined.select(*assignments.columns, *cluster_stats.columns[1:])


JOBS = {
    job.__name__: job
    for job in (
        document_languages,
        document_quality,
        document_toxicity,
        document_secrets,
        deduplicated_lines,
        near_duplicate_components,
        benchmark_overlaps,
        packed_pieces,
        token_file_contents,
        archived_pages,
        embedding_neighbours,
        embedding_triplets,
        embedding_clusters,
    )
}
