"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written to the shared
checkpoint directory and read back, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.llm.decontamination import drop_contaminated
from oddsmill.llm.documents import read_table
from oddsmill.llm.jaccard_join import drop_near_duplicates
from oddsmill.llm.line_dedup import drop_repeated_lines
from oddsmill.llm.quality import filter_by_quality
from oddsmill.llm.queries import build_packing_plan
from oddsmill.llm.worker_memory import limit_arrow_batch_size
from oddsmill.runtime.files import ManagedFolder
from oddsmill.runtime.scratch import save, get_scratch_root, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or outliers in their language and source.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in its first document, and drop rows left with no words.

    Rows with a null id keep all their lines. Rows that share an id are each cleaned as that
    document.
    """
    deduplicated = drop_repeated_lines(docs).filter(F.col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts with no words never match.

    Line deduplication reduces a near-duplicate to the lines in which it differs, so documents are
    also compared on their original text in `sf_dir`. Rows with a null id are all kept. Among rows
    that share an id, a single row with the text that sorts last is kept.
    """
    return drop_near_duplicates(docs, unedited=read_table(spark, sf_dir, "documents"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Each row is evaluated on its own text, even if its id is null or duplicated. Rows with null
    text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row, regardless of id, into sequences of at most 2048 tokens.

    ``ids`` holds a chunk's token ids as little-endian unsigned 32-bit integers. A training sequence
    is the ids of one ``sequence_id`` ordered by ``offset``. Null text yields only the end token.
    """
    return build_packing_plan(docs, with_ids=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Only the final stage's output is retained."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = ManagedFolder(spark, get_scratch_root(spark), name)
        with temporary_tables(spark), limit_arrow_batch_size(spark):
            docs = save(stage(spark, docs, sf_dir), checkpoint.path)
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs
