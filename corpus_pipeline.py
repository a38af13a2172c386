"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the document schema.
Edge cases are handled by each stage's operator. Null and empty texts are scored as having no toxic
passages, form one near-duplicate group, pass decontamination and masking unchanged, and are packed
as a single end token. Duplicate rows are removed in the second stage. Extra columns pass through
until packing regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from millrace.llm.decontamination import drop_contaminated
from millrace.llm.frames import unique_column_name
from millrace.llm.plans import TOXICITY_THRESHOLD, sequence_layout, train_toxicity_model
from millrace.llm.sanitise import sanitise
from millrace.llm.simhash import drop_near_duplicates
from millrace.llm.toxicity import drop_toxic
from millrace.session import materialize
from millrace.sources.files import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (4-word shingles, Hamming distance <= 4), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, verbatim or with different values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that could reveal it, and recompute ``n_chars`` for modified texts."""
    spans_column = unique_column_name(docs, "spans")
    n_chars = when(size(spans_column) > 0, length("text")).otherwise(col("n_chars"))
    return (
        sanitise(docs, spans_column=spans_column)
        .withColumn("n_chars", n_chars)
        .drop(spans_column)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bin-pack documents into as few 2,048-token sequences as the search finds, one row per chunk."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
