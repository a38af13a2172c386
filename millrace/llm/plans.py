"""Entry points that run each corpus operator with production settings on a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from millrace.llm.decontamination import flag_contaminated
from millrace.llm.frames import broadcast_if_small
from millrace.llm.importance import resample
from millrace.llm.licenses import scan_licenses
from millrace.llm.packing import split_into_pieces, pack_pieces
from millrace.llm.personal_data import PII_ENTITY_TYPES
from millrace.llm.quality import assess_quality
from millrace.llm.sanitise import TERM_ENTITY_TYPE, sanitise
from millrace.llm.simhash import group_near_duplicates
from millrace.llm.token_counts import max_prefix_length, count_prefix_tokens
from millrace.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from millrace.sources.files import read_table

TOKEN_LIMIT = 1024
TOXICITY_THRESHOLD = 0.7
RESAMPLE_FRACTION = 0.8


def sanitised_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's redaction counts by type, a digest of its PII spans, and all redacted spans."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_spans(entity_type.name) for entity_type in PII_ENTITY_TYPES),
        sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != TERM_ENTITY_TYPE)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(TERM_ENTITY_TYPE),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and flag documents that fail the base rules or are outliers for their cohort."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the documents labelled high quality, and flag an 80% sample."""
    docs = read_table(spark, data_dir, "documents")
    target_ids = (
        read_table(spark, data_dir, "labels")
        .where(col("quality") == 1)
        .select("doc_id")
    )
    return resample(
        docs,
        docs.join(broadcast_if_small(target_ids), "doc_id", "left_semi"),
        RESAMPLE_FRACTION,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 4-word shingles and its group, linked by Hamming distance up to 4."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    return score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence phrases and the labels of the licence templates it contains."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("notices")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds 1,024 tokens, and how many characters fit."""
    return count_prefix_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(TOKEN_LIMIT).cast("bigint").alias("chars_within_limit"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Split and pack the documents, replacing each piece's token ids with a checksum."""
    return pack_pieces(
        split_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
