"""Build training batches from raw documents: filter, exact and near deduplication, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where `docs` is the output of the previous stage and
`sf_dir` is the folder with ``documents.parquet`` and ``labels.parquet``. All but the last return
a subset of `docs` unchanged, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.exact_dedup import drop_exact_duplicates
from rowguard.llm.mixing import mix_sources
from rowguard.llm.near_dedup import drop_near_duplicates
from rowguard.llm.packing import pack_batches
from rowguard.llm.queries import quality_classifier
from rowguard.llm.tokens import token_count
from rowguard.sources.dataset import Dataset
from rowguard.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier rejects.

    Null and empty texts are scored like very short ones. Duplicates are kept or dropped together.
    """
    return quality_classifier(spark, sf_dir).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group.

    Null text is treated as empty, and non-null ids take precedence over null ids.
    """
    return drop_exact_duplicates(docs, keep="largest", fold_case=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (80% five-word shingle overlap).

    Texts without words never match and are kept. Non-null ids take precedence over null ids.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources using a Pfair schedule that stops when any source is exhausted.

    Each source has its own weight, null sources form one group, and duplicates are kept or dropped
    together.
    """
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each BPE token sequence a length bucket, batch and row.

    Long texts are split into multiple sequences, and null or empty texts count as one token.
    Duplicate rows are each packed.
    """
    return pack_batches(docs, token_count(F.col("text")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output to shared storage."""
    docs = Dataset(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
