"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality) and `embeddings`
(vec_id, embedding). Queries that can be expressed in DuckDB are followed by their reference SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.exact_dedup import find_exact_duplicates
from rowguard.llm.language import LanguageIdentifier
from rowguard.llm.minmax_hash import MinMaxHash
from rowguard.llm.mixing import schedule_sources
from rowguard.llm.near_dedup import find_near_duplicates
from rowguard.llm.packing import pack_batches
from rowguard.llm.pii import replace_personal_data
from rowguard.llm.quality import CompressionClassifier
from rowguard.llm.secret_scan import FORMAT_KINDS, build_guess_estimator, scan_secrets
from rowguard.llm.substring_dedup import remove_repeated_passages
from rowguard.llm.tokens import token_count
from rowguard.llm.top_k import quantize, top_inner_products
from rowguard.sources.dataset import Dataset

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.rowguard.surrogate.secret"

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table and set a small Arrow batch size unless one is already configured.

    With Spark's 64 MB default, every task would buffer several times that outside the JVM heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "2m")
    return Dataset(spark, data_dir).read("documents")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_classifier(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Train the classifier on three quarters of the labels, holding out the rest for testing."""
    labels = Dataset(spark, data_dir).read("labels").filter(~_in_fold(2, 4))
    return CompressionClassifier.fit(_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out."""
    scored = quality_classifier(spark, data_dir).classify(_documents(spark, data_dir))
    return scored.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a slot in a source mix that downweights large sources."""
    return schedule_sources(_documents(spark, data_dir))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's BPE tokens into batches of up to 65,536, using 16 length buckets."""
    return pack_batches(_documents(spark, data_dir), token_count(F.col("text")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantised inner product."""
    embeddings = Dataset(spark, data_dir).read("embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in every document with surrogates.

    The key is read from ``spark.rowguard.surrogate.secret``. If it is unset, a public default is
    used, which is suitable for testing only.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "public trial key")
    replaced = replace_personal_data(
        _documents(spark, data_dir).select("doc_id", "text"), key
    )
    return replaced.select("doc_id", "text", "n_replaced", "replaced")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(
        _documents(spark, data_dir).select("doc_id", "text")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over four-word shingles."""
    return find_near_duplicates(
        _documents(spark, data_dir), MinMaxHash(shingle_words=4)
    )


_LOWERED_TEXT = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

NEAR_COPIES_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w)
               AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT source, target
    FROM shared JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept,
       count(*) AS component_size
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and flagging the held-out rows."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    return find_exact_duplicates(
        _documents(spark, data_dir), keep="largest", fold_case=True
    )


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED_TEXT} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of format-based findings."""
    docs = _documents(spark, data_dir)
    secrets = F.col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda finding: finding["kind"].isin(*kinds))

    def count_findings(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(docs, build_guess_estimator(docs)).select(
        "doc_id",
        *map(count_findings, FORMAT_KINDS),
        F.sha2(format_spans(filter_by_kind(*FORMAT_KINDS)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        count_findings("weak"),
        count_findings("strong"),
    )
