"""Queries that run each operator with production parameters on the full `documents` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm import (
    corpus,
    decontamination,
    language_model,
    minhash,
    packing,
    pii,
    quality,
    spotsigs,
    substrings,
    token_counts,
    toxicity,
)

# Each classifier's held-out fold as (fold index, number of folds), excluded from training to measure accuracy.
TOXICITY_FOLD = 0, 5
QUALITY_FOLD = 2, 4

SURROGATE_SECRET_CONF_KEY = "spark.smeltery.surrogateSecret"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the labels outside the held-out fold."""
    docs = corpus.documents(spark, data_dir)
    held_out = corpus.in_fold(*TOXICITY_FOLD)
    lexicon = toxicity.learn_lexicon(
        docs, corpus.labels(spark, data_dir, "toxic").where(~held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, lexicon), held_out, 0.5, "n_words", "n_matches"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN model fitted on the labels outside the held-out fold."""
    docs = corpus.documents(spark, data_dir)
    held_out = corpus.in_fold(*QUALITY_FOLD)
    model = quality.fit_quality_model(
        docs, corpus.labels(spark, data_dir, "quality").where(~held_out)
    )
    return _select_predictions(
        quality.score_quality(docs, model), held_out, quality.MIN_SCORE
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token training sequences and a checksum of its token ids."""
    pieces = packing.pack_documents(corpus.documents(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_budgets(spark: SparkSession, data_dir: str, *, limit: int = 512) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds `limit` tokens, and how many characters fit."""
    return token_counts.count_prefix_tokens(corpus.documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_counts.total_tokens().cast("long").alias("n_tokens"),
        (token_counts.total_tokens() > limit).alias("over_limit"),
        token_counts.max_prefix_length(limit)
        .cast("long")
        .alias("n_chars_within_limit"),
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected, directly or transitively, by a spot signature similarity of at least 75%."""
    return spotsigs.cluster_near_duplicates(corpus.documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates (at least 75% Jaccard similarity on five-word shingles) and flag the documents to keep."""
    return minhash.group_near_duplicates(corpus.documents(spark, data_dir))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the replacement count."""
    docs = corpus.select_id_and_text(corpus.documents(spark, data_dir))
    return pii.replace_personal_data(
        docs, get_pseudonymization_key(spark), count_column="n_replaced"
    )


def get_pseudonymization_key(spark: SparkSession) -> str:
    """Read the secret key from the session config. The default is public, so it is only suitable for testing."""
    return spark.conf.get(SURROGATE_SECRET_CONF_KEY, "trial")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte substrings of earlier ones, with a digest of the rest."""
    return substrings.remove_duplicate_substrings(
        corpus.documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which items from the `benchmark` table it contains."""
    return decontamination.build_contamination_report(
        corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log score and perplexity under a trigram model trained on all other documents."""
    return language_model.score_documents(corpus.documents(spark, data_dir))
