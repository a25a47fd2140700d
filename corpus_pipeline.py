"""Convert raw documents into training sequences: filter, deduplicate, decontaminate, pseudonymize and pack.

Run with `spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`. The data folder must contain the `documents`,
`labels` and `benchmark` tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm import corpus, decontamination, minhash, packing, pii, quality
from smeltery.llm.queries import QUALITY_FOLD, get_pseudonymization_key
from smeltery.session import build_session
from smeltery.storage.scratch import create_scratch_folder, short_lived_scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a nearest-neighbour quality classifier. Rows with null or empty text are dropped."""
    train_labels = corpus.labels(spark, sf_dir, "quality").where(
        ~corpus.in_fold(*QUALITY_FOLD)
    )
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, train_labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Rows with no words or a null ID are kept."""
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return decontamination.decontaminate(docs, corpus.benchmark(spark, sf_dir))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`. All rows are kept, and null text stays null."""
    return pii.replace_personal_data(docs, get_pseudonymization_key(spark)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk with its token IDs and sequence position."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline stages in order on the `documents` table.

    Each stage's output is checkpointed to shared storage so that executor loss does not recompute earlier stages.
    The stage's scratch data and the previous checkpoint are then deleted.
    """
    docs = corpus.documents(spark, sf_dir)
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = create_scratch_folder(spark, name)
        with short_lived_scratch():
            stage(spark, docs, sf_dir).write.mode("append").parquet(checkpoint.path)
        if previous_checkpoint:
            previous_checkpoint.remove()
        docs = spark.read.parquet(checkpoint.path)
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.output_folder)
