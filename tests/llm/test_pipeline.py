"""Tests for the pipeline on synthetic cases and the classifiers on held-out labels. The email address is fictitious."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from smeltery.llm import corpus, queries
from smeltery.llm.tokenizer import DEFAULT_FILE
from smeltery.session import create_local_dataframe
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, Rows, documents, mutate_text, generate_text


def data_folder(
    spark, data_dir: Path, docs: Rows, labels: list[tuple], benchmark: list[tuple]
) -> str:
    documents(spark, docs).withColumn("n_chars", F.lit(0).cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_dataframe(spark, benchmark, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    high_quality, low_quality = [generate_text(seed) for seed in range(20)], [
        generate_text(-seed).replace(" ", "### ") for seed in range(1, 21)
    ]
    benchmark_item = generate_text("item", 25)
    email = "ada.quill@shop.example"
    injected_texts = [
        high_quality[0],
        mutate_text(high_quality[1], 1, 1),
        f"{generate_text(42)} {benchmark_item}",
        f"{generate_text(43)} {email}",
    ]
    rows = [*enumerate(high_quality + low_quality + injected_texts), *EDGE_CASE_ROWS]
    data_dir = data_folder(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id < 20)) for doc_id in range(40)],
        [(1, benchmark_item)],
    )

    docs, doc_ids_by_stage = corpus.documents(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, corpus.stored(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        doc_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs.where("doc_id BETWEEN 0 AND 99"), "doc_id"
                )
            ]
        )
    assert doc_ids_by_stage == [
        [*range(20), *retained_ids]
        for retained_ids in ([40, 41, 42, 43], [42, 43], [43], [43])
    ]
    ((text, n_chars),) = collect_sorted_rows(
        docs.where("doc_id = 43"), "text", "n_chars"
    )
    assert (
        text.startswith(generate_text(43))
        and email not in text
        and n_chars == len(injected_texts[3])
    )

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).toArrow()
    token_bytes = b"".join(
        chunk_bytes
        for doc_id, _, chunk_bytes in collect_sorted_rows(
            chunks, "doc_id", "start", "ids"
        )
        if doc_id == 43
    )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    assert np.frombuffer(token_bytes, "<u4").tolist() == [
        *tokenizer.encode(text).ids,
        1,
    ]
    assert (
        set(collect_sorted_rows(chunks, "doc_id"))
        == set(collect_sorted_rows(docs, "doc_id"))
        >= {(None,), (-9008,), (-9009,)}
    )


def test_empty_tables_produce_no_chunks(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, data_folder(spark, tmp_path, [], [], []))
        )
        == []
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_meets_overall_and_per_class_accuracy_on_held_out_labels(
    spark, samples, query, label
):
    predictions = query(spark, str(samples / "sf0.1")).toArrow().to_pandas()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(samples / "sf0.1" / "labels.parquet")
    )
    is_correct = held_out.predicted == held_out[label]
    assert predictions.score.between(0, 1).all()
    assert (
        is_correct.mean() > 0.98
        and is_correct.groupby(held_out[label]).mean().min() > 0.9
    )
