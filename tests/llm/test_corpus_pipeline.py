"""End-to-end pipeline tests on a synthetic corpus. The insults and password are fake."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from atalaya.llm.queries import PACKING_TOKENIZER
from atalaya.llm.tokens import resolve_tokenizer_path
from atalaya.runtime import stage
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)


def _write_tables(
    spark, data_dir, texts: dict[int, str], toxicity_labels: dict[int, int]
) -> str:
    documents(spark, texts.items()).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(toxicity_labels.items(), "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_packed_token_ids_reflect_every_stage(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(60)}
    toxic_texts = {
        doc_id: f"{generate_text(doc_id, 97)} you stupid idiot"
        for doc_id in range(100, 130)
    }
    dirty_texts = {
        200: clean_texts[1].replace("k", "K").replace(" ", "\n"),
        201: f"{generate_text(201, 50)} {' '.join(clean_texts[2].split()[:55])} {generate_text(202, 50)}",
        202: " ".join(clean_texts[3].split()[10:40]),
        203: f"{generate_text(203, 50)} password = Zq81LmW0pXv7Rt3Y {generate_text(204, 3000)}",
    }
    toxicity_labels = dict.fromkeys(range(50), 0) | dict.fromkeys(range(100, 125), 1)
    data_dir = _write_tables(
        spark, tmp_path, clean_texts | toxic_texts | dirty_texts, toxicity_labels
    )
    expected = clean_texts | {
        201: f"{generate_text(201, 50)} {generate_text(202, 50)}",
        203: f"{generate_text(203, 50)} password = <SECRET> {generate_text(204, 3000)}",
    }
    packed_ids = {}
    for row in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        packed_ids.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.token_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    assert packed_ids == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in expected.items()
    }


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return _write_tables(spark, tmp_path_factory.mktemp("corpus"), {}, {})


def test_every_stage_handles_edge_cases_and_extra_columns(
    spark, odd_docs, empty_corpus
):
    docs_df = odd_docs
    for _, transform in corpus_pipeline.STAGES[:-1]:
        staged_df = stage(transform(spark, docs_df, empty_corpus))
        assert staged_df.dtypes == odd_docs.select(DOCUMENTS_SCHEMA.names).dtypes
        docs_df = with_conflicting_columns(staged_df)
    first_pieces_df = corpus_pipeline.pack(spark, docs_df, empty_corpus).filter(
        "start = 0"
    )
    # The row with a null ID duplicates document 4, so deduplication removes all of its words.
    assert collect_sorted_rows(first_pieces_df, "doc_id") == [
        (-6,),
        (1,),
        (4,),
        (8,),
        (2**62,),
    ]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
