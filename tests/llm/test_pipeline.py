"""End-to-end tests for the corpus pipeline. The injected documents and credential are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starledger.llm.packing import DEFAULT_TOKENIZER
from starledger.llm.pretokens import read_tokenizer_file
from starledger.sources.scratch import materialize
from tests.llm.samples import make_edge_case_rows, read_sample_rows, read_sample_texts
from tests.support import make_df


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    texts = read_sample_texts("sf0.01")
    labels = read_sample_rows("sf0.01", "labels")
    high_quality_texts = [texts[row["doc_id"]] for row in labels if row["quality"]]
    # Reversing the word order preserves quality statistics and avoids overlap with the corpus.
    reversed_docs = [
        text.split(" ")[::-1]
        for text in dict.fromkeys(high_quality_texts)
        if len(text) > 1500
    ]
    reversed_docs = [
        words
        for words in reversed_docs
        if len(set(zip(words, words[1:]))) > 0.96 * len(words)
    ]
    clean_text, overlap_base, secret_base = (
        " ".join(words) for words in reversed_docs[:3]
    )
    injected_docs = {
        1000: clean_text,
        1001: clean_text,
        1002: clean_text.replace(" ", " changed ", 1),
        1003: f"{overlap_base} {' '.join(reversed_docs[0][:60])}",
        1004: f"{secret_base} password: Zq8vLx2kPw",
        1005: " ".join(f"{word}$$$" for word in reversed_docs[3]),
    }
    documents = pa.table(
        {
            "doc_id": [*range(len(texts)), *injected_docs],
            "text": [*texts, *injected_docs.values()],
        }
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")

    token_ids_by_doc = {}
    for piece in sorted(
        corpus_pipeline.run(spark, tmp_path).filter("doc_id >= 1000").collect()
    ):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(DEFAULT_TOKENIZER))
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == {
        1000: clean_text,
        1003: overlap_base,
        1004: f"{secret_base} password: <REDACTED>",
    }


@pytest.mark.parametrize("table", ["awkward", "no_documents"])
def test_cleaning_stages_preserve_schema_of_edge_case_and_empty_tables(
    spark, tmp_path, request, table
):
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    input_df = df = request.getfixturevalue(table)
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        df = materialize(stage(spark, df, tmp_path))
        assert df.dtypes == input_df.dtypes
    expected_count = len(set(make_edge_case_rows())) if table == "awkward" else 0
    assert pack(spark, df, tmp_path).filter("piece = 0").count() == expected_count
