"""End-to-end pipeline tests on a corpus with injected bad documents. All PII is synthetic."""

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_TEXTS, SCHEMAS, junk, prose, write_corpus
from tests.support import make_df, collect_rows
from tradeyard.llm.pieces import load_model

BENCHMARK_PASSAGE = prose(500, 25)
CLEAN_DOCS = {doc_id: prose(doc_id, 60 + 40 * doc_id) for doc_id in range(40)}
INJECTED_DOCS = {
    **{doc_id: junk(doc_id) for doc_id in range(40, 58)},
    60: CLEAN_DOCS[3],
    61: CLEAN_DOCS[39] + " tail",
    62: f"{prose(62)} {BENCHMARK_PASSAGE} {prose(63)}",
    64: f"{prose(64, 300)} jo@mail.example.com",
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    texts = CLEAN_DOCS | INJECTED_DOCS
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "xx", f"s{doc_id % 3}", len(text))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id < 40), 0) for doc_id in range(0, 58, 2)],
        benchmark=[(1, BENCHMARK_PASSAGE)],
    )


def test_drops_or_redacts_injected_documents_and_keeps_clean_ones(spark, corpus):
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, corpus).collect()}
    assert {
        doc_id: row.text for doc_id, row in rows.items() if doc_id != 64
    } == CLEAN_DOCS
    assert rows[64].text.startswith(prose(64, 300)) and "jo@mail" not in rows[64].text
    reference_tokenizer = SentencePieceProcessor(model_proto=load_model(spark).content)
    for row in rows.values():
        assert row.ids == reference_tokenizer.encode(row.text, add_eos=True)
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.ids))


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(spark, corpus, name):
    clean_row = (7, CLEAN_DOCS[7], None, None, None)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        clean_row,
        clean_row,
        (None, CLEAN_DOCS[8]),
        (None,),
    ]
    extra_cols = [
        "kept",
        "quality",
        "items",
        "hit_words",
        "entity_kinds",
        "row",
        "whole_row",
        "count",
    ]
    docs_df = make_df(spark, SCHEMAS["documents"], rows).withColumns(
        {col: lit(col) for col in extra_cols}
    )
    result_df = STAGES[name](spark, docs_df, corpus)
    is_last_stage = name == corpus_pipeline.STAGES[-1][0]
    assert (
        result_df.dtypes
        == docs_df.dtypes
        + [("ids", "array<int>"), ("n_tokens", "bigint")] * is_last_stage
    )
    output_rows = collect_rows(result_df.select(docs_df.columns))
    assert (
        set(output_rows) <= set(collect_rows(docs_df))
        and (None, CLEAN_DOCS[8], None, None, None, *extra_cols) in output_rows
    )
    assert output_rows.count((*clean_row, *extra_cols)) == (
        1 if name == "simhash_near_dedup" else 2
    )


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0


def test_token_ids_of_every_document_are_validated_against_sentencepiece(
    spark, corpus, monkeypatch
):
    # Deliberately corrupt the vocabulary; only the second document is affected.
    corrupted_model = load_model(spark)
    corrupted_model.pieces[1000:] = reversed(corrupted_model.pieces[1000:])
    monkeypatch.setattr(corpus_pipeline, "load_model", lambda _: corrupted_model)
    docs_df = make_df(
        spark, "text string", [("",), ("unbelievable results",)]
    ).coalesce(1)
    with pytest.raises(
        Exception, match="differs from that of the sentencepiece library"
    ):
        corpus_pipeline.encode_documents(spark, docs_df, corpus).collect()
