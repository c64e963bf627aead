"""Tests for the quality classifier's held-out accuracy and the shrinkage of its site priors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    junk,
    make_documents_df,
    prose,
)
from tests.support import make_df, collect_rows
from tradeyard.llm.corpus import read_corpus_table, is_held_out, sample_labelled_texts
from tradeyard.llm.quality_classifier import (
    DocumentClassifier,
    classify_quality,
    fit_document_classifier,
    extract_site_columns,
    extract_text_features,
)
from tradeyard.llm.queries import with_quality_scores

GOOD, DOUBTFUL, BAD = "abcd", "ABcd", "ABCD"


def make_uppercase_penalty_classifier():
    weights = np.zeros(extract_text_features(pa.array([""])).shape[1])
    weights[:2] = 6, -12
    return DocumentClassifier(weights, 0.0)


def classify_sites(spark, texts_by_url):
    pages = [(url, text) for url, texts in texts_by_url.items() for text in texts]
    docs_df = make_df(spark, "url string, text string", pages)
    result_df = classify_quality(
        docs_df, make_uppercase_penalty_classifier(), **extract_site_columns(col("url"))
    )
    return {(row.url, row.text): row for row in result_df.collect()}


def test_predicts_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out("doc_id", 3)
    predictions_df = with_quality_scores(docs_df, labels_df.filter(~held_out)).select(
        "doc_id", "kept"
    )
    grouped_by_label = predictions_df.join(
        labels_df.filter(held_out), "doc_id"
    ).groupBy("quality")
    keep_rates = dict(collect_rows(grouped_by_label.agg(avg(col("kept").cast("int")))))
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_site_priors_decide_borderline_documents_and_shrink_for_sparse_sites(spark):
    texts_by_url = {
        "http://good.example/a/": [GOOD] * 40 + [DOUBTFUL, BAD],
        "http://WWW.good.example/b/": [GOOD] * 40,
        "http://good.example/spam/": [BAD] * 20 + [DOUBTFUL],
        "http://good.example/new/": [DOUBTFUL],
        "http://bad.example/a/": [BAD] * 40 + [DOUBTFUL, GOOD],
        "http://bad.example/b/": [BAD] * 40,
        "http://bad.example/new/": [DOUBTFUL],
        "http://fine.example/a/": [GOOD] * 60,
        "http://sparse.example/": [BAD, DOUBTFUL],
        None: [DOUBTFUL],
    }
    rows = classify_sites(spark, texts_by_url)
    borderline_rows = {
        url: row for (url, text), row in rows.items() if text == DOUBTFUL
    }
    kept_urls = {url for url, row in borderline_rows.items() if row.kept}
    assert kept_urls == {"http://good.example/a/", "http://good.example/new/", None}
    assert (
        rows["http://bad.example/a/", GOOD].kept
        and not rows["http://good.example/a/", BAD].kept
    )

    prob_by_text = {GOOD: 1 / (1 + np.exp(-6)), DOUBTFUL: 0.5, BAD: 1 / (1 + np.exp(6))}
    global_prior = np.mean(
        [prob_by_text[text] for texts in texts_by_url.values() for text in texts]
    )
    assert (
        borderline_rows[None].host_prior
        == borderline_rows[None].path_prior
        == pytest.approx(global_prior)
    )
    bad_site_row = borderline_rows["http://bad.example/new/"]
    sparse_site_row = borderline_rows["http://sparse.example/"]
    assert bad_site_row.host_prior < 0.1 < sparse_site_row.host_prior < global_prior


def test_sites_differing_only_by_sampling_noise_shrink_to_global_prior(spark):
    texts_by_url = {
        f"http://s{n}.example/": [GOOD] * (14 + n % 2) + [BAD] * 5 for n in range(10)
    }
    priors = [row.path_prior for row in classify_sites(spark, texts_by_url).values()]
    assert max(priors) - min(priors) < 1e-3


@pytest.mark.parametrize(
    "examples", [[], [(junk(0), 0)], [(prose(0), 1), (junk(0), None)]]
)
def test_keeps_all_documents_when_training_data_lacks_a_class(spark, examples):
    classifier = fit_document_classifier(
        make_df(spark, "text string, label int", examples)
    )
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    result_df = classify_quality(
        docs_df, classifier, host=col("doc_id"), path=lit(None)
    )
    assert collect_by_doc_id(result_df, "kept") == [True] * len(EDGE_CASE_TEXTS)


def test_labelled_sample_respects_limit_and_excludes_null_or_conflicting_labels(spark):
    label_rows = [(0, 1), (0, 1), (1, 1), (1, 0), (2, None), (None, 1), (3, 0), (4, 1)]
    docs_df = make_documents_df(spark, "abcdef")
    labels_df = make_df(spark, "doc_id bigint, quality int", label_rows)
    examples_df = sample_labelled_texts(docs_df, labels_df, "quality")
    assert sorted(collect_rows(examples_df)) == [("a", 1), ("d", 0), ("e", 1)]
    assert sample_labelled_texts(docs_df, labels_df, "quality", most=2).count() == 2
