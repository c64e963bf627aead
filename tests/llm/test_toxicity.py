"""Test text normalization, term matching and lexicon training. The insults are synthetic."""

import math
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
    read_column_by_doc_id,
    write_corpus,
)
from tests.support import make_df
from tradeyard.llm.folding import fold, normalize_text_variants
from tradeyard.llm.queries import toxicity_scores
from tradeyard.llm.toxicity import DEFAULT_LEXICON, Lexicon, fit_lexicon, score_toxicity


@pytest.mark.parametrize(
    ("written", "plain"),
    [
        ("You 1D10T!!!", " you idiot "),
        ("$tup!d, m0rоn", " stupid moron "),
        ("ｉｄｉｏｔ id​iöt", " idiot idiot "),
        ("!scum$$$ costs 100 or 5", " scum costs or "),
        ("ɪᴅɪᴏᴛ ıđıøt 🅸🅳🅸🅾🆃 CŁOWN", " idiot idiot idiot clown "),
        ("", " "),
    ],
)
def test_fold_normalizes_obfuscated_text(written, plain):
    assert fold(written) == plain


@given(st.text("1ημνυal0!$ .½\u200b") | st.text())
def test_all_variants_have_same_word_offsets(text):
    assert (
        len(
            {
                tuple(map(len, variant.split(" ")))
                for variant in normalize_text_variants(text)
            }
        )
        == 1
    )


@pytest.mark.parametrize("text", ["room 11", "την ημέρα του", "1" * 1_000_000], ids=len)
def test_numbers_and_greek_words_have_single_variant(text):
    assert normalize_text_variants(text) == [fold(text)]


def test_term_matches_are_deduplicated_across_variants(spark):
    lexicon = Lexicon({"clown": 4, "idiot": 2, "stupid": 1}, ["clown lily"])
    texts = [
        "c1own 1d1ot stυpid idiot clown 1i1y",
        "clown idiot stupid idiot clown lily",
    ]
    scored_df = score_toxicity(make_documents_df(spark, texts), lexicon)
    obfuscated, plain = collect_by_doc_id(scored_df, "matched_terms", "toxicity")
    assert obfuscated == plain and obfuscated[0] == ["clown", "idiot", "stupid"]


def test_terms_match_whole_words_and_stems_except_in_allowlisted_phrases(spark):
    lexicon = Lexicon(
        {"scum": 4, "idiot*": 2, "go away": 1, "": 9}, ["pond scum", "idiot proof"]
    )
    cases = {
        "$CUM!": ["scum"],
        "scumble and pond-scum": [],
        "pond scum scum": ["scum"],
        "an idiot-proof plan, you 1diots": ["idiot*"],
        "go\naway": ["go away"],
    }
    scored_df = score_toxicity(make_documents_df(spark, cases), lexicon)
    assert collect_by_doc_id(scored_df, "matched_terms") == list(cases.values())


def test_score_sums_weights_and_normalizes_by_length(spark):
    texts = ["scum scum", "scum scum " + "word " * 298, *EDGE_CASE_TEXTS]
    scores = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, texts), Lexicon({"scum": 4}, (), -1)),
        "toxicity",
    )
    log_odds = [8 / 1.02 - 1, 8 / 4 - 1, *[-1] * len(EDGE_CASE_TEXTS)]
    assert scores == pytest.approx([1 / (1 + math.exp(-value)) for value in log_odds])


def test_empty_lexicon_matches_nothing(spark):
    assert collect_by_doc_id(
        score_toxicity(make_documents_df(spark, ["scum"]), Lexicon({}, (), 0)),
        "toxicity",
    ) == [0.5]


def test_fit_learns_stems_and_is_not_biased_by_duplicate_texts(spark):
    toxic = [(f"{prose(seed)} zorg{prose(seed, 1).lower()}", 1) for seed in range(30)]
    clean = [(prose(seed), 0) for seed in range(30, 200)]
    examples = [
        *toxic,
        *clean,
        *[("zorgle bystander", 1)] * 50,
        (None, 0),
        ("zorg", None),
    ]
    lexicon = fit_lexicon(make_df(spark, "text string, label int", examples))
    texts = [prose(300) + " Z0RGUNSEEN", prose(301) + " bystander", None]
    scores = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, texts), lexicon), "toxicity"
    )
    assert [score >= 0.5 for score in scores] == [True, False, False]


@pytest.mark.parametrize("examples", [[], [("scum", 1)]])
def test_fit_returns_default_lexicon_when_a_class_is_missing(spark, examples):
    assert (
        fit_lexicon(make_df(spark, "text string, label int", examples))
        == DEFAULT_LEXICON
    )


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, sample_dir, tmp_path
):
    texts = read_column_by_doc_id(sample_dir, "documents", "text")
    labels = read_column_by_doc_id(sample_dir, "labels", "toxic")
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    report_df = toxicity_scores(spark, sample_dir)
    rows = dict(
        zip(texts, collect_by_doc_id(report_df, "held_out", "predicted", "score"))
    )
    assert {doc_id for doc_id, row in rows.items() if row[0]} == held_out_ids
    predicted_ids = {doc_id for doc_id in held_out_ids & set(labels) if rows[doc_id][1]}
    toxic_ids = {doc_id for doc_id in held_out_ids if labels.get(doc_id)}
    assert (
        2 * len(predicted_ids & toxic_ids) / (len(predicted_ids) + len(toxic_ids))
        >= 0.7
    )

    flipped_labels = [
        (doc_id, None, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in labels.items()
    ]
    flipped_dir = write_corpus(tmp_path, documents=texts.items(), labels=flipped_labels)
    scores = [row[2] for row in rows.values()]
    assert collect_by_doc_id(
        toxicity_scores(spark, flipped_dir), "score"
    ) == pytest.approx(scores, abs=1e-3)
