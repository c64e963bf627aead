"""Toxicity scoring with a weighted lexicon, matched against normalized text with Aho-Corasick.

A lexicon contains weighted words, phrases and stems (written ``stem*``), plus allowlisted phrases
inside which matches are ignored. It can be written by hand or learned from labelled texts.
Scoring takes a single scan with no shuffle and depends only on the text column.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, log

from tradeyard.errors import InvalidRequest
from tradeyard.llm.batches import map_slices, broadcast_model, iter_slices
from tradeyard.llm.columns import text_hash, sanitize_text, expand_struct
from tradeyard.llm.corpus import MAX_LABELLED_KEYS
from tradeyard.llm.folding import fold, normalize_text_variants
from tradeyard.llm.logistic import fit_nonnegative_logistic, sigmoid
from tradeyard.runtime.session import cached

MAX_TERMS = 5_000
# Common English insults. Weights are the log odds added by one occurrence in a very short text.
COMMON_INSULTS = {
    "asshole*": 6.0,
    "bastard*": 5.0,
    "bitch*": 6.0,
    "clown": 1.0,
    "cretin*": 5.0,
    "dumbass*": 6.0,
    "fuck*": 5.0,
    "go to hell": 5.0,
    "idiot*": 5.0,
    "imbecile*": 5.0,
    "kill yourself": 8.0,
    "moron*": 5.0,
    "scum": 5.0,
    "shut up": 2.0,
    "stupid": 2.0,
    "trash": 1.0,
}
# Benign phrases that contain a lexicon term and would otherwise be false positives.
ALLOWLIST_PHRASES = (
    "bastard sword*",
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash collection",
)

_MAX_LEXICON_SIZE = 1_000_000
# Word count at which length normalization halves the weight of a match.
_HALF_WEIGHT_WORDS = 100
# Minimum toxic-to-clean frequency ratio and log-likelihood gain for a candidate term.
_LEAST_RATIO, _LEAST_SURPRISE = 5.0, 6.0
_RIDGE, _LASSO = 0.01, 0.05
_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 40
_TERM_COUNTS_SCHEMA = "term string, toxic bigint, clean bigint"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and allowlisted phrases; ``bias`` is the log odds of a text with no matches."""

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    bias: float = -3.0


DEFAULT_LEXICON = Lexicon(COMMON_INSULTS)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON, *, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] and a sorted ``matched_terms`` array to every document.

    The log odds are ``bias + sum(match weights) / (1 + word count / 100)``. A word that matches
    several terms contributes the weight of each. Null and empty texts get the same score as any
    text with no matches, and identical texts get identical scores.

    Texts are never truncated, empty input yields empty output, and existing columns with the same
    names as the output columns are overwritten.
    """
    broadcast_matcher = broadcast_model(docs.sparkSession, _LexiconMatcher(lexicon))
    schema = "toxicity double, matched_terms array<string>"
    scores = map_slices(
        lambda texts: broadcast_matcher.value.score(texts), schema, sanitize_text(text)
    )
    return expand_struct(docs, scores)


def fit_lexicon(
    examples: DataFrame,
    base_lexicon: Lexicon = DEFAULT_LEXICON,
    *,
    max_examples: int = MAX_LABELLED_KEYS,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` using up to ``max_examples`` rows of ``text, label``.

    Label 1 means toxic. Words and stems are counted across the examples, and up to ``max_terms``
    that are much more frequent in toxic texts become candidates. The weights are then fitted by
    sparse logistic regression on their matches. Duplicate examples count once. Returns
    ``base_lexicon`` unchanged unless both classes are present.
    """
    with cached(_sample_normalized_texts(examples, max_examples)) as sample:
        class_counts = dict(sample.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return base_lexicon
        candidates = _select_candidate_terms(
            sample, class_counts[True], class_counts[False], max_terms
        )
        terms = {**dict.fromkeys(candidates, 0.0), **base_lexicon.terms}
        return _refit_weights(sample, replace(base_lexicon, terms=terms))


class _LexiconMatcher:
    """Matches a lexicon's terms and allowlisted phrases with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        if len(lexicon.terms) + len(lexicon.exceptions) > _MAX_LEXICON_SIZE:
            raise InvalidRequest(f"a lexicon has at most {_MAX_LEXICON_SIZE} entries")
        self.terms = sorted(lexicon.terms)
        self.weights = np.array([lexicon.terms[term] for term in self.terms], float)
        self._bias = lexicon.bias
        self._automaton = ahocorasick.Automaton()
        entries = [
            *((None, phrase) for phrase in lexicon.exceptions),
            *enumerate(self.terms),
        ]
        for term_id, entry in entries:
            pattern = fold(entry).rstrip() if entry.endswith("*") else fold(entry)
            if pattern.strip() and pattern not in self._automaton:
                self._automaton.add_word(
                    pattern, (term_id, len(pattern), len(pattern.rstrip()))
                )
        self._automaton.make_automaton()

    def densities(self, normalized_text: str, *other_variants: str) -> dict[int, float]:
        """Return length-normalized match counts per term, ignoring matches in allowlisted phrases.

        A match found in several variants of the text counts once.
        """
        term_spans, allowlist_spans = [], []
        variants = (normalized_text, *other_variants) if self._automaton else ()
        matches = {
            match for variant in variants for match in self._automaton.iter(variant)
        }
        for last_index, (term_id, pattern_length, stripped_length) in matches:
            start = last_index + 1 - pattern_length
            (allowlist_spans if term_id is None else term_spans).append(
                (start, start + stripped_length, term_id)
            )
        allowlist_spans.sort(key=lambda span: span[0])
        starts = [start for start, _, _ in allowlist_spans]
        max_ends = [0, *accumulate((end for _, end, _ in allowlist_spans), max)]
        term_counts = Counter(
            term
            for offset, end, term in term_spans
            if max_ends[bisect_right(starts, offset)] < end
        )
        length_norm = _length_normalizer(normalized_text)
        return {
            term: count / length_norm for term, count in sorted(term_counts.items())
        }

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Return the toxicity score and matched terms for each text."""
        text_densities = [
            self.densities(*normalize_text_variants(text)) for text in texts.to_pylist()
        ]
        totals = [
            sum(self.weights[term] * density for term, density in densities.items())
            for densities in text_densities
        ]
        matched_terms = [
            [self.terms[term] for term in densities] for densities in text_densities
        ]
        return sigmoid(self._bias + np.array(totals, float)), matched_terms


def _length_normalizer(normalized_text: str) -> float:
    return 1 + (normalized_text.count(" ") - 1) / _HALF_WEIGHT_WORDS


def _refit_weights(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Jointly fit the bias and term weights, and drop terms whose weight rounds to zero."""
    matcher = _LexiconMatcher(lexicon)
    broadcast_matcher = broadcast_model(sample.sparkSession, matcher)

    def extract_features(texts: pa.Array) -> tuple[list, list]:
        text_densities = [
            broadcast_matcher.value.densities(text) for text in texts.to_pylist()
        ]
        return list(map(list, text_densities)), [
            list(densities.values()) for densities in text_densities
        ]

    features = map_slices(
        extract_features, "terms array<int>, densities array<float>", col("folded")
    )
    feature_table = sample.select("toxic", inline(array(features))).toArrow()
    coo_entries = (
        pc.list_parent_indices(feature_table["terms"]).to_numpy(),
        *(
            pc.list_flatten(feature_table[name]).to_numpy()
            for name in ("terms", "densities")
        ),
    )
    labels = feature_table["toxic"].to_numpy().astype(float)
    bias, weights = fit_nonnegative_logistic(
        coo_entries, labels, matcher.weights, ridge=_RIDGE, lasso=_LASSO
    )
    terms = zip(matcher.terms, weights.round(4).tolist())
    return replace(
        lexicon, terms={term: w for term, w in terms if w > 0}, bias=round(bias, 4)
    )


def _sample_normalized_texts(examples: DataFrame, max_examples: int) -> DataFrame:
    """Return ``folded, toxic`` for up to ``max_examples`` distinct texts, sampled by hash."""
    keyed_df = examples.dropna(subset="label").select(
        text_hash("text").alias("key"),
        sanitize_text("text").alias("text"),
        (col("label") == 1).alias("toxic"),
    )
    sampled_keys = keyed_df.select("key").distinct().orderBy("key").limit(max_examples)
    max_key = sampled_keys.agg(F.max("key")).first()[0]
    sampled_df = (
        keyed_df.filter(col("key") <= lit(max_key)).select("text", "toxic").distinct()
    )

    def normalize_texts(texts: pa.Array) -> list[list[str]]:
        return [list(map(fold, texts.to_pylist()))]

    return expand_struct(
        sampled_df, map_slices(normalize_texts, "folded string", col("text"))
    ).drop("text")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the document frequency of each word and stem in toxic and in clean texts."""
    for batch in batches:
        for is_toxic in (True, False):
            for texts in iter_slices(
                batch["folded"].filter(pc.equal(batch["toxic"], is_toxic))
            ):
                tokens = pc.split_pattern(texts, " ")
                occurrences = pa.table(
                    {"text": pc.list_parent_indices(tokens), "term": tokens.flatten()}
                )
                words = occurrences.group_by(
                    ["text", "term"], use_threads=False
                ).aggregate([])
                lengths = pc.utf8_length(words["term"]).to_numpy()
                term_tables = [
                    words.filter((lengths > 0) & (lengths <= _MAX_TERM_LENGTH))
                ]
                for length in _STEM_LENGTHS:
                    stemmable = words.filter(lengths >= length)
                    stems = pc.utf8_slice_codeunits(stemmable["term"], 0, length)
                    term_tables.append(
                        stemmable.set_column(
                            1, "term", pc.utf8_rpad(stems, length + 1, "*")
                        )
                    )
                terms = pa.concat_tables(term_tables).group_by(
                    "term", use_threads=False
                )
                term_counts = terms.aggregate([("text", "count_distinct")])
                doc_freqs = term_counts["text_count_distinct"].to_numpy()
                counts = {
                    "toxic": doc_freqs * is_toxic,
                    "clean": doc_freqs * (not is_toxic),
                }
                yield from pa.table(
                    {"term": term_counts["term"], **counts}
                ).to_batches()


def _select_candidate_terms(
    sample: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> list[str]:
    """Select the terms most associated with the toxic label by a one-sided likelihood-ratio test."""
    counts = sample.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    pooled_rate = (col("toxic") + col("clean")) / (num_toxic + num_clean)
    log_likelihood_ratio = sum(
        col(name) * log(greatest(col(name), lit(1)) / (class_size * pooled_rate))
        for name, class_size in (("toxic", num_toxic), ("clean", num_clean))
    )
    meets_min_ratio = (
        col("toxic") / num_toxic >= _LEAST_RATIO * col("clean") / num_clean
    )
    candidates = counts.filter(
        meets_min_ratio & (log_likelihood_ratio >= _LEAST_SURPRISE)
    )
    return [
        row.term
        for row in candidates.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .collect()
    ]
