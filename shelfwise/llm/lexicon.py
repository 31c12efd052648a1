"""Match lexicons of abusive terms and learn them from labelled texts.

A *term* is either a whole word with a trailing space or a stem without one. Terms are matched by
prefix, so one stem covers the inflections of a word in any language.
"""

import itertools
import math
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    build_list_array,
    offsets_to_parent_indices,
    split_words,
)

STEM_LENGTHS = range(3, 9)

# Map leetspeak characters back to letters and remove separators inserted between letters.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"

# Noisy-OR parameters for selecting core terms: the probability that a text with no core term is
# toxic (the leak), and the factor by which each occurrence scales the probability that it is clean.
_UNEXPLAINED, _HARMLESS = 0.005, 0.9

# Log-likelihood penalty for each occurrence of a term in a clean text.
_FALSE_POSITIVE_RATE = 0.3

# Thresholds for associated terms: log-likelihood ratio and toxic fraction of matching texts.
_SIGNIFICANCE, _PRECISION = 8.0, 0.9


@dataclass(frozen=True)
class Lexicon:
    terms: tuple[str, ...]

    @classmethod
    def of_words(cls, words: str) -> Self:
        """Parse whitespace-separated lowercase words. A trailing ``*`` marks a stem."""
        return cls(tuple(w[:-1] if w.endswith("*") else f"{w} " for w in words.split()))

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that start with a term. Expects ``normalize_words`` output."""
        if not self.terms:
            return np.zeros(len(words), bool)
        pattern = "^(?:" + "|".join(map(re.escape, self.terms)) + ")"
        return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


class LearnedTerms(NamedTuple):
    """A small ``core`` lexicon that predicts the labels, and all ``associated`` toxic terms."""

    core: Lexicon
    associated: Lexicon


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase each word, trim its punctuation, deobfuscate it and append a space.

    Also return a mask of the obfuscated words, such as ``1d10t``, ``i.d.i.o.t`` and ``idioooot``.
    """
    words = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    offsets, data = flatten_bytes(words)
    is_obfuscated = ~pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
    is_obfuscated[is_obfuscated] = pc.match_substring_regex(
        words.filter(is_obfuscated), r"[013457@$!*._-]\pL|\pL[013457]"
    )
    repeat_starts = np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    repeat_starts = repeat_starts[
        (data[repeat_starts] >= ord("a")) & (data[repeat_starts] <= ord("z"))
    ]
    word_ids = np.searchsorted(offsets, repeat_starts, "right") - 1
    is_obfuscated[word_ids[repeat_starts + 2 < offsets[word_ids + 1]]] = True

    deobfuscated = [
        re.sub(r"(.)\1\1+", r"\1", word.translate(_DEOBFUSCATION_TABLE))
        for word in words.filter(is_obfuscated).to_pylist()
    ]
    words = pc.replace_with_mask(
        words, is_obfuscated, pa.array(deobfuscated, words.type)
    )
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    return pc.binary_join_element_wise(words, empty, space), is_obfuscated


def learn_lexicons(
    examples: DataFrame, num_folds: int, max_candidates: int
) -> tuple[LearnedTerms, list[LearnedTerms]]:
    """Learn lexicons from all ``examples``, and again with each fold held out.

    ``examples`` is a bounded sample with ``text``, ``label`` and ``fold`` columns. Spark counts all
    terms, then the driver selects from the ``max_candidates`` most associated with the label.
    """
    terms = _select_candidate_terms(examples, max_candidates)
    occurrences = _count_term_occurrences(examples, terms).toArrow()
    offsets, term_ids = flatten_lists(occurrences["terms"])
    text_ids = offsets_to_parent_indices(offsets)
    counts = flatten_lists(occurrences["counts"])[1]
    is_toxic = occurrences["label"].to_numpy() == 1
    fold_ids = occurrences["fold"].to_numpy()

    def fit(held_out_fold: int | None) -> LearnedTerms:
        train_mask = fold_ids[text_ids] != held_out_fold
        train_data = terms, text_ids[train_mask], term_ids[train_mask]
        return LearnedTerms(
            _select_core_terms(*train_data, counts[train_mask], is_toxic),
            _select_associated_terms(*train_data, is_toxic),
        )

    return fit(None), [fit(fold) for fold in range(num_folds)]


def _count_terms_by_text(texts: pa.Array) -> Iterator[tuple]:
    """Yield ``(terms, text_ids, term_ids, counts)`` for whole words and for each stem length."""
    offsets, word_ids, words = split_words(texts)
    words = normalize_words(words)[0]
    text_ids = offsets_to_parent_indices(offsets)
    word_lengths = pc.utf8_length(words).to_numpy() - 1
    for length in (None, *STEM_LENGTHS):
        terms = (
            pc.utf8_slice_codeunits(words, 0, length) if length else words
        ).dictionary_encode()
        has_term = (word_lengths >= (length or 1))[word_ids]
        pairs = text_ids[has_term] << 32 | terms.indices.to_numpy()[word_ids[has_term]]
        pairs, counts = np.unique(pairs, return_counts=True)
        yield terms.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts


def _select_candidate_terms(examples: DataFrame, max_candidates: int) -> list[str]:
    """Return the terms whose toxic rate most significantly exceeds the base rate, longest first."""

    def count_texts_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["label"].to_numpy() == 1
            for terms, text_ids, term_ids, _ in _count_terms_by_text(batch["text"]):
                doc_counts = np.bincount(term_ids, minlength=len(terms))
                toxic_counts = np.bincount(
                    term_ids[is_toxic[text_ids]], minlength=len(terms)
                )
                term_stats = pa.record_batch(
                    {"term": terms, "seen": doc_counts, "toxic": toxic_counts}
                )
                yield term_stats.filter(doc_counts > 0)

    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    score = (F.col("toxic") - base_rate * F.col("seen")) / F.sqrt(F.col("seen") + 2)
    top_terms = (
        examples.mapInArrow(count_texts_per_term, "term string, seen long, toxic long")
        .groupBy("term")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .filter(score > 0)
        .orderBy(score.desc(), "term")
        .limit(max_candidates)
    )
    return sorted(
        (row.term for row in top_terms.collect()), key=lambda term: (-len(term), term)
    )


def _count_term_occurrences(examples: DataFrame, terms: Sequence[str]) -> DataFrame:
    """For each example, return the indices of the ``terms`` it contains and their ``counts``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = []
            for batch_terms, text_ids, term_ids, counts in _count_terms_by_text(
                batch["text"]
            ):
                candidate_ids = (
                    pc.index_in(batch_terms, pa.array(terms, batch_terms.type))
                    .fill_null(-1)
                    .to_numpy()
                )
                occurrences.append(
                    np.stack((text_ids, candidate_ids[term_ids], counts))[
                        :, candidate_ids[term_ids] >= 0
                    ]
                )
            occurrences = np.concatenate(occurrences, axis=1)
            text_ids, term_ids, counts = occurrences[
                :, np.argsort(occurrences[0], kind="stable")
            ]
            offsets = np.searchsorted(text_ids, np.arange(len(batch) + 1))
            list_columns = {
                "terms": build_list_array(offsets, term_ids),
                "counts": build_list_array(offsets, counts),
            }
            yield pa.record_batch(
                {"label": batch["label"], "fold": batch["fold"], **list_columns}
            )

    return examples.mapInArrow(
        count_terms, "label int, fold int, terms array<long>, counts array<long>"
    )


def _select_associated_terms(
    terms: Sequence[str],
    text_ids: np.ndarray,
    term_ids: np.ndarray,
    is_toxic: np.ndarray,
) -> Lexicon:
    """Select the terms that pass the precision and significance thresholds for toxicity."""
    toxic_counts, clean_counts = (
        np.bincount(term_ids[is_toxic[text_ids] == label], minlength=len(terms))
        for label in (True, False)
    )
    base_rate = (is_toxic.sum() + 0.5) / (len(is_toxic) + 1)
    log_ratio = toxic_counts * math.log(
        _PRECISION / base_rate
    ) + clean_counts * math.log((1 - _PRECISION) / (1 - base_rate))
    is_associated = (log_ratio > _SIGNIFICANCE) & (
        toxic_counts >= _PRECISION * (toxic_counts + clean_counts)
    )
    return Lexicon(tuple(itertools.compress(terms, is_associated)))


def _select_core_terms(
    terms: Sequence[str],
    text_ids: np.ndarray,
    term_ids: np.ndarray,
    counts: np.ndarray,
    is_toxic: np.ndarray,
) -> Lexicon:
    """Greedily select terms while the best log-likelihood gain exceeds that expected by chance.

    A word that only co-occurs with abusive terms adds no gain once those terms explain its texts.
    """

    def log_likelihood(hits: np.ndarray) -> np.ndarray:
        return np.log1p(-(1 - _UNEXPLAINED) * _HARMLESS**hits)

    toxic_mask = is_toxic[text_ids]
    penalties = _FALSE_POSITIVE_RATE * np.bincount(
        term_ids[~toxic_mask], counts[~toxic_mask], len(terms)
    )
    text_ids = text_ids[toxic_mask]
    term_ids = term_ids[toxic_mask]
    counts = counts[toxic_mask]
    min_gain = math.log(len(is_toxic) + 100) - 1
    selected, hits = [], np.zeros(len(is_toxic))
    is_eligible = np.ones(len(terms), bool)
    while is_eligible.any():
        delta = log_likelihood(hits[text_ids] + counts) - log_likelihood(hits[text_ids])
        gains = np.where(
            is_eligible, np.bincount(term_ids, delta, len(terms)) - penalties, 0
        ).round(6)
        best = int(gains.argmax())
        if gains[best] <= min_gain:
            break
        selected.append(terms[best])
        hits[text_ids[term_ids == best]] += counts[term_ids == best]
        # Exclude prefixes and extensions of the selected term to avoid double counting.
        is_eligible &= [
            not (t.startswith(terms[best]) or terms[best].startswith(t)) for t in terms
        ]
    return Lexicon(tuple(selected))
