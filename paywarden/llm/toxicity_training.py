"""Train the toxicity lexicon, its allowlist of similar benign words and its calibration on labelled documents."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    length,
    lit,
    xxhash64,
)

from paywarden.llm.batches import (
    to_list_array,
    cache_per_worker,
    split_batch_by_bytes,
    text_udf,
)
from paywarden.llm.fuzzy_matching import LexiconAutomaton, WordSplitter
from paywarden.llm.lookups import materialize_lookup, filter_by_ids
from paywarden.llm.toxicity import (
    SECOND_PERSON_WORDS,
    MISSPELT_WEIGHT,
    REPORTING_WORDS,
    SEED_TERMS,
    Term,
    ToxicityModel,
    allowed_edits,
    build_assessment_column,
)
from paywarden.llm.words import rehash, hash_shingles, split_words
from paywarden.session import materialize

# Priors: the expected number of abusive terms among recurring words, the odds that a seed term is abusive,
# and the fraction of documents containing an abusive term that are toxic.
EXPECTED_TERMS = 150
SEED_ODDS = 20
TERM_PRECISION = 0.9

MIN_WEIGHT = 0.2
MAX_WORD_CHARS = 40

_SKETCH_HASHES = 4
_PRIOR_STRENGTH = 0.3


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_documents: int = 30_000,
    max_terms: int = 2_000,
    max_ordinary_words: int = 30_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model on a random sample of up to ``max_documents`` documents whose ``toxic`` label is 0 or 1.

    A term's weight is the posterior probability that it is abusive, given its toxic and clean document frequencies.
    Fuzzy matches used in clean documents are allowlisted, and those that occur only once are used to estimate the
    weight of unseen misspellings. The score is calibrated on leave-one-out features, computed as if each document
    had been excluded from lexicon training.

    Other labels, null ids and texts without words are ignored. An id with conflicting labels is treated as toxic,
    and documents are deduplicated. With no labels, the model contains only the seed terms.
    """
    spark = documents.sparkSession
    sample_df = _build_training_sample(documents, labels, max_documents, seed)
    counts_df = _word_counts(sample_df)
    lexicon = _Lexicon(counts_df, seed_terms, max_terms, max_ordinary_words)
    features_by_label = [
        sample_df.filter(col("toxic") == label)
        .select(build_assessment_column(spark, lexicon.model(label))["evidence"])
        .toArrow()[0]
        for label in (0, 1)
    ]
    model = lexicon.model()
    clean, toxic = (
        pc.list_flatten(rows).to_numpy().reshape(-1, len(model.coefficients))
        for rows in features_by_label
    )
    return replace(
        model,
        coefficients=_calibrate(
            np.concatenate([-clean, toxic]), np.array(model.coefficients)
        ),
    )


def _build_training_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Return a deduplicated sample with ``toxic`` and ``text`` columns.

    Duplicates of a toxic text would make all its words look abusive, so a document is dropped if it shares any
    MinHash value with a document that has a lower id.
    """
    sampled_labels_df = materialize_lookup(
        labels.filter(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(max_documents)
    )
    sample_df = materialize(
        documents.select("doc_id", "text").join(sampled_labels_df, "doc_id").distinct()
    )
    deduplicated_ids_df = (
        sample_df.select(
            "doc_id", text_udf(_min_hashes, "array<bigint>")("text").alias("sketch")
        )
        .select("doc_id", explode("sketch").alias("hash"))
        .groupBy("hash")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(col("count") >= _SKETCH_HASHES)
    )
    return filter_by_ids(sample_df, materialize_lookup(deduplicated_ids_df)).select(
        "toxic", "text"
    )


def _min_hashes(texts: pa.Array) -> pa.Array:
    hashes, bounds = hash_shingles(split_words(texts), 5, short_as_one=True)
    starts = bounds[:-1][np.diff(bounds) > 0]
    seeds = range(_SKETCH_HASHES)
    signatures = np.column_stack(
        [np.minimum.reduceat(rehash(hashes, seed), starts) for seed in seeds]
    )
    return to_list_array(
        signatures.ravel().view(np.int64),
        np.searchsorted(starts, bounds) * _SKETCH_HASHES,
    )


def _word_counts(sample_df: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` documents that contain each ``word``."""
    get_splitter = cache_per_worker(sample_df.sparkSession, WordSplitter)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, labels in split_batch_by_bytes(batch["text"], batch["toxic"]):
                spans, counters = get_splitter().split(texts), (Counter(), Counter())
                words = [
                    spans.joined[start:end]
                    for start, end in zip(spans.starts.tolist(), spans.ends.tolist())
                ]
                for label, (doc_start, doc_end) in zip(
                    labels.to_pylist(), pairwise(spans.bounds)
                ):
                    counters[label].update(set(words[doc_start:doc_end]))
                for label, counter in enumerate(counters):
                    doc_freqs = np.fromiter(counter.values(), np.int64)
                    vocabulary = pa.array(counter.keys(), pa.string())
                    yield pa.record_batch(
                        {
                            "word": vocabulary,
                            "clean": doc_freqs * (1 - label),
                            "toxic": doc_freqs * label,
                        }
                    )

    partial_df = sample_df.mapInArrow(
        count_words, "word string, clean bigint, toxic bigint"
    )
    partial_df = partial_df.filter(length("word") <= MAX_WORD_CHARS)
    return materialize(
        partial_df.groupBy("word").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )


class _Lexicon:
    """Document counts for the top candidate terms and their fuzzy matches. Only these are collected to the driver."""

    def __init__(
        self,
        counts_df: DataFrame,
        seed_terms: Sequence[str],
        max_terms: int,
        max_ordinary_words: int,
    ):
        word = col("word")
        clean = col("clean")
        toxic = col("toxic")
        totals_df = counts_df.agg(
            F.sum(toxic), F.sum(clean + toxic), count_if(clean + toxic > 1)
        )
        toxic_count, total_count, n_recurring_words = totals_df.first()
        self._base_rate = min(
            ((toxic_count or 0) + 1) / ((total_count or 0) + 10), TERM_PRECISION
        )
        self._for = math.log(TERM_PRECISION / self._base_rate)
        self._against = math.log((1 - self._base_rate) / (1 - TERM_PRECISION))
        self._prior = math.log(min(EXPECTED_TERMS / max(n_recurring_words, 1), 0.05))
        self._seed_terms = set(seed_terms)

        log_likelihood_ratio = (
            toxic * self._for - greatest(clean - 1, lit(0)) * self._against
        )
        is_candidate = (toxic > 1) & (
            self._prior + log_likelihood_ratio
            >= math.log(MIN_WEIGHT / (1 - MIN_WEIGHT))
        )
        is_seed = word.isin(list(seed_terms))
        candidates_df = counts_df.filter(
            is_seed | is_candidate & ~word.isin(*SECOND_PERSON_WORDS, *REPORTING_WORDS)
        )
        top_terms = (
            candidates_df.orderBy(is_seed.desc(), log_likelihood_ratio.desc(), word)
            .limit(max_terms)
            .collect()
        )
        self._terms = dict.fromkeys(seed_terms, (0, 0)) | {
            row.word: (row.clean, row.toxic) for row in top_terms
        }

        matches_df = _find_fuzzy_matches(counts_df, list(self._terms))
        singleton_counts_df = (
            matches_df.filter(clean + toxic == 1)
            .groupBy("term")
            .agg(F.sum(clean), F.sum(toxic))
        )
        self._singles = {
            term_index: doc_counts
            for term_index, *doc_counts in singleton_counts_df.collect()
        }
        allowlist_df = (
            matches_df.filter(clean >= toxic)
            .orderBy(clean.desc(), word)
            .limit(max_ordinary_words)
        )
        self._ordinary: list[Row] = allowlist_df.select(word, clean).collect()

    def model(self, held_out_label: int | None = None) -> ToxicityModel:
        """Build the full model, or the leave-one-out model for a training document labelled ``held_out_label``."""
        terms = []
        for term_index, (word, (clean, toxic)) in enumerate(self._terms.items()):
            clean = max(clean - (held_out_label == 0), 0)
            toxic = max(toxic - (held_out_label == 1), 0)
            prior = math.log(SEED_ODDS) if word in self._seed_terms else self._prior
            weight = (
                1 + math.tanh((prior + toxic * self._for - clean * self._against) / 2)
            ) / 2
            if weight >= MIN_WEIGHT:
                terms.append(
                    Term(word, weight, weight * self._misspelt_share(term_index))
                )
        return ToxicityModel(
            tuple(terms),
            tuple(
                row.word for row in self._ordinary if row.clean > (held_out_label == 0)
            ),
        )

    def _misspelt_share(self, term_index: int) -> float:
        """Estimate the fraction of a term's singleton fuzzy matches that are true misspellings.

        These are the matches in excess of the benign count implied by clean documents.
        """
        clean, toxic = self._singles.get(term_index, (0, 0))
        excess_count = max(clean + toxic - clean / (1 - self._base_rate), 0)
        return (excess_count + MISSPELT_WEIGHT) / (clean + toxic + 1)


def _find_fuzzy_matches(counts_df: DataFrame, terms: list[str]) -> DataFrame:
    """Return the rows whose word matches a term as a misspelling, adding that term's index as ``term``."""
    get_splitter = cache_per_worker(counts_df.sparkSession, WordSplitter)
    get_automaton = cache_per_worker(
        counts_df.sparkSession,
        LexiconAutomaton,
        terms,
        list(map(allowed_edits, terms)),
        len(terms),
    )

    def match_misspellings(words: pa.Array) -> pa.Array:
        spans = get_splitter().split(words)
        term_indices, edit_distances = (
            values[spans.bounds[:-1]] for values in get_automaton().match(spans)
        )
        return pa.array(term_indices, mask=edit_distances == 0)

    return materialize(
        counts_df.withColumn(
            "term", text_udf(match_misspellings, "int")("word")
        ).dropna()
    )


def _calibrate(signed_features: np.ndarray, prior: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps, with L2 regularization towards ``prior``.

    The features of clean rows must be negated in ``signed_features``.
    """

    def compute_loss(coefficients: np.ndarray) -> float:
        penalty = _PRIOR_STRENGTH / 2 * np.sum((coefficients - prior) ** 2)
        return np.logaddexp(0, -signed_features @ coefficients).sum() + penalty

    signed_features = signed_features[np.lexsort(signed_features.T)]
    weights = prior
    for _ in range(100):
        error_probs = np.exp(-np.logaddexp(0, signed_features @ weights))
        hessian = (
            signed_features.T * error_probs * (1 - error_probs)
        ) @ signed_features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(
            hessian, error_probs @ signed_features - _PRIOR_STRENGTH * (weights - prior)
        )
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())
