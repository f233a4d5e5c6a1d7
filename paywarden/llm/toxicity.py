"""Context-aware toxicity scoring using a weighted lexicon with fuzzy matching.

Each hit contributes its term's weight, or a smaller weight if it is misspelt. Hits are downweighted inside quotations
or near reported-speech cues, and upweighted near second-person cues. A logistic function maps the total hit weight,
the maximum weight in any sliding window, and the text length to a probability.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from paywarden.llm.batches import (
    to_list_array,
    to_struct_array,
    cache_per_worker,
    text_udf,
)
from paywarden.llm.fuzzy_matching import LexiconAutomaton, TextWords, WordSplitter

# Common English insults that seed the lexicon before training on labels.
SEED_TERMS = tuple(
    """asshole bastard bitch cretin dickhead disgusting dumb dumbass fuck fucking idiot imbecile jerk loser moron
    pathetic scum scumbag shithead stupid vermin worthless""".split()
)

# Context cues for addressing the reader and for reporting or discussing speech, in English, French, German and Spanish.
SECOND_PERSON_WORDS = tuple(
    "you your yourself toi tu vous dich dir euch eres tú usted".split()
)
REPORTING_WORDS = tuple("""called insult quote quoted said says slur term word wrote
    dit insulte mot beleidigung nannte sagte wort dijo insulto llamó palabra""".split())

MISSPELT_WEIGHT = 0.8

# Matches a double-quoted passage short enough to be a citation, or a quoted line in a reply.
_QUOTATION = regex.compile(
    r'"[^"\n]{1,400}"|[“„][^“”\n]{1,400}[”“]|«[^»\n]{1,400}»|^> .*', regex.MULTILINE
)

_ASSESSMENT_SCHEMA = "score double, evidence array<double>, n_hits bigint, n_misspelt bigint, n_quoted bigint"


class Term(NamedTuple):
    """A lowercase lexicon word with weights for an exact match and for a fuzzy match within its edit distance limit."""

    word: str
    weight: float = 1.0
    misspelt_weight: float = MISSPELT_WEIGHT


class ContextConfig(NamedTuple):
    """Context window sizes and hit weight multipliers.

    Cues apply within ``cue_words`` words of a hit. Inside a quotation, only the ``quoted`` multiplier applies.
    """

    cue_words: int = 6
    stretch_words: int = 200
    quoted: float = 0.1
    reported: float = 0.4
    addressed: float = 2.5


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon and logistic regression parameters for toxicity scoring.

    ``ordinary_words`` is an allowlist of words that resemble a term but are not misspellings of it. ``coefficients``
    holds the intercept, then the weights for ``log1p`` of the total hit weight, the maximum window weight, and the
    text length in windows.
    """

    terms: tuple[Term, ...] = tuple(map(Term, SEED_TERMS))
    ordinary_words: tuple[str, ...] = ()
    coefficients: tuple[float, float, float, float] = (-5.5, 3.5, 3.5, -0.3)
    context: ContextConfig = ContextConfig()


def allowed_edits(word: str) -> int:
    """Return the maximum edit distance for fuzzy matching ``word``.

    Short words only tolerate masked letters, since other edits would cause too many false positives.
    """
    return 0 if len(word) < 5 else 1 if len(word) < 10 else 2


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Score each document using only its full text, in a single pass with no shuffle.

    Returns ``doc_id``, ``score`` in [0, 1], ``predicted`` (1 if the score is at least 0.5), and the total, misspelt
    and quoted hit counts: ``n_hits``, ``n_misspelt`` and ``n_quoted``.

    Null text is treated as empty and scored as having no hits. Every row is scored independently, including
    duplicates, very long texts and null ids. Other columns are ignored, and empty input produces an empty result.
    """
    scored_df = documents.select(
        "doc_id", build_assessment_column(documents.sparkSession, model).alias("found")
    )
    predicted = (col("found.score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        "found.score",
        predicted,
        "found.n_hits",
        "found.n_misspelt",
        "found.n_quoted",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose :func:`score_toxicity` score is below ``threshold``, preserving all columns."""
    return documents.filter(
        build_assessment_column(documents.sparkSession, model)["score"] < threshold
    )


def build_assessment_column(spark: SparkSession, model: ToxicityModel) -> Column:
    """Build a struct column with the score, feature vector (``evidence``) and hit counts for the ``text`` column."""
    exact_words = [*SECOND_PERSON_WORDS, *REPORTING_WORDS, *model.ordinary_words]
    terms = [term.word for term in model.terms]
    max_edits = [*map(allowed_edits, terms), *[0] * len(exact_words)]
    get_automaton = cache_per_worker(
        spark, LexiconAutomaton, terms + exact_words, max_edits, len(terms)
    )
    get_splitter = cache_per_worker(spark, WordSplitter)
    weights = np.array([term[1:] for term in model.terms]).reshape(-1, 2)
    coefficients = np.array(model.coefficients)
    context = model.context

    def assess_toxicity(texts: pa.Array) -> pa.Array:
        words = get_splitter().split(texts)
        return _assess(
            words, *get_automaton().match(words), weights, coefficients, context
        )

    return text_udf(assess_toxicity, _ASSESSMENT_SCHEMA)("text")


def _assess(
    words: TextWords,
    entry_ids: np.ndarray,
    edit_distances: np.ndarray,
    weights: np.ndarray,
    coefficients: np.ndarray,
    context: ContextConfig,
) -> pa.Array:
    n_texts = len(words.bounds) - 1
    entry_offsets = np.cumsum(
        [0, len(weights), len(SECOND_PERSON_WORDS), len(REPORTING_WORDS)]
    )
    hits, second_person_cues, reporting_cues = (
        np.flatnonzero((entry_ids >= low) & (entry_ids < high))
        for low, high in pairwise(entry_offsets)
    )
    hit_rows = np.searchsorted(words.bounds, hits, "right") - 1
    text_starts = words.bounds[hit_rows]
    text_ends = words.bounds[hit_rows + 1]

    def get_cue_factors(cues: np.ndarray, factor: float) -> np.ndarray:
        low = np.searchsorted(cues, np.maximum(hits - context.cue_words, text_starts))
        high = np.searchsorted(
            cues, np.minimum(hits + context.cue_words + 1, text_ends)
        )
        return np.where(high > low, factor, 1.0)

    is_misspelt = edit_distances[hits] > 0
    is_quoted = _is_quoted(words, hits, hit_rows)
    cue_factors = get_cue_factors(
        second_person_cues, context.addressed
    ) * get_cue_factors(reporting_cues, context.reported)
    hit_weights = weights[entry_ids[hits], is_misspelt.astype(int)] * np.where(
        is_quoted, context.quoted, cue_factors
    )
    window_ends = np.searchsorted(
        hits, np.minimum(hits + context.stretch_words, text_ends)
    )
    window_bounds = np.column_stack([np.arange(len(hits)), window_ends]).ravel()
    max_window_sums = np.zeros(n_texts)
    np.maximum.at(
        max_window_sums,
        hit_rows,
        np.add.reduceat(np.append(hit_weights, 0), window_bounds)[::2],
    )
    raw_features = [
        np.bincount(hit_rows, hit_weights, n_texts),
        max_window_sums,
        np.diff(words.bounds) / context.stretch_words,
    ]
    features = np.column_stack([np.ones(n_texts), *np.log1p(raw_features)])
    return to_struct_array(
        score=np.exp(-np.logaddexp(0, -(features * coefficients).sum(axis=1))),
        evidence=to_list_array(
            features.ravel(), np.arange(n_texts + 1) * len(coefficients)
        ),
        n_hits=np.bincount(hit_rows, minlength=n_texts),
        n_misspelt=np.bincount(hit_rows[is_misspelt], minlength=n_texts),
        n_quoted=np.bincount(hit_rows[is_quoted], minlength=n_texts),
    )


def _is_quoted(words: TextWords, hits: np.ndarray, hit_rows: np.ndarray) -> np.ndarray:
    quote_offsets = [
        offset
        for row in np.unique(hit_rows)
        for quotation in _QUOTATION.finditer(
            words.joined, int(words.edges[row]), int(words.edges[row + 1])
        )
        for offset in quotation.span()
    ]
    return np.searchsorted(quote_offsets, words.starts[hits], "right") % 2 == 1
