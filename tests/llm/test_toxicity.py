"""Tests for toxicity scoring. All insults and misspellings are synthetic test data."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from paywarden.llm.fuzzy_matching import LexiconAutomaton, WordSplitter
from paywarden.llm.inputs import is_held_out
from paywarden.llm.queries import train_toxicity_model, toxicity_scores
from paywarden.llm.toxicity import SEED_TERMS, ToxicityModel, drop_toxic, score_toxicity
from paywarden.llm.toxicity_training import fit_toxicity
from tests.comparing import assert_same_rows
from tests.llm.building import random_prose, table, with_clashing_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"
WORDS = st.text("abé", min_size=1, max_size=6)


@pytest.fixture(scope="module")
def splitter():
    return WordSplitter()


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def scored(spark, texts, model=ToxicityModel()):
    return sorted(score_toxicity(table(spark, enumerate(texts)), model).collect())


@settings(deadline=None, max_examples=200)
@given(
    lexicon=st.dictionaries(WORDS, st.integers(0, 2), max_size=8),
    words=st.lists(st.text("abéz", min_size=1, max_size=8), max_size=30),
)
def test_automaton_nearest_term_matches_brute_force(splitter, lexicon, words):
    automaton = LexiconAutomaton(list(lexicon), list(lexicon.values()))
    term_ids, edit_counts = automaton.match(splitter.split(pa.array([" ".join(words)])))
    for word, actual in zip(words, zip(edit_counts, term_ids), strict=True):
        distances = [
            (edit_distance(word, term), i, lexicon[term])
            for i, term in enumerate(lexicon)
        ]
        assert actual == min(
            ((edits, i) for edits, i, max_edits in distances if edits <= max_edits),
            default=(0, -1),
        )


def test_fuzzy_matching_detects_misspellings_but_ignores_short_or_dissimilar_words(
    spark,
):
    rows = scored(
        spark,
        [
            "IDIOT, st*pid!! m0ron; pathetc looser disgustinggg",
            "scam jerky studio more on idiomatic",
        ],
    )
    assert [(row.n_hits, row.n_misspelt, row.predicted) for row in rows] == [
        (6, 5, 1),
        (0, 0, 0),
    ]


def test_short_terms_match_with_one_letter_masked_by_symbol_or_digit(spark):
    texts = [
        "sc*m d*mb j3rk f*ck 5cum",
        "scam dump perk duck sc*um j33k jerk1 sc*n d0mb",
        "y0u jerk",
        "the jerk",
    ]
    rows = scored(spark, texts, ToxicityModel(ordinary_words=("d0mb",)))
    assert [(row.n_hits, row.n_misspelt) for row in rows] == [
        (5, 5),
        (0, 0),
        (1, 0),
        (1, 0),
    ]
    assert rows[2].score == rows[3].score


def test_context_separates_quotation_from_abuse(spark):
    texts = [
        "you stupid idiot",
        "what a stupid idiot",
        "he called the referee a stupid idiot",
        'the sign read "you stupid idiot" and was removed',
        "> you stupid idiot\nplease stay polite",
        "a quiet day",
        "I thank you",
        "stupid idiot",
    ]
    targeted, plain, reported, quoted, reply, clean, _, next_text = scored(spark, texts)
    assert (
        targeted.score > plain.score > 0.5 > reported.score > quoted.score > clean.score
    )
    assert (quoted.n_quoted, reply.n_quoted, reply.predicted) == (2, 2, 0)
    assert next_text.score == pytest.approx(plain.score, abs=0.01)


def test_scores_edge_case_rows_without_truncating_long_texts(spark):
    padding = "fine words " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (None, "you moron"),
        (3, "ok"),
        (3, "ok"),
        (4, padding),
        (5, padding + "you worthless scum"),
    ]
    documents_df = with_clashing_columns(table(spark, [*rows, (6, "x" * 100_000)]))
    result = score_toxicity(documents_df).collect()
    assert len(result) == 8
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id in (None, 5))
        for row in result
    )
    assert_same_rows(drop_toxic(documents_df), documents_df.filter("doc_id <> 5"))
    assert score_toxicity(table(spark, [])).collect() == []
    assert scored(spark, ["you idiot"], ToxicityModel(terms=()))[0].n_hits == 0


def test_training_learns_new_terms_and_benign_near_matches_without_overfitting_to_duplicates(
    spark,
):
    rng = random.Random(1)
    insults = ["grumblewit", "snarfle", "blorptang"]
    texts = [
        (f"{random_prose(rng, 80)} closer {random_prose(rng, 5)} closer", 0)
        for _ in range(200)
    ]
    texts += [
        (
            " ".join(
                f"{random_prose(rng, 25)} {word}" for word in rng.choices(insults, k=3)
            ),
            1,
        )
        for _ in range(40)
    ]
    duplicate = f"{random_prose(rng, 90)} teapot lighthouse meadow snarfle blorptang"
    texts += [(f"{duplicate} {i}", 1) for i in range(60)] + [
        (None, 1),
        ("", 0),
        ("teapot", None),
        ("teapot", 7),
    ]
    documents_df = with_clashing_columns(
        table(spark, enumerate(text for text, _ in texts))
    )
    labels_df = table(
        spark,
        [*enumerate(label for _, label in texts), (None, 1), (0, 0), (999, 1)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(documents_df.union(documents_df), labels_df)
    assert (
        set(insults) <= {term.word for term in model.terms}
        and "closer" in model.ordinary_words
    )
    test_texts = ["snarfle grumblewit snarfle", "snarfel snarffle blorptung grumbelwit"]
    test_texts += ["teapot lighthouse meadow", "closer " * 5]
    assert [row.predicted for row in scored(spark, test_texts, model)] == [1, 1, 0, 0]


def test_training_without_labels_falls_back_to_seed_terms(spark):
    model = fit_toxicity(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert (
        tuple(term.word for term in model.terms) == SEED_TERMS
        and model.coefficients == ToxicityModel().coefficients
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert train_toxicity_model(spark, str(tmp_path)) == train_toxicity_model(
        spark, small_dir
    )


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    dataset_dir = f"{data_root}/sf0.1"
    labels_df = spark.read.parquet(f"{dataset_dir}/labels.parquet")
    predictions_df = (
        toxicity_scores(spark, dataset_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(predictions_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.93 and positive_rates[0] < 0.01
