"""Tests for toxicity scoring. The insults and misspellings in this file are synthetic test data."""

from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    random_text,
    with_clashing_columns,
    write_corpus,
)
from vigia.llm.corpus import read_corpus_table
from vigia.llm.fuzzy_trie import FuzzyTrie, allowed_edits
from vigia.llm.queries import is_held_out, toxicity_scores, trained_toxicity_model
from vigia.llm.toxicity import (
    THRESHOLD,
    Lexicon,
    ToxicityModel,
    drop_toxic,
    lexicon_hits,
)
from vigia.session import create_small_dataframe

MODEL = ToxicityModel(
    Lexicon({"idiot": 1.0, "nincompoop": 1.0, "twit": 1.0}, frozenset({"idiom"}))
)


@cache
def edit_distance(one, other):
    if not (one and other):
        return len(one + other)
    transposition_costs = (
        [1 + edit_distance(one[2:], other[2:])]
        if len(one) > 1 and one[:2] == other[1::-1]
        else []
    )
    substitution_cost = (one[0] != other[0]) + edit_distance(one[1:], other[1:])
    return min(
        substitution_cost,
        1 + edit_distance(one[1:], other),
        1 + edit_distance(one, other[1:]),
        *transposition_costs,
    )


def score_texts(spark, *texts, model=MODEL):
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(model.score("text"))
        .collect()
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), unique=True, max_size=12),
    st.data(),
)
def test_fuzzy_trie_matches_brute_force(terms, data):
    mutated_words = [
        term[:start]
        + data.draw(st.text("abé", max_size=2))
        + term[start + num_deleted :]
        for term in terms
        for start, num_deleted in data.draw(
            st.lists(st.tuples(st.integers(1, 10), st.integers(0, 2)), max_size=3)
        )
    ]
    for word, match_index, edits in zip(
        mutated_words, *FuzzyTrie(terms).closest(mutated_words)
    ):
        distances = [
            (edit_distance(word[1:], term[1:]), i)
            for i, term in enumerate(terms)
            if term[0] == word[0]
        ]
        matches = [
            (distance, i)
            for distance, i in distances
            if distance <= allowed_edits(terms[i])
        ]
        assert (edits, match_index) == min(matches, default=(0, -1))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.from_regex(r"[ab]{1,6}\*?", fullmatch=True), unique=True, max_size=8),
    st.lists(st.text("ab", min_size=1, max_size=8), max_size=20),
)
def test_stems_match_any_suffix_but_require_exact_prefix(terms, words):
    def term_distance(word, term):
        return (
            1 - word.startswith(term[:-1])
            if term.endswith("*")
            else edit_distance(word[1:], term[1:])
        )

    for word, match_index, edits in zip(words, *FuzzyTrie(terms).closest(words)):
        distances = [
            (term_distance(word, term), i)
            for i, term in enumerate(terms)
            if term[0] == word[0]
        ]
        matches = [
            (distance, i)
            for distance, i in distances
            if distance <= allowed_edits(terms[i])
        ]
        assert (edits, match_index) == min(matches, default=(0, -1))


def test_lexicon_matches_misspellings_but_not_benign_words(spark):
    text = "IDIOT idoit 1d10t idiott nincumpop twit twin idiom"
    hits = (
        documents(spark, [(1, text)])
        .select(lexicon_hits("text", MODEL.lexicon).hits)
        .first()[0]
    )
    assert [(hit.position, hit.edits) for hit in hits] == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 2),
        (5, 0),
    ]


def test_quoted_insults_score_lower_than_direct_abuse(spark):
    abuse = ["you are an idiot", "what an idiot", "you are an idoit"]
    mentions = [
        'it read "you are an idiot"',
        "the word idiot is rude",
        "he wrote “idiot”",
        "> you idiot\nplease stop",
    ]
    scores = score_texts(spark, *abuse, *mentions)
    assert min(scores[:3]) >= THRESHOLD > max(scores[3:]) and scores[0] > scores[1]
    assert score_texts(spark, 'he said "', "what an idiot", '" you')[1] == scores[1]


def test_fit_learns_toxic_terms_without_bias_from_near_duplicates(spark):
    clean = [
        random_text(seed, 40, vocabulary=300) + " zorblat" * (seed < 5)
        for seed in range(300)
    ]
    toxic = [
        f"{random_text(seed, 20, 300)} zorblax {random_text(-seed, 20, 300)} zorblax"
        for seed in range(1000, 1020)
    ]
    texts = clean + toxic + [f"{toxic[0]} rareword"] * 20
    labels_df = create_small_dataframe(
        spark,
        [(doc_id, int(doc_id >= 300)) for doc_id in range(len(texts))],
        "doc_id bigint, toxic int",
    )
    model = ToxicityModel.fit(
        with_clashing_columns(documents(spark, enumerate(texts))), labels_df, seeds=[]
    )
    assert set(model.lexicon.terms) == {"zorblax"} and model.lexicon.ordinary == {
        "zorblat"
    }
    scores = score_texts(
        spark,
        "a zorblax and a zorblax",
        "a zorblat and a zorblat rareword",
        model=model,
    )
    assert scores[0] >= THRESHOLD > scores[1]
    sampled_model = ToxicityModel.fit(
        documents(spark, enumerate(texts)), labels_df, seeds=[], max_labels=200
    )
    assert 0.8 < sampled_model.lexicon.terms["zorblax"] < model.lexicon.terms["zorblax"]


def test_fit_learns_stem_from_rare_forms_without_flagging_benign_words(spark):
    clean = [
        random_text(seed, 40, vocabulary=300) + " grumpet" * (seed < 3)
        for seed in range(300)
    ]
    forms = [
        f"grump{vowel}{consonant}" for vowel in "aiou" for consonant in "bdfgklmnrs"
    ]
    toxic = [
        f"{random_text(i, 20, 300)} {forms[i]} {random_text(i + 1, 20, 300)} {forms[i + 1]}"
        for i in range(0, 40, 2)
    ]
    labels_df = create_small_dataframe(
        spark,
        [(doc_id, int(doc_id >= 300)) for doc_id in range(320)],
        "doc_id bigint, toxic int",
    )
    model = ToxicityModel.fit(
        documents(spark, enumerate(clean + toxic)), labels_df, seeds=[]
    )
    assert "grump*" in model.lexicon.terms and not set(forms) & set(model.lexicon.terms)
    unseen_score, benign_score = score_texts(
        spark, "a grumpy and a grumpster", "a grumpet and a grumpet", model=model
    )
    assert unseen_score >= THRESHOLD > benign_score


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    scored_df = (
        toxicity_scores(spark, medium_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.5 and positive_rate_by_label[0] <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    label_rows = (
        read_corpus_table(spark, small_dir, "labels")
        .withColumn("toxic", flipped_label)
        .collect()
    )
    document_rows = read_corpus_table(spark, small_dir, "documents").collect()
    corpus_dir = write_corpus(
        spark, tmp_path, documents=document_rows, labels=label_rows
    )
    assert trained_toxicity_model(spark, corpus_dir) == trained_toxicity_model(
        spark, small_dir
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, "fine"),
        (3, "fine"),
        (4, f"{random_text(1, 10**6)} {'you idiot ' * 5}"),
    ]
    df = with_clashing_columns(documents(spark, rows))
    for label_rows in ([], [(1, 0), (2, None), (None, 1), (4, 0), (4, 1), (99, 1)]):
        model = ToxicityModel.fit(
            df, create_small_dataframe(spark, label_rows, "doc_id bigint, toxic int")
        )
        assert drop_toxic(df, model).collect() == df.collect()[:-1]
    assert drop_toxic(documents(spark, []), model).collect() == []
