import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tablewright.llm.jobs import language_model_scores
from tablewright.llm.language_model import score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    sample_documents,
    make_partitioned_df,
    split_words,
)
from tests.support import collect_to_pandas


def scores_by_brute_force(
    rows, is_held_out, order=3, prior=20.0, interpolation_weight=0.5
):
    """Compute reference scores by applying the smoothing formula to each token, with None as the boundary token."""

    def extract_ngrams(text):
        tokens = [None, *split_words(text), None]
        return [
            tuple(tokens[max(0, end - order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def compute_probability(ngram):
        if len(ngram) == 1:
            return max(counts[ngram], 1) / (total_tokens + 1)
        lower_order_prob = compute_probability(ngram[1:])
        return (1 - interpolation_weight) * (
            counts[ngram] + prior * lower_order_prob
        ) / (counts[ngram[:-1]] + prior) + interpolation_weight * lower_order_prob

    training_ngrams = (
        ngram
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for ngram in extract_ngrams(text)
    )
    counts = Counter(
        ngram[start:] for ngram in training_ngrams for start in range(len(ngram) + 1)
    )
    total_tokens = counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    for doc_id, text in rows:
        unigram_counts = [counts[ngram[-1:]] for ngram in extract_ngrams(text)]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + vocab_size + 1))
            for count in unigram_counts
        )
        score = sum(
            math.log10(compute_probability(ngram)) for ngram in extract_ngrams(text)
        )
        yield doc_id, is_held_out(doc_id), len(unigram_counts), sum(
            map(bool, unigram_counts)
        ), total_tokens, base_score, score


def assert_same_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:4]))
        for rows in (actual.collect(), expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [x for row in actual for x in row[5:7]] == pytest.approx(
        [x for row in expected for x in row[5:]], rel=1e-9
    )


@pytest.fixture(scope="module")
def corpus():
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text("long", 30_000),
        *(random_text(seed, seed * 3, 40 + seed).title() for seed in range(90)),
    ]
    return [*enumerate(texts), (30, texts[30]), (30, "another text"), (None, texts[50])]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_scores_match_smoothing_formula(spark, corpus, order):
    scores_df = score_documents(
        make_partitioned_df(spark, corpus),
        col("doc_id") % 3 == 1,
        order,
        prior=2.0,
        share=0.1,
    )
    assert_same_scores(
        scores_df,
        scores_by_brute_force(
            corpus, lambda doc_id: (doc_id or 0) % 3 == 1, order, 2.0, 0.1
        ),
    )


def test_scores_match_brute_force_when_counting_across_many_blocks(
    cramped_spark, corpus
):
    scores_df = score_documents(
        make_partitioned_df(cramped_spark, corpus), col("doc_id") % 3 == 1
    )
    assert_same_scores(
        scores_df, scores_by_brute_force(corpus, lambda doc_id: (doc_id or 0) % 3 == 1)
    )


def test_sequence_probabilities_sum_to_one(spark):
    training_texts = ["", "", "", "", "a", "", "a a", "", "", "", "", ""]
    texts = [
        " ".join("az"[int(bit)] for bit in f"{number:b}"[1:])
        for number in range(1, 2**12)
    ]
    rows = [*((-1, text) for text in training_texts), *enumerate(texts)]
    scores = collect_to_pandas(
        score_documents(
            make_partitioned_df(spark, rows), col("doc_id") >= 0, prior=1.0
        ).where("held_out")
    )
    assert 0.999 < (10**scores.score).sum() <= 1


def test_held_out_text_scores_higher_than_reversed_text(spark):
    phrases = [random_text(seed, 6) for seed in range(20)]
    texts = [
        " ".join(phrases[seed * step % 20] for step in range(1, 9))
        for seed in range(200)
    ]
    rows = [
        *enumerate(texts),
        (-1, " ".join(phrases[::-1])),
        (-2, " ".join(" ".join(phrases).split()[::-1])),
    ]
    reversed_doc, fluent_doc = (
        score_documents(make_partitioned_df(spark, rows), col("doc_id") < 0)
        .orderBy("doc_id")
        .take(2)
    )
    assert fluent_doc.base_score == pytest.approx(reversed_doc.base_score)
    assert (
        fluent_doc.score > fluent_doc.base_score > reversed_doc.score
        and fluent_doc.perplexity < reversed_doc.perplexity / 5
    )


def test_handles_empty_training_set_and_empty_input(spark):
    docs_df = make_partitioned_df(spark, [(1, "a b"), (2, None)])
    assert_same_scores(
        score_documents(docs_df, lit(True)),
        [(1, True, 3, 0, 0, 0, 0), (2, True, 1, 0, 0, 0, 0)],
    )
    assert score_documents(docs_df.limit(0), lit(False)).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, small_tables):
    expected = scores_by_brute_force(
        sample_documents(small_tables),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2,
    )
    assert_same_scores(language_model_scores(spark, small_tables), expected)
