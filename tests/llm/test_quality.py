import math
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tablewright.llm.jobs import quality_verdicts, load_trusted_doc_ids
from tablewright.llm.quality import fit_log_ratios, evaluate_quality, filter_by_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    collect_sorted_rows,
    has_native_plan,
    sample_documents,
    make_partitioned_df,
    split_words,
)
from tests.support import collect_to_pandas

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts_by_brute_force(doc_id, text):
    words = split_words(text, fold=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * num_repeated_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c A b c",
        "x\n \n \nx\nx \nx\r\n<#>",
        "a b " * 40_000,
        random_text(0, 60_000),
    ]
    texts += [
        " ".join(unique_words[:49]),
        " ".join(unique_words),
        *(" ".join(unique_words[:n] + ["z"] * 25) for n in (25, 24)),
    ]
    rows = [
        *enumerate(
            [*texts, *(random_text(seed, 80, 4 * seed) for seed in range(1, 40))]
        ),
        (7, "a a a a"),
        (None, "x"),
    ]
    docs_df = make_partitioned_df(spark, rows)
    quality_df = evaluate_quality(docs_df, [0.0])
    expected = sort_rows(counts_by_brute_force(*row) for row in rows)
    assert collect_sorted_rows(quality_df, *COUNT_COLUMNS, "kept") == [
        (*counts, not counts[-1]) for counts in expected
    ]
    filtered_df = filter_by_quality(docs_df, [0.0])
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [counts[:1] for counts in expected if not counts[-1]]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    texts = ["good plain words", "good words!!", "BUY !! NOW !!", None]
    tokens = [re.findall(r"\w+|!+", text or "") for text in texts]
    ngrams = [
        [*doc_tokens, *zip(["", *doc_tokens], doc_tokens)] for doc_tokens in tokens
    ]
    target_counts = Counter(ngrams[0] + ngrams[1])
    raw_counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 0.5)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 0.5)
        )
        for ngram in raw_counts
    }
    docs_df = make_partitioned_df(spark, enumerate(texts))
    trusted_ids_df = make_partitioned_df(
        spark, [(0,), (1,), (1,), (None,), (99,)], "doc_id long"
    )
    results = collect_to_pandas(
        evaluate_quality(
            docs_df, fit_log_ratios(docs_df, trusted_ids_df, buckets=4096, prior=0.5)
        ),
        "doc_id",
    )
    assert results.log_ratio.to_list() == pytest.approx(
        [
            sum(map(log_ratios.get, doc_ngrams)) / max(len(doc_ngrams), 1)
            for doc_ngrams in ngrams
        ]
    )


def test_log_ratios_are_zero_for_empty_trusted_set_or_input(spark):
    docs_df = make_partitioned_df(spark, [(1, random_text(1, 60))])
    assert (
        fit_log_ratios(docs_df, docs_df.limit(0), 8)
        == fit_log_ratios(docs_df.limit(0), docs_df, 8)
        == [0.0] * 8
    )
    assert evaluate_quality(docs_df.limit(0), [0.0]).collect() == []


def test_predictions_match_held_out_labels(spark, tables):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    log_ratios = fit_log_ratios(
        docs_df, load_trusted_doc_ids(spark, tables).where(col("doc_id") % 2 == 0)
    )
    results = collect_to_pandas(
        evaluate_quality(docs_df.where(col("doc_id") % 2 == 1), log_ratios).where(
            "NOT base_failed"
        )
    )
    pass_rates = (
        results.merge(pd.read_parquet(f"{tables}/labels.parquet"))
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_job_counts_match_brute_force_without_python_udfs(spark, small_tables):
    quality_df = quality_verdicts(spark, small_tables)
    assert has_native_plan(quality_df)
    assert collect_sorted_rows(quality_df, *COUNT_COLUMNS) == sort_rows(
        counts_by_brute_force(*row) for row in sample_documents(small_tables)
    )
