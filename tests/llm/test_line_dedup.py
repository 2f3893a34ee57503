import random

import numpy as np
from pyspark.sql.functions import col, concat, lit, xxhash64

from tablewright.llm.bloom import BloomFilter, broadcast_bloom_filter
from tablewright.llm.jobs import get_equivalent_sql, line_deduplication
from tablewright.llm.line_dedup import drop_duplicate_lines, find_duplicate_candidates
from tests.llm.support import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    collect_sorted_rows,
    make_partitioned_df,
)
from tests.support import assert_same_rows, collect_to_pandas, run_sql


def deduplicate_by_brute_force(rows):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_MAP)

    valid_docs = sorted(
        ((doc_id, text) for doc_id, text in rows if doc_id is not None and text),
        reverse=True,
    )
    min_id_by_line = {
        normalize(line): doc_id
        for doc_id, text in valid_docs
        for line in text.split("\n")
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or min_id_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_keeps_duplicate_lines_only_in_first_document(any_spark):
    rng = random.Random(2)
    line_pool = [
        "",
        " ",
        "123456789",
        "1234567890",
        " 1234567890\r",
        "Ten Letters",
        "\tten letters",
        "É" * 10,
        "é" * 10,
        "😀" * 9,
    ]
    line_pool += [random_text(seed, 5) for seed in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=rng.randrange(9))) for _ in range(120)),
    ]
    texts += ["only in this one\n" * 3, "\n".join(line_pool * 100)]
    rows = [
        *zip(rng.sample(range(-99, 200), len(texts)), texts),
        (None, line_pool[20]),
        (None, line_pool[20]),
    ]
    rows += [
        rows[30],
        (500, "\n".join(line_pool[:40])),
        (500, "under one id twice"),
        (500, "under one id twice"),
    ]
    deduplicated_df = drop_duplicate_lines(make_partitioned_df(any_spark, rows))
    expected = sort_rows((*row, "clash") for row in deduplicate_by_brute_force(rows))
    assert (
        collect_sorted_rows(
            deduplicated_df, "doc_id", "text", "n_lines", "n_dropped", "key"
        )
        == expected
    )


def test_few_unique_lines_are_duplicate_candidates(spark):
    text = concat(lit("a very common line\nthe line of number "), col("id"))
    candidates = collect_to_pandas(
        find_duplicate_candidates(
            spark.range(5000).select(col("id").alias("doc_id"), text.alias("text")), 10
        )
    )
    assert (candidates.line == 0).sum() == 5000 and (candidates.line == 1).sum() < 50


def test_sharded_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(200_000).select(xxhash64("id").alias("hash"))
    bloom = BloomFilter(broadcast_bloom_filter(hashes_df, 200_000, 200_000).value)
    assert bloom.may_hold(
        collect_to_pandas(hashes_df).hash.to_numpy().view(np.uint64)
    ).all()
    assert (
        bloom.may_hold(
            np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
        ).mean()
        < 0.01
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(make_partitioned_df(spark, [])).collect() == []


def test_job_matches_equivalent_sql(spark, tables):
    assert_same_rows(
        collect_to_pandas(line_deduplication(spark, tables)),
        run_sql(get_equivalent_sql("line_deduplication"), tables),
    )
