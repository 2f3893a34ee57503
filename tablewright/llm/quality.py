"""Score document quality with heuristics and a hashed n-gram likelihood ratio, using only DataFrame functions.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets models trusted documents and another
models the full raw corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
A document's score is the mean log-likelihood ratio of its n-grams. Fitting takes one scan, in which each task emits
one row per bucket, and scoring takes a second scan; no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tablewright.functions.vectors import constant_vector
from tablewright.llm.columns import (
    with_columns_evaluated_once,
    extract_matches,
    text_or_empty,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
START_BITS = 31
SYMBOL = r"[#*$%&|<>]"
# Punctuation runs are separate tokens and case is preserved, since both help identify low-quality text.
TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"
# Reject a document if its average n-gram is less than 75% as likely in trusted text as in the corpus.
MIN_LOG_RATIO = math.log(0.75)


def _bigrams(tokens: Column) -> Column:
    """Pair each token with the previous one, using an empty string for the first."""
    prev_tokens = F.slice(array_prepend(tokens, ""), 1, size(tokens))
    return arrays_zip(prev_tokens.alias("before"), tokens.alias("token"))


def _ngram_buckets(pair: Column, buckets: int) -> list[Column]:
    """Return the unigram and bigram hash buckets for a token pair."""
    return [
        pmod(F.hash(*ngram), lit(buckets))
        for ngram in ([pair["token"]], [pair["before"], pair["token"]])
    ]


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 2**14,
    prior: float = 5.0,
    max_trusted: int = 100_000,
) -> list[float]:
    """Estimate the log ratio of each bucket's probability in trusted documents to its probability in all `docs`.

    `trusted` lists `doc_id`s; duplicates and nulls are dropped. The target distribution uses the `max_trusted` IDs
    with the smallest hashes, which limits the broadcast size, while the raw distribution uses every row.
    Smoothing adds `prior` pseudocounts per bucket to the target and a proportional amount to the corpus, so unseen
    buckets are neutral. With no trusted text, all log ratios are zero and filtering relies on the heuristics alone.
    """
    trusted_ids = (
        trusted.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    labeled = docs.select("doc_id", "text").join(
        broadcast(trusted_ids.withColumn("trusted", lit(True))), "doc_id", "left"
    )
    counts = (
        with_columns_evaluated_once(labeled, tokens=extract_matches("text", TOKEN))
        .select("trusted", explode(_bigrams(col("tokens"))).alias("pair"))
        .select(
            "trusted",
            explode(array(*_ngram_buckets(col("pair"), buckets))).alias("bucket"),
        )
        .groupBy("bucket")
        .agg(count("trusted").alias("target"), count("*").alias("raw"))
        .collect()
    )
    target_share = sum(row.target for row in counts) / max(
        1, sum(row.raw for row in counts)
    )
    log_ratios = {
        row.bucket: math.log((row.target + prior) / (row.raw * target_share + prior))
        for row in counts
    }
    return [log_ratios.get(bucket, 0.0) for bucket in range(buckets)]


def _sorted_windows(words: Column) -> Column:
    """Pack each three-word window's hash (high bits) and start index (low bits), then sort to group duplicates."""

    def encode_window(word: Column, start: Column) -> Column:
        return (
            shiftleft(xxhash64(word, words[start + 1], words[start + 2]), START_BITS)
            + start
        )

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), encode_window)
    )


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """Count the words covered by duplicate windows. Only windows with matching hashes are compared by text."""

    def filter_adjacent_matches(
        items: Column, is_match: Callable[[Column, Column], Column]
    ) -> Column:
        return F.filter(
            items,
            lambda item, i: is_match(item, get(items, i - 1))
            | is_match(item, get(items, i + 1)),
        )

    def decode_window(window: Column) -> Column:
        start = pmod(window, lit(2**START_BITS)).cast("int")
        text = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(candidates: Column) -> Column:
        starts = filter_adjacent_matches(
            candidates, lambda a, b: a["text"] == b["text"]
        )["start"]
        return size(
            array_distinct(flatten(transform(starts, lambda i: array(i, i + 1, i + 2))))
        )

    hash_matches = filter_adjacent_matches(
        windows, lambda a, b: shiftright(a.bitwiseXOR(b), START_BITS) == 0
    )
    # Bind the sorted candidates to a lambda argument so they are evaluated once, no matter how often
    # `count_covered_words` references them.
    return transform(
        array(sort_array(transform(hash_matches, decode_window))), count_covered_words
    )[0]


def _mean_log_ratio(tokens: Column, log_ratios: Sequence[float]) -> Column:
    ratio_lookup = constant_vector(log_ratios)

    def add_log_ratios(acc: Column, pair: Column) -> Column:
        unigram_bucket, bigram_bucket = _ngram_buckets(pair, len(log_ratios))
        return acc + ratio_lookup[unigram_bucket] + ratio_lookup[bigram_bucket]

    return (
        aggregate(_bigrams(tokens), lit(0.0), add_log_ratios)
        / greatest(size(tokens), lit(1))
        / 2
    )


def _compute_quality_metrics(
    docs: DataFrame, passthrough: Column, log_ratios: Sequence[float], threshold: float
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each row, returning `passthrough` as the `carried` column."""
    tokenized = with_columns_evaluated_once(
        docs.select(passthrough.alias("carried"), text_or_empty()),
        words=extract_matches("text", r"\S+"),
        tokens=extract_matches("text", TOKEN),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
    )
    metrics = {
        "n_words": size("words").cast("long"),
        "word_chars": length(concat_ws("", "words")).cast("long"),
        "n_symbols": regexp_count("text", lit(SYMBOL)).cast("long"),
        "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast("long"),
        "n_repeat_words": _count_repeated_words(col("words"), col("windows")).cast(
            "long"
        ),
    }
    windowed = with_columns_evaluated_once(
        tokenized, windows=_sorted_windows(col("words"))
    )
    scored = with_columns_evaluated_once(
        windowed, **metrics, log_ratio=_mean_log_ratio(col("tokens"), log_ratios)
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    fails_heuristics = (col("n_words") < MIN_WORDS) | is_repetitive
    passes_filter = ~fails_heuristics & (col("log_ratio") >= threshold)
    return scored.select(
        "carried",
        *metrics,
        fails_heuristics.alias("base_failed"),
        passes_filter.alias("kept"),
        "log_ratio",
    )


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Evaluate the quality of each row independently, including rows with a null or duplicate `doc_id`.

    Words are delimited by ASCII whitespace. Returns `doc_id` and:
    * `n_words`, `word_chars` (total code points in words) and `n_symbols`;
    * `n_dup_lines`: non-blank lines that duplicate an earlier line;
    * `n_repeat_words`: words in three-word windows that occur more than once;
    * `base_failed`: fewer than 50 words, or more than half of them repeated;
    * `kept`: not `base_failed`, and `log_ratio` at or above the threshold.
    A text with no words has all-zero metrics and fails.
    """
    return _compute_quality_metrics(
        docs, col("doc_id"), log_ratios, threshold
    ).withColumnRenamed("carried", "doc_id")


def filter_by_quality(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns without a join."""
    return (
        _compute_quality_metrics(docs, struct("*"), log_ratios, threshold)
        .filter("kept")
        .select("carried.*")
    )
