"""Detect benchmark items in a corpus, including variants with different numbers, names or units.

Texts are tokenized into terms, ignoring punctuation. A template replaces each number, unit, pronoun and name (any
other term with a capital letter) with a typed placeholder. Document windows are hash-joined to item windows in
three forms: case-folded verbatim text, word-level templates, and phrase-level templates in which a phrase such as
"Mary Ann" or "twenty-five" fills one slot. Template windows that align an item at the same document offset count
only if they fill its slots consistently: a value repeated in the item always has the same replacement, and
distinct names remain distinct.

A Bloom filter of the item windows is applied before the join, so the corpus is scanned once and not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    collect_set,
    exists,
    flatten,
    sequence,
    size,
    when,
    xxhash64,
)

from tablewright.llm.bloom import BloomFilter, broadcast_bloom_filter
from tablewright.llm.columns import text_or_empty
from tablewright.llm.tokens import (
    BYTE_KINDS,
    extend,
    lookup_indices,
    to_list_array,
    counts_to_offsets,
    chunk_batches,
    places,
    terms,
)
from tablewright.runtime import materialize

LITERAL, PRONOUN, NAME, NUMBER, UNIT = range(5)
VERBATIM, WORD_SLOTS, PHRASE_SLOTS = range(3)
# English words treated as slots, matched case-insensitively.
SLOT_WORDS = {
    PRONOUN: "he him his himself she her hers herself",
    NUMBER: "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million",
    UNIT: "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft "
    "yard yards mile miles mph kph mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons "
    "ml liter liters litre litres cup cups gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros yen rupee rupees percent degree degrees",
}
# `place` is a token offset in the window's canonical form; `first` and `last` are term offsets in the original text.
WINDOW_SCHEMA = "terms long, form long, place long, first long, last long, hash long, kinds array<byte>, values array<long>"

# Takes texts in one canonical form, a window length and all window hashes; returns a mask of the windows to keep.
WindowSelector = Callable[["Canonical", int, np.ndarray], np.ndarray]


class Canonical(NamedTuple):
    """Flattened tokens of a batch of texts: case-folded hashes, kinds, counts per text and `bounds` as term offsets."""

    values: np.ndarray
    kinds: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def _merge_adjacent_slots(words: Canonical, is_adjacent: np.ndarray) -> Canonical:
    """Merge each run of same-kind slots into one token, where `is_adjacent` links a word to the previous one."""
    is_boundary = np.append(
        ~is_adjacent
        | (words.kinds <= PRONOUN)
        | (words.kinds != np.roll(words.kinds, 1)),
        True,
    )
    is_boundary[counts_to_offsets(words.counts)] = True
    bounds = np.flatnonzero(is_boundary)
    values = np.add.reduceat(
        extend(places(np.diff(bounds)).view(np.uint64), words.values), bounds[:-1]
    )
    counts = np.diff(np.searchsorted(bounds, counts_to_offsets(words.counts)))
    return Canonical(values, words.kinds[bounds[:-1]], counts, bounds)


def canonical_forms(texts: pa.Array) -> dict[int, Canonical]:
    """Tokenize the texts into three forms: verbatim, one slot per typed term, and one slot per phrase."""
    folded = terms(texts)
    slot_terms = terms(pa.array(SLOT_WORDS.values()))
    slot_kinds = np.append(
        np.repeat(list(SLOT_WORDS), slot_terms.counts), LITERAL
    ).astype(np.int8)
    kinds = slot_kinds[lookup_indices(slot_terms.hashes, folded.hashes)]
    kinds[
        (kinds == LITERAL) & (folded.hashes != terms(texts, fold_case=False).hashes)
    ] = NAME
    kinds[folded.is_number] = NUMBER
    words = Canonical(folded.hashes, kinds, folded.counts, np.arange(len(kinds) + 1))
    separator, before_separator = (
        folded.data.take(folded.starts - offset, mode="clip") for offset in (1, 2)
    )
    is_adjacent = np.isin(separator, list(b" -'")) & (BYTE_KINDS[before_separator] > 0)
    verbatim = words._replace(kinds=np.full_like(kinds, LITERAL))
    return {
        VERBATIM: verbatim,
        WORD_SLOTS: words,
        PHRASE_SLOTS: _merge_adjacent_slots(words, is_adjacent),
    }


def _extract_windows(
    df: DataFrame, lengths: list[int], selector: WindowSelector
) -> DataFrame:
    """Return one row per selected window of the given lengths, passing through all columns except `text`."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            for form, text in canonical_forms(batch["text"]).items():
                offsets = counts_to_offsets(text.counts)
                term_offsets = text.bounds[offsets]
                tokens = np.where(
                    text.kinds == LITERAL, text.values, text.kinds.astype(np.uint64)
                )
                hashes = np.full(len(tokens) + 1, form, np.uint64)
                for length in range(1, max(lengths, default=0) + 1):
                    hashes = extend(hashes[:-1], tokens[length - 1 :])
                    if length not in lengths:
                        continue
                    starts = np.flatnonzero(selector(text, length, hashes))
                    rows = np.searchsorted(offsets, starts, side="right") - 1
                    in_bounds = starts + length <= offsets[rows + 1]
                    starts, rows = starts[in_bounds], rows[in_bounds]
                    token_idx = np.add.outer(starts, np.arange(length)).ravel()
                    sizes = np.full(len(starts), length)
                    passthrough = batch.drop_columns("text").take(rows)
                    yield pa.record_batch(
                        {
                            **dict(zip(passthrough.column_names, passthrough.columns)),
                            "terms": np.diff(term_offsets)[rows],
                            "form": np.full(len(starts), form),
                            "place": starts - offsets[rows],
                            "first": text.bounds[starts] - term_offsets[rows],
                            "last": text.bounds[starts + length]
                            - term_offsets[rows]
                            - 1,
                            "hash": hashes[starts].view(np.int64),
                            "kinds": to_list_array(text.kinds[token_idx], sizes),
                            "values": to_list_array(
                                text.values[token_idx].view(np.int64), sizes
                            ),
                        }
                    )

    return df.mapInArrow(
        generate_windows, f"{df.drop('text').schema.toDDL()}, {WINDOW_SCHEMA}"
    )


def _matching_windows(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int, min_literals: int
) -> DataFrame:
    """Join item windows to document windows on their hash, adding `doc_id`, `doc_place` and `doc_values`."""

    def is_informative(text: Canonical, length: int, hashes: np.ndarray) -> np.ndarray:
        literal_cumsum = counts_to_offsets(text.kinds == LITERAL)
        has_expected_length = np.repeat(
            np.minimum(text.counts, window_size) == length, text.counts
        )[: len(hashes)]
        return has_expected_length & (
            literal_cumsum[length:] - literal_cumsum[:-length] >= min_literals
        )

    items_df = benchmark_df.select(
        "item_id", xxhash64("text").alias("version"), text_or_empty()
    ).distinct()
    item_windows_df = materialize(
        _extract_windows(
            items_df, list(range(min_literals, window_size + 1)), is_informative
        )
    )
    counts_by_length = dict(item_windows_df.groupBy(size("values")).count().collect())
    num_windows = sum(counts_by_length.values())
    # Nearly every lookup is for an absent hash, so oversize the filter to keep false positives rare.
    bloom_words = broadcast_bloom_filter(
        item_windows_df.select("hash"), num_windows, 16 * num_windows
    )

    def is_candidate(text: Canonical, length: int, hashes: np.ndarray) -> np.ndarray:
        return BloomFilter(bloom_words.value).may_hold(hashes)

    doc_windows_df = _extract_windows(
        docs_df.select("doc_id", "text").dropna(), list(counts_by_length), is_candidate
    )
    return item_windows_df.join(
        doc_windows_df.selectExpr(
            "hash", "doc_id", "place AS doc_place", "values AS doc_values"
        ),
        "hash",
    )


def _is_consistent_mapping(slots: Column) -> Column:
    """Check that distinct (kind, value, replacement) triples map each value once and map names one-to-one."""

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    return all_distinct(slots["values"]) & all_distinct(
        F.filter(slots, lambda slot: slot["kinds"] == NAME)["doc_values"]
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 8,
    min_terms: int = 13,
    min_coverage: float = 0.5,
    min_literals: int = 4,
) -> DataFrame:
    """Find (`doc_id`, `item_id`) pairs whose matches cover at least `min_terms` or `min_coverage` of the item's terms.

    Also returns `coverage` as a fraction, and `reparameterised`, which is true when matches with substituted slot
    values cover more of the item than verbatim matches do. An item shorter than `window_size` must match in full.
    Windows with fewer than `min_literals` non-placeholder terms are ignored, so items that are null, empty or shorter
    than that never match. Rows with the same `doc_id` are evaluated together, and rows with a null `doc_id` are
    dropped. Items are deduplicated by id and text; `item_id` may be null.
    """

    def collect_union(arrays: Column | str) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    def meets_threshold(num_terms: Column) -> Column:
        return (num_terms >= min_terms) | (num_terms >= min_coverage * col("terms"))

    pair_keys = ["doc_id", "item_id", "version", "terms"]
    slots = F.filter(
        arrays_zip("kinds", "values", "doc_values"),
        lambda slot: slot["kinds"] > PRONOUN,
    )
    num_verbatim = size(collect_union(when(col("form") == VERBATIM, col("span"))))
    has_substitutions = bool_or(
        exists("slots", lambda slot: slot["values"] != slot["doc_values"])
    )
    num_covered = size(collect_union("span"))
    span_size = size("span")
    # A partial template match is not evidence of contamination if a longer match fills the slots inconsistently.
    has_longer_conflict = (
        F.max(when(~col("consistent"), span_size).otherwise(0)).over(
            Window.partitionBy(*pair_keys)
        )
        > span_size
    )
    return (
        _matching_windows(docs_df, benchmark_df, window_size, min_literals)
        .groupBy(*pair_keys, "form", col("doc_place") - col("place"))
        .agg(
            collect_union(sequence("first", "last")).alias("span"),
            collect_union(slots).alias("slots"),
        )
        .withColumn("consistent", _is_consistent_mapping(col("slots")))
        .withColumn(
            "refuted",
            has_longer_conflict
            & (col("form") != VERBATIM)
            & ~meets_threshold(span_size),
        )
        .filter(col("consistent") & ~col("refuted"))
        .groupBy(*pair_keys)
        .agg(
            num_covered.alias("covered"),
            (has_substitutions & (num_covered > num_verbatim)).alias("reparameterised"),
        )
        .filter(meets_threshold(col("covered")))
        .select(
            "doc_id",
            "item_id",
            (col("covered") / col("terms")).alias("coverage"),
            "reparameterised",
        )
    )
