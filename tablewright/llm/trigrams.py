"""Build a trigram inverted index and compile regexes into Boolean trigram queries that every match satisfies.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three-byte sequences of the
lowercased text, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    length,
    lit,
    lower,
    sequence,
    size,
    substring,
    when,
)

from tablewright.llm.columns import with_columns_evaluated_once

# A subpattern that matches more strings than this is left unconstrained, which only adds candidates.
MAX_EXACT_STRINGS = 32
REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean AND or OR of trigrams and subqueries."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Build a predicate that checks whether an array of trigrams satisfies the query."""
        conditions = (
            (
                array_contains(doc_trigrams, p)
                if isinstance(p, str)
                else p.holds(doc_trigrams)
            )
            for p in self.parts
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, ())


def _all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    distinct = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in distinct else TrigramQuery(False, distinct)


def _contains_any(strings: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(strings)
    )


def _union_strings(alternatives: list[set[str] | None]) -> set[str] | None:
    strings = None if None in alternatives else set().union(*alternatives)
    return strings if strings and len(strings) <= MAX_EXACT_STRINGS else None


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_EXACT_STRINGS:
        return None
    return {head + tail for head in heads for tail in tails}


def _sequence_exact_strings(items: Iterable[tuple]) -> set[str] | None:
    return reduce(_cross_concat, (_exact_strings(*item) for item in items), {""})


def _exact_strings(opcode: object, operand: object) -> set[str] | None:
    """Return all lowercased strings that a regex node matches, or None unless they form a small ASCII-only set."""
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if operand < 128 else None
    if opcode is syntax.RANGE and operand[1] < 128:
        return {chr(code).lower() for code in range(operand[0], operand[1] + 1)}
    if opcode is syntax.IN:
        return _union_strings([_exact_strings(*member) for member in operand])
    if opcode is syntax.BRANCH:
        return _union_strings(
            [_sequence_exact_strings(branch) for branch in operand[1]]
        )
    if opcode is syntax.SUBPATTERN:
        return _sequence_exact_strings(operand[-1])
    if opcode in REPEAT_OPCODES and operand[:2] == (0, 1):
        return _union_strings([{""}, _sequence_exact_strings(operand[-1])])
    return {""} if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else None


def _sequence_query(items: Iterable[tuple]) -> TrigramQuery:
    """Build a query requiring one exact string from each enumerable run of nodes, plus the other nodes' subqueries."""
    required, run_strings = [], {""}
    for opcode, operand in items:
        node_strings = _exact_strings(opcode, operand)
        if extended := _cross_concat(run_strings, node_strings):
            run_strings = extended
            continue
        required.append(_contains_any(run_strings))
        run_strings = node_strings or {""}
        if opcode is syntax.BRANCH:
            required.append(_any_of(map(_sequence_query, operand[1])))
        elif opcode is syntax.SUBPATTERN or (
            opcode in REPEAT_OPCODES and operand[0] > 0
        ):
            required.append(_sequence_query(operand[-1]))
    return _all_of([*required, _contains_any(run_strings)])


def trigram_query(pattern: str) -> TrigramQuery:
    """Compile a regex into a query that every matching text satisfies, or `MATCH_ALL` if no trigram is required."""
    return _sequence_query(syntax.parse(pattern))


def build_trigram_postings(docs: DataFrame, key_col: str) -> DataFrame:
    """Build an inverted index of the `text` column, with one (`trigram`, key) row per occurrence.

    To reuse the index across searches, store its distinct rows by trigram. When it is queried directly, the search
    filter is pushed down to the scan, so postings for other trigrams are never shuffled.
    """
    lowercased = with_columns_evaluated_once(
        docs.select(key_col, "text"), folded=lower("text").cast("binary")
    )
    starts = explode(sequence(lit(1), length("folded") - 2))
    exploded = lowercased.filter(length("folded") >= 3).select(
        key_col, "folded", starts.alias("start")
    )
    return exploded.select(
        substring("folded", col("start"), 3).cast("string").alias("trigram"), key_col
    )


def search_postings(
    postings: DataFrame, key_col: str, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each key that matches any query, with the query names in `satisfied`. No query may be `MATCH_ALL`.

    All posting lists are intersected in one aggregation by key, so a long posting list does not cause task skew.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    trigrams_by_key = (
        postings.filter(col("trigram").isin(query_trigrams))
        .groupBy(key_col)
        .agg(collect_set("trigram").alias("present"))
    )
    matched_names = array(
        *[when(query.holds(col("present")), name) for name, query in queries.items()]
    )
    satisfied = array_compact(matched_names.cast("array<string>")).alias("satisfied")
    return trigrams_by_key.select(key_col, satisfied).filter(size("satisfied") > 0)
