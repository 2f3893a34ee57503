"""Scan text for credentials with a trigram index, using only DataFrame functions.

Each rule's regex runs only on documents that satisfy its trigram query. Rules with no required
trigrams, such as a run of hexadecimal digits, run on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    collect_list,
    concat,
    inline_outer,
    length,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewright.llm.columns import extract_matches, text_or_empty
from tablewright.llm.trigrams import (
    MATCH_ALL,
    search_postings,
    build_trigram_postings,
    trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one type of secret.

    Reports the leftmost, non-overlapping matches whose capture `group` has at least `least_length` characters.
    The pattern must behave the same in Java and Python, and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", ASSIGNMENT, group=2, least_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"(?i)authorization: bearer [A-Za-z0-9+/_.~=-]{16,}"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)
RULES = (*BASE_RULES, *FORMAT_RULES)


def _verified(rule: SecretRule, rule_index: int, is_candidate: Column) -> Column:
    """Return a candidate's regex matches, each with its ordinal, length and end offset from the previous match end."""
    matches = arrays_zip(
        split("text", rule.pattern).alias("before"),
        extract_matches("text", rule.pattern).alias("whole"),
        extract_matches("text", rule.pattern, rule.group).alias("value"),
    )

    def to_match_struct(match: Column, ordinal: Column) -> Column:
        return struct(
            lit(rule_index).alias("rule"),
            ordinal.alias("ordinal"),
            length(match["whole"]).alias("length"),
            (length(match["before"]) + length(match["whole"])).alias("advance"),
            when(length(match["value"]) >= rule.least_length, rule.kind).alias("kind"),
        )

    return when(
        is_candidate & col("text").rlike(rule.pattern),
        transform(matches, to_match_struct),
    ).otherwise(array())


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scan each document for secrets and return its `doc_id` and `spans`, an array of (`kind`, `start`, `end`).

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start, then by rule
    order; spans of different kinds may overlap. Null or empty text has no spans. Rows are deduplicated on
    `doc_id` and text, and each distinct pair produces one result, even if its ID is null.
    """
    texts = docs.select("doc_id", text_or_empty()).withColumn(
        "row", xxhash64("doc_id", "text")
    )
    queries = {
        rule.pattern: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    candidates = search_postings(build_trigram_postings(texts, "row"), "row", queries)
    rule_matches = [
        _verified(
            rule,
            i,
            (
                array_contains("satisfied", rule.pattern)
                if rule.pattern in queries
                else lit(True)
            ),
        )
        for i, rule in enumerate(rules)
    ]
    # The window and both aggregations reuse the join's partitioning.
    matches = (
        texts.join(candidates, "row", "left")
        .select("row", "doc_id", inline_outer(concat(*rule_matches)))
        .distinct()
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("row", "doc_id", "rule").orderBy("ordinal")
    )
    span = struct((col("end") - col("length")).alias("start"), "rule", "kind", "end")
    spans = sort_array(collect_list(when(col("kind").isNotNull(), span)))
    output_spans = transform(
        spans,
        lambda span: struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return (
        matches.withColumn("end", end_offset)
        .groupBy("row", "doc_id")
        .agg(output_spans.alias("spans"))
        .drop("row")
    )
