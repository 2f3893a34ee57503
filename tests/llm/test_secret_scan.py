"""All credentials in this module are fake test data."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.jobs import secret_scan
from tablewright.llm.secret_scan import RULES, SecretRule, find_secrets
from tablewright.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    search_postings,
    build_trigram_postings,
    trigram_query,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    collect_sorted_rows,
    has_native_plan,
    make_partitioned_df,
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    SecretRule("assign", ASSIGNMENT_PATTERN, 2, 6),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *(
        "PassWord",
        "token",
        "API_KEY",
        "apikey",
        "secret",
        "toKen",
        "ſecret",
        '"',
        "=",
        " : ",
        " ",
        "\n",
        "é😀",
        "abc",
    ),
    *(
        "token=token: abcdefg",
        "AKIA",
        "AKIA" + "Q" * 15,
        "0123456789ab",
        "ghp_" + "x" * 36,
        "://me:madeup@host",
    ),
    *(
        "-----BEGIN RSA PRIVATE KEY-----",
        "xoxb-" + "0" * 10,
        "Authorization: Bearer " + "z" * 16,
    ),
]


def spans_by_brute_force(text, rules):
    matches = (
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.least_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def satisfies(query: TrigramQuery, text: str) -> bool:
    clause_results = (
        clause in text.lower() if isinstance(clause, str) else satisfies(clause, text)
        for clause in query.parts
    )
    return all(clause_results) if query.needs_all else any(clause_results)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    text_with_many_secrets = (
        f"{random_text(0, 20_000)} " + "token = abcdef0123456789abcdef0123 " * 3000
    )
    return [
        *EDGE_CASE_TEXTS,
        text_with_many_secrets,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(300)),
    ]


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in RULES),
        r"ab(cd|ef)+gh?i",
        r"(abc.*|x+)yz",
        r"a[^b]cd(?:éfg){0,3}",
    ],
)
@settings(max_examples=20, deadline=None, database=None)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert satisfies(
        trigram_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)),
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_index_returns_documents_with_all_trigrams_of_any_alternative(spark):
    docs_df = make_partitioned_df(
        spark,
        enumerate(
            [
                "a TOKEN",
                "tok oke ken",
                "tok oke",
                "secr ret",
                "sécret",
                "secret",
                "",
                None,
            ]
        ),
    )
    candidates_df = search_postings(
        build_trigram_postings(docs_df, "doc_id"),
        "doc_id",
        {"word": trigram_query("token|secret")},
    )
    assert collect_sorted_rows(candidates_df) == [
        (0, ["word"]),
        (1, ["word"]),
        (5, ["word"]),
    ]


def test_spans_match_full_scan(spark, texts):
    rows = [
        *enumerate(texts),
        (8, texts[8]),
        (8, "secret=abcdef"),
        (None, "token=123456"),
        (None, None),
    ]
    secrets_df = find_secrets(make_partitioned_df(spark, rows))
    assert has_native_plan(secrets_df)
    expected = sort_rows(
        (doc_id, spans_by_brute_force(text, RULES)) for doc_id, text in set(rows)
    )
    assert (
        sort_rows(
            (row.doc_id, list(map(tuple, row.spans))) for row in secrets_df.collect()
        )
        == expected
    )


def test_job_counts_and_digests_match_reference_rules(spark, texts, tmp_path):
    make_partitioned_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = secret_scan(spark, str(tmp_path)).collect()
    assert len(results) == len(texts)
    for row in results:
        expected_spans = [
            ":".join(map(str, span))
            for span in spans_by_brute_force(texts[row.doc_id], REFERENCE_RULES)
        ]
        assert row[1:4] == tuple(
            sum(span.startswith(rule.kind) for span in expected_spans)
            for rule in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))


def test_handles_empty_input_and_non_indexable_rules(spark):
    assert find_secrets(make_partitioned_df(spark, [])).collect() == []
    assert find_secrets(
        make_partitioned_df(spark, [(1, "x 12")]), [SecretRule("digits", "[0-9]+")]
    ).first().spans == [("digits", 2, 4)]
