"""Tests for benchmark contamination detection. All benchmark questions in this module are synthetic."""

import pandas as pd

from tablewright.llm.decontamination import find_contamination
from tablewright.llm.jobs import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    collect_sorted_rows,
    sample_documents,
    make_partitioned_df,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and meets {1} there. On the way back {5} walks {3} {4} more than {1} does. "
    "How far has {6} walked in all?"
)
ORIGINAL_ITEM = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "3", "12", "miles", "Alice", "she"
)
SHORT_ITEM = "Which river flows through Ulmbach?"
LONG_ITEM = " ".join(
    f"term{first}{second}" for first in "abcdef" for second in "abcdefghij"
)
PURCHASE_ITEM = "Anna Maria Berg bought thirty-one red apples from Old Joe and paid for them with two dollars"
BENCHMARK = [
    *enumerate(
        [ORIGINAL_ITEM, SHORT_ITEM, LONG_ITEM, "Yes or no", None, "", PURCHASE_ITEM], 1
    ),
    (1, ORIGINAL_ITEM),
    (None, "la " * 9),
]
LONG_ITEM_WORDS = LONG_ITEM.split()
CASES = {
    "verbatim": (ORIGINAL_ITEM, (1, 1.0, False)),
    "shouted": (ORIGINAL_ITEM.upper(), (1, 1.0, False)),
    "repunctuated": (ORIGINAL_ITEM.lower().replace(" ", " —\n"), (1, 1.0, False)),
    "new values": (
        QUESTION_TEMPLATE.format(
            "Émile", "Zoe", "1,250.5", "seven", "km", "Émile", "he"
        ),
        (1, 1.0, True),
    ),
    "a name changes midway": (
        QUESTION_TEMPLATE.format("Carl", "Zoe", "4", "9", "km", "Dan", "he"),
        None,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Carl", "Carl", "4", "9", "km", "Carl", "he"),
        None,
    ),
    "values of several words": (
        QUESTION_TEMPLATE.format(
            "Mary Ann",
            "Jean-Luc O'Neill",
            "twenty-five",
            "two hundred",
            "km",
            "Mary Ann",
            "she",
        ),
        (1, 1.0, True),
    ),
    "a long name changes midway": (
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Li Wu", "forty two", "two hundred", "km", "Ann Mary", "he"
        ),
        None,
    ),
    "after a capital word": (f"Question {ORIGINAL_ITEM}", (1, 1.0, False)),
    "long names become short": (
        "Ida bought 4 red apples from Tom and paid for them with 9 euros",
        (7, 1.0, True),
    ),
    "short item": (SHORT_ITEM.lower(), (2, 1.0, False)),
    "short item with other names": ("Which river flows through Paris?", None),
    "fifteen words": (" ".join(LONG_ITEM_WORDS[20:35]), (3, 0.25, False)),
    "twelve words": (" ".join(LONG_ITEM_WORDS[20:32]), None),
    "a word put in": (
        " ".join([*LONG_ITEM_WORDS[:30], "indeed", *LONG_ITEM_WORDS[30:]]),
        (3, 1.0, False),
    ),
    "too generic": ("Yes or no", None),
    "item without id": ("la " * 500, (None, 1.0, False)),
    "end of a long text": (
        f"{random_text(0, 30_000)} {ORIGINAL_ITEM}",
        (1, 1.0, False),
    ),
}


def test_detects_contamination_only_with_consistent_slot_values(any_spark):
    rows = [
        (doc_id, f"{random_text(doc_id, 30)} {text} {random_text(-doc_id, 9)}")
        for doc_id, (text, _) in enumerate(CASES.values())
    ]
    docs = make_partitioned_df(
        any_spark,
        [*rows, rows[0], (None, ORIGINAL_ITEM), *enumerate(EDGE_CASE_TEXTS, start=100)],
    )
    matches = collect_sorted_rows(
        find_contamination(
            docs, make_partitioned_df(any_spark, BENCHMARK, BENCHMARK_SCHEMA)
        )
    )
    assert len(matches) == len({doc_id for doc_id, *_ in matches})
    assert {list(CASES)[match[0]]: match[1:] for match in matches} == {
        name: expected for name, (_, expected) in CASES.items() if expected
    }


def test_ngram_windows_do_not_cross_document_boundaries(spark):
    docs = (
        make_partitioned_df(spark, enumerate(LONG_ITEM_WORDS))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert (
        find_contamination(
            docs, make_partitioned_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_empty_inputs_have_no_contamination(spark):
    assert (
        find_contamination(
            make_partitioned_df(spark, []),
            make_partitioned_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert (
        find_contamination(
            make_partitioned_df(spark, [(1, ORIGINAL_ITEM)]),
            make_partitioned_df(spark, [], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, tables):
    items = (
        pd.read_parquet(f"{tables}/benchmark.parquet")
        .set_index("item_id")
        .text.str.lower()
        .to_dict()
    )
    lowercase_docs = {doc_id: text.lower() for doc_id, text in sample_documents(tables)}
    expected = {
        doc_id: [item_id for item_id in items if items[item_id] in text]
        for doc_id, text in lowercase_docs.items()
    }
    actual = benchmark_contamination(spark, tables).collect()
    assert {row.doc_id: row.item_ids for row in actual} == expected
    assert any(expected.values()) and all(
        row.contaminated == bool(row.item_ids) for row in actual
    )
