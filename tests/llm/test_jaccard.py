import itertools
import random

import pytest

from tablewright.llm.components import connected_components
from tablewright.llm.jaccard import JaccardJoin
from tablewright.llm.jobs import near_duplicate_components
from tablewright.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    collect_sorted_rows,
    sample_documents,
    make_partitioned_df,
    split_words,
)


def shingles(text, width=5):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def similar_pairs_by_brute_force(rows, width=5, threshold_percent=75):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in sorted(rows)]
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in itertools.combinations(shingle_sets, 2)
        if x and y
    )
    return [
        (a, b, overlap / (total_size - overlap))
        for a, b, overlap, total_size in overlaps
        if 100 * overlap >= threshold_percent * (total_size - overlap)
    ]


def label_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def components_by_brute_force(rows):
    labels = label_components(dict(rows), similar_pairs_by_brute_force(set(rows)))
    return sort_rows(
        (doc_id, len(shingles(text)), labels[doc_id]) for doc_id, text in rows
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"x{rng.randrange(30)}"
        ] * rng.randrange(2)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Build near-duplicates around the threshold, a transitive chain, texts dominated by a shared passage, and edge cases."""
    rng = random.Random(4)
    unique_words = [f"n{i}" for i in range(400)]
    long_text = random_text("long", 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "one two",
        "ONE\ttwo ",
        "one two three four",
        long_text,
        apply_random_edits(long_text, 300, rng),
    ]
    texts += [
        apply_random_edits(random_text(seed, 30 + 15 * seed), rng.randrange(8), rng)
        for seed in range(8)
        for _ in range(20)
    ]
    texts += [" ".join(unique_words[start : start + 60]) for start in range(0, 200, 7)]
    texts += [" ".join(unique_words[300 : 300 + length]) for length in (7, 8, 12)] + [
        "a b " * 9,
        "b a " * 20,
        "a " * 7,
    ]
    texts += [
        f"{random_text('passage', 60)} {random_text(f'tail{suffix_length}', suffix_length)}"
        for suffix_length in range(4, 30)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_components_match_brute_force(any_spark, corpus):
    rows = [*corpus, corpus[40]]
    components_df = JaccardJoin.of(
        make_partitioned_df(any_spark, [*rows, (None, "one")])
    ).components()
    assert collect_sorted_rows(components_df) == components_by_brute_force(rows)


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 50)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, corpus, width, percent):
    min_id_by_text = {text: doc_id for doc_id, text in sorted(corpus, reverse=True)}
    expected = similar_pairs_by_brute_force(
        zip(min_id_by_text.values(), min_id_by_text), width, percent
    )
    assert any(jaccard == percent / 100 for *_, jaccard in expected)
    join = JaccardJoin.of(make_partitioned_df(spark, corpus), width, percent)
    assert collect_sorted_rows(join.pairs()) == sort_rows(expected)
    assert collect_sorted_rows(join.membership()) == sort_rows(
        (doc_id, min_id_by_text[text]) for doc_id, text in corpus if split_words(text)
    )


def test_large_near_duplicate_cluster_verifies_few_candidates_per_document(
    spark, monkeypatch
):
    rng = random.Random(5)
    original_verify = JaccardJoin._verified
    candidate_counts = []
    original_words = [f"n{i}" for i in range(150)]
    # Each copy is a near-duplicate of the original, but few are near-duplicates of each other.
    edits = enumerate([[], *(rng.sample(original_words, 3) for _ in range(600))])
    rows = [
        (
            n,
            " ".join(
                f"x{n}" if word in changed_words else word for word in original_words
            ),
        )
        for n, changed_words in edits
    ]

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    assert {
        row.component_id
        for row in JaccardJoin.of(make_partitioned_df(spark, rows))
        .components()
        .collect()
    } == {0}
    assert sum(candidate_counts) < 10 * len(rows)


def test_job_matches_brute_force_on_sample_data(spark, small_tables):
    components_df = near_duplicate_components(spark, small_tables)
    assert components_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert collect_sorted_rows(components_df) == components_by_brute_force(
        sample_documents(small_tables)
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin.of(make_partitioned_df(spark, [])).components().collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = [
        *itertools.pairwise(rng.sample(range(100), 100)),
        *((200, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)]
    expected = label_components(itertools.chain(*edges), edges)
    components_df = connected_components(
        create_local_df(spark, edges * 2, "a long, b long"), partitions=3
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        (node, label) for node, label in expected.items() if node != label
    )
