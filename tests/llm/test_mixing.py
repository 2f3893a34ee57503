from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.jobs import source_mixture
from tablewright.llm.mixing import (
    earliest_deadline_first,
    mix_sources,
    temperature_weights,
)
from tests.llm.support import collect_sorted_rows, has_native_plan, make_partitioned_df
from tests.support import collect_to_pandas

SCHEMA = "doc_id long, source string"
SIZES = {"hot": 600, "small": 7, "mid": 90, None: 40, "unwanted": 5}
ROWS = list(enumerate(source for source, size in SIZES.items() for _ in range(size)))
WEIGHTS = {"hot": 11, "small": 1, "mid": 5, None: 2, "unwanted": 0, "absent": 9}


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from([1, 1, 2, 3, 7, 60]), min_size=1, max_size=12))
def test_schedule_keeps_each_source_within_one_block_of_target(weights):
    block_counts = np.zeros(len(weights), int)
    period = sum(weights)
    for num_slots, (source, block_index) in enumerate(
        earliest_deadline_first(weights), start=1
    ):
        assert block_index == block_counts[source]
        block_counts[source] += 1
        assert (
            np.abs(block_counts * period - num_slots * np.array(weights)).max() < period
        )


def test_mixture_preserves_source_weights_in_every_prefix(spark):
    schedule = collect_to_pandas(
        mix_sources(make_partitioned_df(spark, ROWS, SCHEMA), WEIGHTS, block_docs=3),
        "position",
    )
    assert sorted(schedule.doc_id[schedule.epoch == 0]) == list(range(len(ROWS)))
    assert (
        schedule[schedule.source == "unwanted"].position.isna().all()
        and (schedule.key == "clash").all()
    )
    mixture = schedule[schedule.in_mix].fillna({"source": "null"})
    assert mixture.position.to_list() == list(range(len(ROWS)))
    assert ((mixture.release <= mixture.slot) & (mixture.slot < mixture.deadline)).all()
    for source, weight in {"hot": 11, "small": 1, "mid": 5, "null": 2}.items():
        assert (
            (mixture.source == source).cumsum() - (mixture.position + 1) * weight / 19
        ).abs().max() < 3
        sampled_ids = mixture.doc_id[mixture.source == source].to_list()
        size = SIZES.get(source, 40)
        assert (
            len(set(sampled_ids[:size])) == len(sampled_ids[:size])
            and sampled_ids[size:] == sampled_ids[: max(0, len(sampled_ids) - size)]
        )


def test_order_depends_on_seed_not_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            mix_sources(
                make_partitioned_df(session, rows, SCHEMA), WEIGHTS, 100, seed=seed
            ),
            "doc_id",
            "position",
        )
        for session, rows, seed in (
            (spark, ROWS, 0),
            (other_session, ROWS[::-1], 0),
            (spark, ROWS, 1),
        )
    )
    assert baseline == repartitioned != reseeded


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_partitioned_df(
        spark, [(1, "a"), (1, "a"), (None, "a"), (None, "a"), (2, None)], SCHEMA
    )
    assert temperature_weights(docs_df, resolution=30) == {"a": 20, None: 10}
    mixture = mix_sources(docs_df, {"a": 4, None: 1}, block_docs=1).collect()
    assert Counter(row.doc_id for row in mixture) == {1: 2, None: 2, 2: 1}
    assert sorted(row.position for row in mixture) == list(range(5))
    assert (
        mix_sources(docs_df.limit(0), temperature_weights(docs_df.limit(0))).collect()
        == []
    )
    with pytest.raises(ValueError):
        mix_sources(docs_df, {"a": 0.5})


def test_job_schedules_all_documents_without_python_udfs(spark, small_tables):
    schedule_df = source_mixture(spark, small_tables)
    assert has_native_plan(schedule_df)
    assert (
        schedule_df.where("epoch = 0").count()
        == schedule_df.where("in_mix").count()
        == 200
    )
