import numpy as np
from tablewright.operators.partials import MAX_COLLECT_BYTES, sum_partials


def test_large_partial_sums_are_aggregated_before_collect(spark, monkeypatch):
    input_df = spark.range(60, numPartitions=6)
    collected_tables = []
    original_to_arrow = type(input_df).toArrow

    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(input_df), "toArrow", to_arrow_spy)
    sums = sum_partials(
        input_df,
        lambda batch: [(0, np.array([batch.num_rows]))],
        size=MAX_COLLECT_BYTES,
    )
    assert sums[0].tolist() == [60] and [
        table.num_rows for table in collected_tables
    ] == [1]
