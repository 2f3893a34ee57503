from tablewright.operators.links import TARGETS, Links


def test_with_target_values_resolves_all_links_including_hot_target(tight_spark):
    keys_df = tight_spark.range(-200, 200, numPartitions=3)
    links = Links(
        keys_df.selectExpr(
            "id", f"slice(array(7L, -id - 1, id), 1, 1 + pmod(int(id), 3)) AS {TARGETS}"
        )
    )
    result = links.with_target_values(
        links.rows, keys_df.selectExpr("id", "id / 2"), "values"
    )
    expected = {
        key: [3.5, (-key - 1) / 2, key / 2][: 1 + key % 3] for key in range(-200, 200)
    }
    assert links.tasks > 1 and dict(result.select("id", "values").collect()) == expected
