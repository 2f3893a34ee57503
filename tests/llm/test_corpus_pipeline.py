"""End-to-end tests for the corpus pipeline. All documents in this module are synthetic."""

import corpus_pipeline
from tablewright.sources.outputs import Outputs
from tests.llm.support import EDGE_CASE_TEXTS, random_text, make_partitioned_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = random_text("item", 30)
BOILERPLATE = random_text("boilerplate", 55)


def write_input_tables(spark, data_dir, docs, high_quality_ids):
    rows = [
        (doc_id, text, None, ["web", "web", "web", None][(doc_id or 0) % 4], None)
        for doc_id, text in docs
    ]
    make_partitioned_df(spark, rows, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [*((doc_id, 1, 0) for doc_id in high_quality_ids), (None, None, None)]
    make_partitioned_df(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    make_partitioned_df(spark, [(0, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    clean_docs = {doc_id: random_text(doc_id, 150, 10**6) for doc_id in range(40)} | {
        40: random_text("long", 20_000, 10**6)
    }
    dirty_docs = {
        50: random_text("junk", 300, 10**6).upper().replace(" ", "!! "),
        60: f"{random_text(60, 80)}\n{BOILERPLATE}",
        61: f"{BOILERPLATE}\n{random_text(61, 80)}",
        70: f"{clean_docs[3]} and a few more",
        80: f"{random_text(80, 70)} {ITEM} {random_text(81, 20)}",
    }
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=90),
        (5, clean_docs[5]),
        (None, random_text("no id", 90)),
    ]
    write_input_tables(
        spark,
        tmp_path,
        [*clean_docs.items(), *dirty_docs.items(), *edge_cases],
        range(0, 41, 2),
    )
    mixture = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    outputs = Outputs.of(spark, "corpus_pipeline", f"{tmp_path}/out")
    stage_dfs = [outputs.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(df.columns == corpus_pipeline.COLUMNS for df in stage_dfs)
    filtered, trimmed, deduped, decontaminated = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )
    assert set(filtered) == set(trimmed) == {*clean_docs, 60, 61, 70, 80, None}
    assert {
        doc_id for doc_id in filtered if filtered[doc_id].text != trimmed[doc_id].text
    } == {61}
    assert (trimmed[61].text, trimmed[61].n_chars) == (
        random_text(61, 80),
        len(random_text(61, 80)),
    )
    assert set(deduped) == {*clean_docs, 60, 61, 80} and set(decontaminated) == {
        *clean_docs,
        60,
        61,
    }
    assert sorted(row.position for row in mixture) == list(range(len(decontaminated)))
    assert all(row[:5] == decontaminated[row.doc_id] for row in mixture)
    assert (
        abs(
            sum(row.source is None for row in mixture)
            - 43 * 12**0.5 / (12**0.5 + 31**0.5)
        )
        < 4
    )


def test_empty_corpus_produces_empty_mixture(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [])
    mixture = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        mixture.columns == [*corpus_pipeline.COLUMNS, "epoch", "position"]
        and mixture.isEmpty()
    )
