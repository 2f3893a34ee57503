import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablewright.__main__ import main
from tablewright.plans.ingest import ingest_weather_files, snapshot_files
from tablewright.runtime import get_checkpoint_dir
from tablewright.sources.delimited import read_inferring_types
from tablewright.sources.outputs import Outputs, new_version_path
from tablewright.sources.tables import (
    WEATHER_SCHEMA,
    is_binary,
    read_labelled_sales,
    read_table,
)
from tests.support import make_df


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "out"))


def test_read_returns_latest_complete_output_version(spark, outputs):
    for size in (1, 2):
        outputs.table("rows", spark.range(size))
    Path(new_version_path(f"{outputs.folder}/rows")).mkdir()
    assert outputs.read("rows").count() == 2
    with pytest.raises(FileNotFoundError):
        outputs.read("other")


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_output_dir_is_stable_across_sessions(spark):
    first_dir, second_dir = (
        Outputs.of(spark.newSession(), "job").folder for _ in range(2)
    )
    assert first_dir == second_dir and not first_dir.startswith(
        get_checkpoint_dir(spark)
    )
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"),
        conf={"spark.sql.warehouse.dir": "hdfs:///w"},
    )
    assert (
        Outputs.of(cluster_session, "job").folder == "hdfs:///w/tablewright/outputs/job"
    )


def test_filters_on_labels_and_doubles_are_pushed_down(spark, small_tables):
    dfs_by_filter = {
        "IsNotNull(item_outlet_sales)": read_labelled_sales(spark, small_tables),
        "In(y, [0,1])": read_table(spark, small_tables, "churn_accounts").filter(
            is_binary("y")
        ),
        "GreaterThan(y,0.0)": read_table(
            spark, small_tables, "daily_series", col("y") > 0
        ),
    }
    for pushed_filter, df in dfs_by_filter.items():
        assert (
            pushed_filter
            in df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("PushedFilters")[2]
        )


def test_csv_round_trip_preserves_text_except_null_markers(spark, outputs):
    # Synthetic strings chosen to cover CSV edge cases.
    texts = [
        " lead",
        "trail ",
        " ",
        '"',
        '""',
        'a";"b',
        "\\",
        'x\\"',
        "a\tb",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "end\r",
    ]
    texts += ["#hash", "\ufeffmark", "猫 🐈 кіт", "na", " NA", "long;" * 20_000]
    null_markers = ["", "NA", "NaN", "null", None]
    df = make_df(
        spark, id=list(range(len(texts + null_markers))), text=texts + null_markers
    )
    snapshot_df = snapshot_files(
        outputs.csv("files", df, sep=";", quoteAll=True), outputs, sep=";"
    )
    assert [row.text for row in sorted(snapshot_df.collect())] == texts + [None] * len(
        null_markers
    )


def test_schema_inference_uses_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "key,small,big,ratio,code,late,empty\n1,1,1,1,1,1,\n2,NA,2,2,007,2,\n"
    )
    (tmp_path / "b.csv").write_text(
        "key,small,big,ratio,code,late,empty\n3,-3,9999999999,2.5e3,3,3 ,NA\n"
    )
    df = read_inferring_types(spark, str(tmp_path), at_least={"key": "bigint"})
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]


def write_weather_file(
    directory: Path, reports: list[dict], columns: list[str] | None = None
) -> str:
    columns = columns or StructType.fromDDL(WEATHER_SCHEMA).names
    lines = [
        columns,
        *([str(report.get(name, "")) for name in columns] for report in reports),
    ]
    (directory / "reports.csv.gz").write_bytes(
        gzip.compress("".join(",".join(line) + "\n" for line in lines).encode())
    )
    return str(directory / "reports.csv.gz")


def test_ingest_quarantines_invalid_reports_and_is_idempotent(outputs, tmp_path):
    valid_report = {
        "obs_id": 1,
        "obs_date": "2020-01-05",
        "location_name": '" a, b "',
        "min_temp": "NaN",
        "rain_tomorrow": "No",
    }
    invalid_overrides = [
        {"obs_date": "2020-1-5", "rain_tomorrow": ""},
        {"rain_tomorrow": ""},
        {"rain_tomorrow": "yes"},
    ]
    source_path = write_weather_file(
        tmp_path,
        [
            valid_report,
            valid_report,
            *(
                {**valid_report, **override, "obs_id": i}
                for i, override in enumerate(invalid_overrides, 2)
            ),
        ],
    )
    ingest_weather_files(source_path, outputs)
    loaded_df, quarantined_df = ingest_weather_files(source_path, outputs)
    assert loaded_df.select("obs_id", "location_name", "min_temp").collect() == [
        (1, " a, b ", None)
    ]
    assert dict(quarantined_df.select("obs_id", "status").collect()) == {
        2: "bad_date",
        3: "no_label",
        4: "bad_label",
    }


def test_ingest_fails_on_header_mismatch(outputs, tmp_path):
    columns = [
        name.replace("rainfall", "snowfall")
        for name in StructType.fromDDL(WEATHER_SCHEMA).names
    ]
    with pytest.raises(Py4JJavaError, match="snowfall"):
        ingest_weather_files(
            write_weather_file(tmp_path, [{"obs_id": 1}], columns), outputs
        )


def test_cli_lists_and_runs_jobs(spark, small_tables, tmp_path, capsys):
    main(["list"])
    assert "series_forecast: " in capsys.readouterr().out
    main(
        [
            "run",
            "decade_totals_pivot",
            "--data",
            small_tables,
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        "sales_1990s"
        in Outputs.of(spark, "decade_totals_pivot", str(tmp_path))
        .read("result")
        .columns
    )
