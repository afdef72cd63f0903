"""Test table formats, the shared directory, empty inputs and the CLI."""

from __future__ import annotations

import json
from datetime import datetime
from unittest.mock import MagicMock

import pytest

from floorglow import cli
from floorglow.jobs.scope import Period
from floorglow.plans import discover_queries
from floorglow.session import get_shared_dir
from floorglow.sources.folders import Folder
from floorglow.sources.partitions import replace_partitions
from floorglow.sources.tables import Tables, conform_to_schema
from tests.support.compare import assert_same_rows, list_data_files
from tests.support.dataset import Dataset
from tests.support.tables import merge_tables, make_measurement, model, make_site


@pytest.mark.parametrize(
    "file_format, options",
    [("orc", {}), ("json", {}), ("csv", {"header": "true", "sep": ";"})],
)
def test_reads_tables_in_non_parquet_formats(
    spark, make_tables, out, file_format, options
):
    measurements_df = make_tables(
        measurements=[
            make_measurement(at=0.25),
            make_measurement(site=None, vendor=None),
        ]
    )["measurements"]
    measurements_df.write.format(file_format).options(**options).save(
        f"{out}/measurements.{file_format}"
    )
    assert_same_rows(
        Tables(spark, out, file_format, options)["measurements"], measurements_df
    )


def test_connector_rows_are_cast_to_declared_schema(spark):
    timestamps = dict(date_time=1_759_147_200_250, loaded_at="2025-09-29 12:01:00")
    raw_record = (
        make_measurement() | timestamps | dict(id_campaign="7", rssi="n/a", extra=1)
    )
    (row,) = conform_to_schema(
        spark.createDataFrame([raw_record]), "measurements"
    ).collect()
    assert row.asDict() == make_measurement(at=0.25, delay=59.75, site=7, rssi=None)


def test_temporary_files_from_interrupted_first_write_are_not_committed(spark, out):
    df = spark.range(3).selectExpr("id", "1 AS site")
    df.drop("site").write.parquet(
        f"{out}/_temporary/0/task_202501010000_0001_m_000000/site=1"
    )
    replace_partitions(df, out, ["site"])
    assert spark.read.parquet(out).count() == 3


def test_publish_does_not_overwrite_existing_file(spark, out):
    folder = Folder(spark, out)
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert (folder.names(), folder.read_text("note")) == (["note"], "first")


@pytest.mark.parametrize("setting", [None, "hdfs://shared/checkpoints"])
def test_cluster_requires_configured_checkpoint_dir(setting):
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = setting
    if setting is None:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(mock_spark)
    else:
        get_shared_dir(mock_spark)
        mock_spark.sparkContext.setCheckpointDir.assert_called_once_with(setting)


def test_time_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        Period(datetime(2025, 9, 2), datetime(2025, 9, 1))


def test_all_queries_return_no_rows_on_empty_tables(spark, make_tables):
    with Dataset(spark.newSession(), make_tables().root) as empty_dataset:
        empty_dataset.start(*discover_queries().values())
        assert [
            name
            for name, query in discover_queries().items()
            if empty_dataset.arrow(query).num_rows
        ] == []


def test_cli_forwards_options_and_promoted_models(spark, make_tables, out, capsys):
    candidate_models = [
        model(2, cov_model="pure.nugget"),
        model(2, day=2, trend="1st", in_production=False),
    ]
    input_args = [
        "--tables",
        make_tables(
            **merge_tables(
                make_site(1), make_site(2) | dict(stored_models=candidate_models)
            )
        ).root,
    ]
    cli.main(["promote", *input_args, "--out", out])
    filter_args = ["--campaign", "2", "--start", "2025-09-30"]
    cli.main(
        [
            "daily-maps",
            *input_args,
            "--out",
            out,
            "--models",
            f"{out}/models",
            *filter_args,
            "--show",
            "5",
        ]
    )
    assert {path.parent.parent.name for path in list_data_files(f"{out}/surfaces")} == {
        "day=2025-09-30"
    }
    assert "2025-08-02" in capsys.readouterr().out


def test_cli_runs_queries_and_streaming_jobs(spark, make_tables, out):
    tables = make_tables(**make_site(1))
    cli.main(
        ["query", "area_legend", "--tables", tables.root, "--save", f"{out}/legend"]
    )
    assert spark.read.parquet(f"{out}/legend").first().label == "1. Left"
    tables["measurements"].write.parquet(f"{out}/landing")
    cli.main(
        [
            "stream",
            "sensor-days",
            "--tables",
            tables.root,
            "--landing",
            f"{out}/landing",
            "--out",
            f"{out}/live",
        ]
    )
    assert spark.read.parquet(f"{out}/live/table").count() == 16


def test_cli_supports_per_table_reader_options(spark, make_tables, tmp_path, out):
    tables = make_tables(**make_site(1))
    reader_options = {
        "measurements": dict(
            format="csv", sep=";", header="true", path=str(tmp_path / "feed")
        ),
        "sensors": dict(catalog_table="registry_for_the_test"),
    }
    tables["measurements"].write.save(**reader_options["measurements"])
    tables["sensors"].createOrReplaceTempView("registry_for_the_test")
    (tmp_path / "readers.json").write_text(json.dumps(reader_options))
    cli.main(
        [
            "extract",
            "--tables",
            str(tmp_path),
            "--readers",
            str(tmp_path / "readers.json"),
            "--out",
            out,
        ]
    )
    assert spark.read.text(out).count() == 64


def test_cli_lists_all_queries_with_descriptions(capsys):
    cli.main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_cli_reports_usage_error_for_unknown_client(make_tables, out, capsys):
    with pytest.raises(SystemExit):
        train_args = ["--run-date", "2025-10-01", "--client", "west"]
        cli.main(["train", "--tables", make_tables().root, "--out", out, *train_args])
    assert "Unknown client: west" in capsys.readouterr().err
