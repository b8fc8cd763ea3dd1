"""Tests for the CLI and its configuration file."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from studyclock.cli import JOBS, STREAMS, main
from studyclock.config import Config
from studyclock.jobs.retry import RetryPolicy
from studyclock.settings import DEFAULTS
from studyclock.streaming import LatestReport
from tests.compare import collect_by_key
from tests.rows import write_feed_file, make_tat_metric, report, make_study

CLOCK_ARGS = ["--clock", "2025-06-03T10:00"]


def write_config(folder: Path, source: str) -> list[str]:
    config_path = folder / "studyclock.toml"
    config_path.write_text(
        f'source = "{source}"\ntime_zone = "UTC"\nclient_text = "elm"\n'
        "tat_limits = {CT = 5}\nretry = {retries = 0}\n"
    )
    return ["--config", str(config_path)]


@pytest.fixture
def config(spark, make_source, tmp_path):
    source = make_source(
        client_sites=[{"id": 1, "client_name": "Elm Clinic"}],
        studies=[make_study(1, datetime(2025, 6, 2)), make_study(2)],
        client_tat_metrics=[make_tat_metric(1, 6)],
    )
    return write_config(tmp_path, source)


def test_refresh_publishes_reports_as_sql_tables(spark, config, tmp_path):
    spark.sql("CREATE DATABASE elm")
    target_args = ["--destination", str(tmp_path), "--database", "elm"]
    assert main(["refresh", *config, *CLOCK_ARGS, *target_args]) == 0
    cases_df = spark.table("elm.report_case_detail")
    assert collect_by_key(cases_df, "study_id", "reported_tat_breach") == {1: 1}
    assert spark.table("elm.summary_volume_tat").first().breach_rows == 1


def test_refresh_exits_nonzero_when_a_report_fails(spark, tmp_path):
    config = write_config(tmp_path, str(tmp_path / "nowhere"))
    assert main(["refresh", *config, "--destination", str(tmp_path)]) == 1


def test_run_writes_output_and_folders_lists_obsolete_versions(
    spark, config, tmp_path, capsys
):
    run_args = [
        "run",
        "report_pending_cases",
        *config,
        *CLOCK_ARGS,
        "--destination",
        str(tmp_path),
    ]
    assert main([*run_args, "--output", f"{tmp_path}/result"]) == 0
    assert [
        row.study_id for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ] == [1]
    (first_write,) = (tmp_path / "report_pending_cases/data").iterdir()
    folders_args = ["folders", f"{tmp_path}/report_pending_cases"]
    main(folders_args)
    assert capsys.readouterr().out == f"{first_write}\n"

    main(run_args)
    assert "Elm Clinic" in capsys.readouterr().out
    main([*folders_args, "--obsolete"])
    assert capsys.readouterr().out == f"{first_write}\n"


def test_job_can_read_loaded_tables_instead_of_extracts(config, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "load_source_tables",
                *config,
                "--destination",
                f"{tmp_path}/loaded",
            ]
        )
        == 0
    )
    no_extracts_config = write_config(tmp_path, str(tmp_path / "nowhere"))
    assert (
        main(
            [
                "run",
                "study_labels",
                *no_extracts_config,
                "--loaded",
                f"{tmp_path}/loaded",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("CT Brain") == 2


def test_deidentified_export_requires_key_file(config, tmp_path):
    with pytest.raises(SystemExit, match="--key-file"):
        main(["run", "export_deidentified_cases", *config])
    # Dummy key, used only in this test.
    (tmp_path / "key").write_text("made-up\n")
    assert (
        main(
            [
                "run",
                "export_deidentified_cases",
                *config,
                "--key-file",
                f"{tmp_path}/key",
            ]
        )
        == 0
    )


def test_stream_processes_available_data_and_exits(spark, config, tmp_path):
    write_feed_file(tmp_path, "reports", [report(5, 1)])
    path_args = ["--landing", str(tmp_path), "--destination", f"{tmp_path}/latest"]
    assert main(["stream", "LatestReport", *config, *path_args]) == 0
    latest_df = LatestReport(spark, f"{tmp_path}/latest").read()
    assert collect_by_key(latest_df, "study_id", "report_id") == {1: 5}


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *JOBS,
        *STREAMS,
    ]


def test_example_config_matches_defaults():
    config = Config.read(Path(__file__).parents[1] / "studyclock.example.toml")
    assert (config.settings, config.retry) == (DEFAULTS, RetryPolicy())
    utc_offset = config.now() - datetime.now(UTC).replace(tzinfo=None)
    assert abs(utc_offset - timedelta(hours=5.5)) < timedelta(minutes=1)


def test_rejects_misspelt_config_key(tmp_path, capsys):
    config_path = tmp_path / "studyclock.toml"
    config_path.write_text('source = "x"\ntime_zone = "UTC"\nclient = "elm"\n')
    with pytest.raises(SystemExit):
        main(["run", "study_labels", "--config", str(config_path)])
    assert "client_text is missing; client is not a setting" in capsys.readouterr().err
