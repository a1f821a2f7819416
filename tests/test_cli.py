"""Tests for the CLI and settings files."""

from __future__ import annotations

from datetime import date

import pytest

from cohortloom.cli import main
from cohortloom.jobs import JOBS, STREAMS
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.store import TableStore
from tests.made_up import write_delivery

ADMISSION = {"usubjid": "S1", "rfstdtc": date(2021, 6, 1)}


def test_settings_json_round_trip():
    assert (
        Settings.from_json(DEFAULT_SETTINGS.corrected().to_json())
        == DEFAULT_SETTINGS.corrected()
    )


def test_list_command_prints_all_jobs(capsys):
    main(["list"])
    job_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert job_names >= {*JOBS, *STREAMS}


def test_land_then_run(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(
        "USUBJID,RPTESTCD,RPSTRESC\nS1,PREGIND,N\nS1,PREGIND,Y\n"
    )
    data_dir = str(tmp_path / "pull")
    store_dir = str(tmp_path / "store")
    main(["land", "reproductive", str(tmp_path / "export.csv"), data_dir])
    main(["run", "import_pregnancy", data_dir, "--store", store_dir])
    assert "comorbid_pregnancy" in capsys.readouterr().out
    stored_df = TableStore.open(spark, data_dir, store_dir).read("import_pregnancy")
    assert stored_df.collect() == [("S1", True)]


def test_tables_command_prints_current_version_paths(spark, tmp_path, capsys):
    store = TableStore.open(spark, "unused", tmp_path)
    for table, n_rows in (
        ("subjects", 1),
        ("subjects", 2),
        ("quarantine/encounters", 3),
    ):
        store.write(table, spark.range(n_rows))
    (tmp_path / "unfinished" / "00000001-stopped").mkdir(parents=True)
    main(["tables", str(tmp_path)])
    table_paths = (line.split("\t") for line in capsys.readouterr().out.splitlines())
    row_counts = {
        table: spark.read.parquet(path).count() for table, path in table_paths
    }
    assert row_counts == {"subjects": 2, "quarantine/encounters": 3}


def test_job_uses_settings_file(spark, tmp_path):
    data_dir = write_delivery(tmp_path, demographics=[ADMISSION])
    settings_path = tmp_path / "settings.json"
    output_dir = str(tmp_path / "out")
    settings_path.write_text('{"pull_date": "2021-06-02"}')
    main(
        [
            "run",
            "admission_calendar",
            data_dir,
            "--settings",
            str(settings_path),
            "--output",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).first().embargo_length is True


def test_unknown_setting_is_rejected(tmp_path, capsys):
    (tmp_path / "settings.json").write_text('{"pul_date": "2021-06-02"}')
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "age_bands",
                "anywhere",
                "--settings",
                str(tmp_path / "settings.json"),
            ]
        )
    assert "pul_date" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_stream(tmp_path, capsys):
    data_dir = write_delivery(tmp_path, demographics=[ADMISSION])
    main(["stream", "weekly_admissions", data_dir, str(tmp_path / "job")])
    assert "2021-05-30" in capsys.readouterr().out
