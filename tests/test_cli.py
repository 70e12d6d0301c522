"""End-to-end tests for the CLI."""

import json

import pytest

from stocktake.cli import main
from tests import sample_sheet
from tests.support import assert_rows


def test_extracts_sheets_from_csv_files(spark, tmp_path, output):
    (tmp_path / "sheets").mkdir()
    (tmp_path / "sheets" / "Port Ash.csv").write_text(sample_sheet.SAMPLE_CSV)
    common_args = ["--csv", "--data", str(tmp_path / "sheets"), "--output", output.root]

    main(["extract-sheets", *common_args, "--as-of", "2025-09-29"])
    main(["validate-sheets", *common_args])

    loads = spark.read.csv(output.path("fuel_loads"), header=True)
    assert_rows(loads, [("2025-09-29", "Port Ash", "Oak Mart", "87", "500.0")])
    assert spark.read.parquet(output.path("site_structure")).count() == 2


def test_load_staging_reads_steps_from_file(spark, odd_folder, tmp_path, output):
    steps_path = tmp_path / "steps.json"
    steps_path.write_text(json.dumps([{"step": "select", "columns": ["place_id"]}]))
    source_path = f"{odd_folder}/stg_mobility.parquet"

    main(
        [
            "load-staging",
            "--source",
            source_path,
            "--steps",
            str(steps_path),
            "--table",
            "t",
            "--output",
            output.root,
        ]
    )
    assert spark.read.parquet(output.path("t")).columns == ["place_id"]


def test_saves_result_under_query_name(odd_folder, output, capsys):
    main(
        [
            "query",
            "expression_step_usage",
            "--data",
            odd_folder,
            "--output",
            output.root,
        ]
    )
    assert output.has("expression_step_usage") and "Group" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", ["query nothing --data x", "migrate --analysis x"]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main([*arguments.split(), "--output", "y"])
