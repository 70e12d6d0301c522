"""Tests for selecting the datasets a job processes. All catalogs are synthetic."""

from pathlib import Path

import pytest

from stocktake.cli import main
from stocktake.plans import (
    dataset_selection,
    load_review,
    migration,
    script_run,
    warehouse_load,
)
from stocktake.plans.dataset_selection import Selection
from stocktake.plans.estate_analysis import Estate
from tests.support import assert_rows, write_input_tables, table

JOBS = {
    "migrate": lambda estate, output, ids: migration.run_migration(output, output, ids),
    "export": lambda estate, output, ids: migration.export_load_scripts(
        output, estate.listing("staging_columns"), output, ids
    ),
    "discover": lambda estate, output, ids: script_run.discover_scripts(
        output.spark, output.root, ids
    ),
    "run scripts": lambda estate, output, ids: script_run.run_scripts(
        estate.listing("script_files"), output, ids
    ),
    "run queries": warehouse_load.run_load_queries,
    "load": warehouse_load.load_warehouse,
    "audit loads": load_review.audit_loads,
    "trace loads": load_review.trace_loads,
    "patch": lambda estate, output, ids: migration.patch_schemas(
        output, estate.listing("script_files"), output, ids
    ),
}


@pytest.fixture(scope="module")
def estate(spark, tmp_path_factory):
    folder = write_input_tables(
        tmp_path_factory.mktemp("selection"),
        datasets=zip("abc"),
        script_files=[
            (f"sql_scripts/{ds_id}/{ds_id}_create_tables.sql", "") for ds_id in "abc"
        ],
    )
    return Estate.from_folder(spark, folder)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("ids", [[], (), set(), [None], iter(())])
def test_jobs_reject_empty_id_list(estate, output, job, ids):
    with pytest.raises(ValueError):
        JOBS[job](estate, output, ids)
    assert not Path(output.root).exists()


def test_dataframe_without_ids_selects_nothing(spark, estate, output):
    null_ids_df = table(spark, "dataset_id string", [(None,)])
    assert JOBS["run scripts"](estate, output, null_ids_df).isEmpty()


def test_rejects_ambiguous_selections(spark, output, tmp_path):
    with pytest.raises(TypeError):
        Selection.of(spark, "abc")
    with pytest.raises(ValueError):
        migration.run_migration(output, output, ["a"], all_datasets=True)
    (tmp_path / "ids").touch()
    with pytest.raises(SystemExit):
        main(
            [
                "load-warehouse",
                "--data",
                "x",
                "--output",
                "y",
                "--datasets",
                f"@{tmp_path}/ids",
            ]
        )


def test_short_lists_are_pushed_down_and_input_types_agree(
    spark, estate, monkeypatch, caplog
):
    datasets = estate.listing("datasets").select("dataset_id")
    ids = ["b", "typo", "a", "b"]
    pushed = Selection.of(spark, ids)
    assert (
        "In(dataset_id, [a,b,typo])"
        in pushed.narrow(datasets)._jdf.queryExecution().toString()
    )
    pushed.warn_of_absent(datasets, "entry")
    assert "1 selected datasets have no entry: typo" in caplog.text

    monkeypatch.setattr(dataset_selection, "PUSHED_IDS", 2)
    variants = [
        Selection.of(spark, source)
        for source in (ids, table(spark, "datasets", zip(ids)))
    ]
    for selection in (pushed, *variants):
        assert_rows(selection.narrow(datasets), zip("ab"))
        assert_rows(selection.covered(datasets), zip(set(ids)))
    assert_rows(Selection.of(spark, None).narrow(datasets), zip("abc"))
