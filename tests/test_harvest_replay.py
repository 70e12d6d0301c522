"""Test that harvesting the replay service reproduces its source tables."""

from stocktake.plans.catalog_harvest import harvest_catalog
from stocktake.plans.estate_analysis import Estate
from stocktake.sources.sinks import OutputFolder
from tests.replayed_service import make_replay_service
from tests.support import get_sorted_rows


def test_round_trip(spark, sample_folder, tmp_path):
    harvest_catalog(
        make_replay_service(spark, sample_folder), OutputFolder(spark, str(tmp_path))
    )

    def collect_tables(estate: Estate) -> list[list[tuple]]:
        listings = ["tables", "fields", "relationships", "dependencies", "expressions"]
        return [
            get_sorted_rows(estate.listing("workspaces")),
            get_sorted_rows(estate.datasets.drop("scan_errors")),
            get_sorted_rows(
                estate.datasets.selectExpr("dataset_id", "inline(scan_errors)")
            ),
            get_sorted_rows(estate.reports.filter("report_type = 'PowerBIReport'")),
            *[
                get_sorted_rows(estate.scanned_listing(f"model_{name}"))
                for name in listings
            ],
        ]

    actual, expected = (
        Estate.from_folder(spark, path) for path in (str(tmp_path), sample_folder)
    )
    assert collect_tables(actual) == collect_tables(expected)
