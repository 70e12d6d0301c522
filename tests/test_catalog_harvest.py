"""Tests for catalog harvesting against a small fake service."""

import json

from stocktake.plans.catalog_harvest import harvest_catalog, make_client_service
from stocktake.sources.tables import read_table
from tests.support import assert_rows


def test_writes_listings_and_logs_failed_calls(spark, output):
    responses = {
        ("workspaces", None): [
            {"Workspace Id": "w", "Workspace Name": "Team"},
            {"workspace_id": "x", "workspace_name": "Locked"},
            {
                "workspace_id": "admin",
                "workspace_name": "Admin",
                "workspace_type": "AdminInsights",
            },
        ],
        ("datasets", "w"): [
            {"Dataset ID": "d", " Dataset Name ": "Sales", "Extra": [1]}
        ],
        ("reports", "w"): [
            {
                "report_id": "r",
                "report_name": "R",
                "report_type": "PowerBIReport",
                "dataset_id": "d",
            },
            {"report_id": "p", "report_name": "P", "report_type": "PaginatedReport"},
        ],
        ("columns", "d"): [{"Table Name": "T", "Field Name": "c", "Is Hidden": True}],
        ("measures", "d"): [{"Table Name": "T", "Field Name": "m", "Formula": "1"}],
        ("datasources", "d"): [{"datasourceType": "File"}],
        ("report_objects", "r"): [
            {"table_name": "T", "object_name": "m", "object_type": "Measure"}
        ],
        ("report_layout", "r"): {"sections": []},
    }

    def client(call_name, workspace_id, item_id):
        if workspace_id in ("x", "admin") or call_name == "tables":
            raise PermissionError("Call failed\nCaused by\nNo access")
        if call_name == "expressions":
            return "<html>"
        return json.dumps(responses.get((call_name, item_id or workspace_id), []))

    calls = harvest_catalog(make_client_service(lambda: client, connections=2), output)

    assert calls.count() == 1 + 2 * 2 + 7 + 2
    assert_rows(
        calls.filter("failed").select("call_name", "workspace_id", "brief"),
        [
            ("datasets", "x", "No access"),
            ("reports", "x", "No access"),
            ("tables", "w", "No access"),
            ("expressions", "w", "The response is not a JSON list"),
        ],
    )
    assert_rows(
        read_table(spark, output.root, "model_fields").drop("column_type", "data_type"),
        [("d", "T", "c", False, True, None), ("d", "T", "m", True, None, "1")],
    )
    assert_rows(
        read_table(spark, output.root, "datasets").selectExpr(
            "* EXCEPT (scan_errors)", "scan_errors.call_name"
        ),
        [
            (
                "d",
                "Sales",
                "w",
                '[{"datasourceType": "File"}]',
                ("expressions", "tables"),
            )
        ],
    )
    assert_rows(
        read_table(spark, output.root, "reports").select(
            "dataset_id", "listed_objects", "layout_json"
        ),
        [("d", (("T", "m", "Measure"),), '{"sections": []}'), (None, None, None)],
    )
