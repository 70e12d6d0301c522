"""Tests for estate operators against hand-computed or brute-force results on synthetic catalogs."""

import json
from collections.abc import Iterator
from itertools import combinations
from random import Random

import pytest

from stocktake.operators.estate import duplication, report_layouts, scores
from stocktake.plans.estate_analysis import Estate
from stocktake.queries import catalog, usage
from tests.support import assert_rows, write_input_tables, get_sorted_rows, table

WORKSPACES = [("w", "Team", None)]


def make_column_ref(entity: str, name: str) -> dict:
    return {
        "Column": {"Expression": {"SourceRef": {"Entity": entity}}, "Property": name}
    }


def report(visual: dict, dataset_id: str = "a") -> tuple:
    container = {"config": json.dumps({"singleVisual": visual})}
    layout = json.dumps({"sections": [{"visualContainers": [container]}]})
    return ("r", "Report", "PowerBIReport", "w", dataset_id, None, None, layout)


def test_finds_fields_at_any_depth_except_in_nested_lists(spark):
    nested_ref = make_column_ref("Sales", "Deep")
    for _ in range(400):
        nested_ref = {"rule": [nested_ref]}
    select = [
        make_column_ref("s", "Old") | {"Name": "Sales.New.Name"},
        make_column_ref("s", "Aliased"),
    ]
    objects = {"deep": nested_ref, "skipped": [[make_column_ref("Sales", "Hidden")]]}
    reports = table(
        spark,
        "reports",
        [report({"prototypeQuery": {"Select": select}, "objects": objects})],
    )

    assert_rows(
        report_layouts.count_field_refs(reports),
        [("r", "Column", "Sales", "Deep", 1), ("r", "Column", "Sales", "New.Name", 1)],
    )


def generate_wrong_type_variants(value) -> Iterator:
    """Yield every variant of a JSON value with one node replaced by a value of another type."""
    yield from [None, 7, True, "text", "", [], [7], [[]], {}, {"x": "y"}]
    if isinstance(value, dict):
        for key in value:
            yield from (
                value | {key: variant}
                for variant in generate_wrong_type_variants(value[key])
            )
    elif isinstance(value, list):
        yield from (
            [variant, *value] for variant in generate_wrong_type_variants(value[0])
        )


def test_analysis_tolerates_json_type_mismatches(spark, tmp_path):
    field = make_column_ref("Sales", "x")
    source = [{"Entity": "Sales"}]
    condition = {
        "From": source,
        "Where": [{"Condition": {"In": {"Expressions": [field]}}}],
    }
    filters = [{"name": "f", "expression": field, "filter": condition}]
    visual = {
        "projections": {"Y": [{"queryRef": "Sales.x"}]},
        "prototypeQuery": {
            "From": source,
            "Select": [field | {"Name": "Sales.\ud800"}],
        },
        "objects": field,
    }
    container = {"config": {"name": "v", "singleVisual": visual}, "filters": filters}
    page = {"displayName": "p", "filters": filters, "visualContainers": [container]}
    layouts = [
        json.dumps(layout)
        for layout in generate_wrong_type_variants({"sections": [page]})
    ]
    sources = generate_wrong_type_variants(
        [{"datasourceType": "Sql", "connectionDetails": {"server": "s"}}]
    )
    folder = write_input_tables(
        tmp_path,
        workspaces=WORKSPACES,
        datasets=[
            (f"d{i}", "D", "w", json.dumps(variant))
            for i, variant in enumerate(sources)
        ],
        reports=[
            (text, "R", "PowerBIReport", "w", "d0", None, None, text)
            for text in layouts
        ],
    )
    estate = Estate.from_folder(spark, folder)
    methods = {
        row.report_id: row.extraction_method
        for row in estate.extracted_reports.collect()
    }

    assert set(methods) == set(layouts) and get_sorted_rows(estate.datasources)
    assert methods[json.dumps({"sections": [7, page]})] == "None"


def test_only_estate_closure_matches_names_across_datasets(spark, tmp_path):
    folder = write_input_tables(
        tmp_path,
        workspaces=WORKSPACES,
        datasets=[("a", "A", "w"), ("b", "B", "w")],
        reports=[report({"objects": make_column_ref("Sales", "x")})],
        model_dependencies=[
            ("a", "Measure", "x", "'Sales'[x]", "Measure", "Sales", "'Sales'[y]"),
            ("b", "Measure", "y", "'Sales'[y]", "Table", "Stock", "'Stock'"),
            ("a", "Measure", "y", "'Sales'[y]", "Calc Column", "Sales", "'Sales'[z]"),
        ],
    )
    closure_a = [
        ("Table", "Sales", 0),
        ("Column", "'Sales'[x]", 0),
        ("Measure", "'Sales'[y]", 1),
    ]

    assert_rows(
        usage.dataset_usage_closure(spark, folder), [("a", *row) for row in closure_a]
    )
    assert_rows(
        usage.used_object_closure(spark, folder),
        [
            ("Table", "Stock", False),
            *[(kind, name, hops == 0) for kind, name, hops in closure_a],
        ],
    )


def test_scores_round_half_up_and_handle_empty_datasets(spark):
    datasets = table(
        spark,
        "dataset_id string, dataset_name string, workspace_id string, workspace_name string,"
        " datasource_json string",
        [("ties",), ("empty",), ("unlisted",)],
    )
    usage_flags = table(
        spark,
        "dataset_id string, object_type string, is_used boolean",
        [("ties", "Table", True)] * 16
        + [("ties", "Column", i < 201) for i in range(400)],
    )
    edges = [(1, "ties", "t", "a", "t", "b"), (2, "unlisted", "t", "a", "u", "a")]
    relationships = table(spark, "model_relationships", edges)
    reports = table(spark, "reports", [])

    assert_rows(
        scores.build_dataset_context(
            datasets, usage_flags, relationships, reports
        ).select(
            "dataset_id",
            "relationship_health",
            "usage_efficiency",
            "optimization_score",
        ),
        [("ties", 0.063, 0.503, 33.23), ("empty", 0, 1, 50), ("unlisted", 0, 1, 90)],
    )


def test_drops_malformed_datasource_and_subsequent_entries(spark, tmp_path):
    sources = [
        {
            "datasourceType": "AzureBlobs",
            "connectionDetails": {"account": "acme", "domain": "example"},
        },
        {"gatewayId": None, "connectionDetails": None},
        {"datasourceType": "Sql", "connectionDetails": None},
        {"datasourceType": "File"},
    ]
    payloads = {"a": json.dumps(sources), "b": "[{", "c": "[]", "d": ""}
    folder = write_input_tables(
        tmp_path,
        workspaces=WORKSPACES,
        datasets=[(k, "D", "w", v) for k, v in payloads.items()],
    )

    assert_rows(
        catalog.normalized_datasources(spark, folder).select(
            "dataset_id",
            "has_datasource",
            "datasource_type",
            "source_name",
            "gateway_id",
        ),
        [
            ("a", True, "AzureBlobs", "acme.example", ""),
            ("a", True, "Unknown", None, None),
            ("b", False, "ERROR", None, None),
            ("d", False, None, None, None),
        ],
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_similar_pairs_match_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(duplication, "BLOCK_MEMBERS", 4)
    rng = Random(7)
    base_sets = [set(rng.sample(range(60), size)) for size in (1, 4, 5, 10, 25, 40)]
    sets = {
        f"d{i:03d}": rng.choice(base_sets)
        ^ set(rng.sample(range(200), rng.randint(0, 3)))
        for i in range(200)
    }
    fields = table(
        spark, "model_fields", [(key, "T", str(f)) for key in sets for f in sets[key]]
    )
    similarities = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]

    expected = [row for row in similarities if row[3] >= threshold]
    assert {threshold, 1} < {row[3] for row in expected}
    groups = duplication.group_duplicates(duplication.compute_fingerprints(fields))
    assert_rows(duplication.find_similar_pairs(groups, fields, threshold), expected)
