"""Convert an all-string staging table to a typed table, and define the mobility table's steps."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from stocktake.operators.migration.staging import Step, apply_steps
from stocktake.sources.sinks import OutputFolder

_LOCATION_COLUMNS = [
    "country_region_code",
    "country_region",
    "sub_region_1",
    "sub_region_2",
    "metro_area",
]
_PERCENTAGE_COLUMNS = [
    "retail_pct",
    "grocery_pct",
    "parks_pct",
    "transit_pct",
    "workplaces_pct",
    "residential_pct",
]

# Country and metro area rows are those with a null or empty `sub_region_1`.
COUNTRY_MOBILITY_STEPS = (
    {
        "step": "select",
        "columns": [*_LOCATION_COLUMNS, "report_date", *_PERCENTAGE_COLUMNS],
    },
    {"step": "filter", "condition": "sub_region_1 IS NULL OR sub_region_1 = ''"},
    {
        "step": "convert",
        "types": {"report_date": "date"}
        | dict.fromkeys(_PERCENTAGE_COLUMNS, "integer"),
    },
)

REGION_MOBILITY_STEPS = (
    {
        "step": "select",
        "columns": [
            "place_id",
            "country_region",
            "sub_region_1",
            "report_date",
            "retail_pct",
            "transit_pct",
        ],
    },
    {"step": "filter", "condition": "sub_region_1 <> ''"},
    {"step": "replace", "column": "sub_region_1", "old": " Province", "new": ""},
    {
        "step": "add",
        "column": "area_label",
        "expression": "country_region || ' / ' || sub_region_1",
    },
    {
        "step": "rename",
        "names": {"country_region": "country", "sub_region_1": "region_name"},
    },
    {
        "step": "convert",
        "types": {
            "report_date": "date",
            "retail_pct": "integer",
            "transit_pct": "integer",
        },
    },
)


def load_typed_table(
    staging: DataFrame,
    output: OutputFolder,
    table_name: str = "country_mobility",
    steps: Iterable[Step] = COUNTRY_MOBILITY_STEPS,
) -> DataFrame:
    """Apply the steps and save the result as `table_name`, overwriting any existing table."""
    return output.save(table_name, apply_steps(staging, steps))
