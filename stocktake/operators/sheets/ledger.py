"""Build the daily ledger of stock, deliveries and sales, and the reports derived from it.

A series is one fuel at one site. It has at most one row per calendar day, so window partitions
stay small. The ledger is already partitioned by site, so these windows also need no shuffle.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stocktake.functions import products
from stocktake.operators.sheets.cells import Period
from stocktake.operators.sheets.daily import (
    deduplicate_date_columns,
    build_site_strips,
    unpack_strips,
)
from stocktake.operators.sheets.layout import SheetLayout
from stocktake.operators.sheets.sections import ACTUAL_SALES, LOADS, READINGS

SERIES_KEY = ["city", "site", "fuel"]
MEASURES = {"stock": READINGS, "delivered": LOADS, "sold": ACTUAL_SALES}

THREE_WEEK_WINDOW_DAYS = 21
TWO_MONTH_WINDOW_DAYS = 60

# Approximate quantiles have a relative rank error of at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _total_or_tank_sum(section_name: str) -> Column:
    """Return the section's reported total if present, otherwise the sum of its individual tanks."""
    in_section = f"section_name = '{section_name}'"
    return F.expr(
        f"""coalesce(max(amount) FILTER (WHERE {in_section} AND is_total),
                               sum(amount) FILTER (WHERE {in_section} AND NOT is_total))"""
    )


def build_daily_ledger(cells: DataFrame, period: Period, *measures: str) -> DataFrame:
    """Return one row per series and day with a value for any of the `measures` (default: all).

    Only the sections needed for the requested measures are located and read.
    """
    measure_sections = {name: MEASURES[name] for name in measures or MEASURES}
    layout = SheetLayout(cells, list(measure_sections.values()))
    strips = build_site_strips(
        layout, layout.sections, deduplicate_date_columns(layout.dates(period))
    )
    return aggregate_daily_measures(
        strips, {name: section.name for name, section in measure_sections.items()}
    )


def aggregate_daily_measures(
    strips: DataFrame, measure_sections: dict[str, str]
) -> DataFrame:
    """Aggregate strips into one row per series and day.

    `measure_sections` maps each output measure column to the name of its source section.
    """
    return (
        unpack_strips(
            strips.withColumn("fuel", products.extract_fuel_type(F.col("product")))
        )
        .filter("amount IS NOT NULL")
        .groupBy(*SERIES_KEY, "sheet_date")
        .agg(
            *[
                _total_or_tank_sum(section).alias(name)
                for name, section in measure_sections.items()
            ]
        )
    )


def daily_series_window() -> WindowSpec:
    """Return a per-series window whose range frames are measured in calendar days."""
    return Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("sheet_date"))


def reconcile_stock(ledger: DataFrame) -> DataFrame:
    """Compare the next morning's stock with stock plus deliveries minus sales.

    A negative `stock_gap` means missing fuel or a data entry error; `running_gap` distinguishes the
    two, because a mistyped reading cancels out on the following day.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("sheet_date")
    return (
        ledger.withColumn(
            "next", F.lead(F.struct("sheet_date", "stock")).over(series_window)
        )
        .filter("next.sheet_date = sheet_date + 1")
        .selectExpr(
            *SERIES_KEY,
            "sheet_date",
            "stock + coalesce(delivered, 0) - sold AS expected_stock",
            "next.stock AS next_stock",
        )
        .withColumn("stock_gap", F.expr("next_stock - expected_stock"))
        .filter("stock_gap IS NOT NULL")
        .withColumn("running_gap", F.sum("stock_gap").over(series_window))
    )


def days_of_supply(ledger: DataFrame) -> DataFrame:
    """Compute days of supply from the latest stock and mean sales over the preceding three weeks."""
    latest_stock_date = F.expr("max(if(stock IS NOT NULL, sheet_date, NULL))")
    in_lookback = (
        f"datediff(stock_date, sheet_date) BETWEEN 1 AND {THREE_WEEK_WINDOW_DAYS}"
    )
    return (
        ledger.withColumn(
            "stock_date", latest_stock_date.over(Window.partitionBy(*SERIES_KEY))
        )
        .filter(
            f"datediff(stock_date, sheet_date) BETWEEN 0 AND {THREE_WEEK_WINDOW_DAYS}"
        )
        .groupBy(*SERIES_KEY, "stock_date")
        .agg(
            F.expr("max(stock) FILTER (WHERE sheet_date = stock_date) AS stock"),
            F.expr(f"count(sold) FILTER (WHERE {in_lookback}) AS sales_days"),
            F.expr(f"avg(sold) FILTER (WHERE {in_lookback}) AS daily_rate"),
        )
        .withColumn("days_left", F.expr("if(daily_rate > 0, stock / daily_rate, NULL)"))
    )


def compute_rolling_sales(ledger: DataFrame) -> DataFrame:
    """Compute three-week and two-month rolling averages of actual sales, ignoring missing days."""
    three_week_window = daily_series_window().rangeBetween(
        1 - THREE_WEEK_WINDOW_DAYS, 0
    )
    two_month_window = daily_series_window().rangeBetween(1 - TWO_MONTH_WINDOW_DAYS, 0)
    return ledger.filter("sold IS NOT NULL").select(
        *SERIES_KEY,
        "sheet_date",
        "sold",
        F.avg("sold").over(three_week_window).alias("avg_3_weeks"),
        F.count("sold").over(three_week_window).alias("days_3_weeks"),
        F.avg("sold").over(two_month_window).alias("avg_2_months"),
        F.count("sold").over(two_month_window).alias("days_2_months"),
    )


def compute_monthly_totals(ledger: DataFrame) -> DataFrame:
    """Sum the gallons delivered and sold per fuel and month at site, city and overall level."""
    site_months = ledger.groupBy(
        *SERIES_KEY, F.trunc("sheet_date", "month").alias("month_start")
    ).agg(
        F.sum("delivered").alias("delivered"),
        F.sum("sold").alias("sold"),
        F.count("*").alias("site_days"),
    )
    fuel_month_key = ["fuel", "month_start"]
    grouping_sets = [
        ["city", "site", *fuel_month_key],
        ["city", *fuel_month_key],
        fuel_month_key,
    ]
    return (
        site_months.groupingSets(grouping_sets, "city", "site", *fuel_month_key)
        .agg(
            F.sum("delivered").alias("delivered"),
            F.sum("sold").alias("sold"),
            F.count("*").alias("site_count"),
            F.sum("site_days").alias("site_days"),
        )
        .selectExpr(
            """CASE WHEN city IS NULL THEN 'all' WHEN site IS NULL THEN 'city' ELSE 'site' END
               AS total_level""",
            "*",
        )
    )


def estimate_sales_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of daily site sales per fuel and month using a quantile sketch."""
    return (
        ledger.filter("sold IS NOT NULL")
        .groupBy("fuel", F.trunc("sheet_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("sold", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "fuel",
            "month_start",
            "value_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )
