"""Forecast daily sales for each site and fuel.

Weekly seasonality varies by site: a commuter station and a marina peak on different days. The model
is therefore fitted per series, as a level times a weekday factor. It uses window aggregates over
the ledger's existing partitions, so all series are fitted in one pass without a shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stocktake.operators.sheets.ledger import SERIES_KEY, THREE_WEEK_WINDOW_DAYS

# The full history is used, with exponential decay: fast for the level, slow for weekly seasonality.
LEVEL_HALF_LIFE_DAYS = 7
WEEK_HALF_LIFE_DAYS = 364

MIN_RECENT_VALUES = 14

# Values more than this factor above or below the median are treated as data entry errors.
OUTLIER_FACTOR = 4


def _decay_weight(half_life_days: int) -> Column:
    return F.expr(f"if(trusted IS NULL, NULL, pow(2, day / {half_life_days}))")


def _weighted_weekday_mean(series_window: WindowSpec) -> Column:
    """Return the exponentially weighted mean for the row's weekday.

    Reuses the series window, because partitioning by weekday would require another sort.
    """

    def sum_for_weekday(value_sql: str, weekday: int) -> Column:
        return F.expr(f"sum(if(pmod(day, 7) = {weekday}, {value_sql}, NULL))").over(
            series_window
        )

    means = [
        F.try_divide(
            sum_for_weekday("trusted * fade", day), sum_for_weekday("fade", day)
        )
        for day in range(7)
    ]
    return F.array(means)[F.expr("pmod(day, 7)")]


def forecast_sales(ledger: DataFrame, cutoff: date, horizon: int = 14) -> DataFrame:
    """Forecast the `horizon` days after `cutoff` from all sales up to and including that date.

    Only series with enough values in the last three weeks are forecast; the mean of those values is
    the `baseline`. Later sales are returned as `actual` for evaluation and never used for fitting.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    inlier_condition = (
        f"sold BETWEEN typical / {OUTLIER_FACTOR} AND typical * {OUTLIER_FACTOR}"
    )
    weighted_sales = (
        ledger.selectExpr(
            *SERIES_KEY, "sold", f"datediff(sheet_date, DATE '{cutoff}') AS day"
        )
        .filter(f"sold IS NOT NULL AND day <= {horizon}")
        .withColumn(
            "typical",
            F.expr("median(if(day <= 0 AND sold > 0, sold, NULL))").over(series_window),
        )
        .withColumn(
            "trusted",
            F.expr(f"if(day <= 0 AND (sold = 0 OR {inlier_condition}), sold, NULL)"),
        )
        .withColumn("fade", _decay_weight(WEEK_HALF_LIFE_DAYS))
        .withColumn("usual", _weighted_weekday_mean(series_window))
        .withColumn("weight", _decay_weight(LEVEL_HALF_LIFE_DAYS))
    )
    recent_filter = f"FILTER (WHERE day <= 0 AND day > -{THREE_WEEK_WINDOW_DAYS})"
    weekday_means_sql = ", ".join(
        f"max(usual) FILTER (WHERE pmod(day, 7) = {day})" for day in range(7)
    )
    actuals_sql = ", ".join(
        f"max(sold) FILTER (WHERE day = {day})" for day in range(1, horizon + 1)
    )
    models = (
        weighted_sales.groupBy(*SERIES_KEY)
        .agg(
            F.expr(f"count(sold) {recent_filter} AS recent_values"),
            F.expr(f"avg(sold) {recent_filter} AS baseline"),
            F.expr("try_divide(sum(weight * trusted), sum(weight * usual)) AS level"),
            F.expr(f"array({weekday_means_sql}) AS week"),
            F.expr(f"array({actuals_sql}) AS actuals"),
        )
        .filter(f"recent_values >= {MIN_RECENT_VALUES}")
    )
    return models.selectExpr("*", "posexplode(actuals) AS (offset, actual)").selectExpr(
        *SERIES_KEY,
        f"DATE '{cutoff}' + (offset + 1) AS forecast_date",
        "round(greatest(coalesce(level * week[(offset + 1) % 7], baseline), 0), 3) AS forecast",
        "baseline",
        "actual",
    )
