"""Classification rules for a sheet's product labels. Labels are expected to be trimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktake.functions.text import strip

# Fuel grades tracked in the sheets, and the three included in every monthly export.
FUELS = ("87", "88", "91", "dsl", "racing", "red")
MAIN_FUELS = ("87", "91", "dsl")


def is_fuel(label: Column) -> Column:
    """Check whether the label contains a fuel grade (case-sensitive)."""
    return label.rlike("|".join(FUELS))


def is_fuel_in_any_case(label: Column) -> Column:
    """Check whether the label contains a fuel grade (case-insensitive)."""
    return is_fuel(F.lower(label))


def is_main_fuel(label: Column) -> Column:
    """Check whether the label exactly matches one of the main fuels."""
    return label.isin(*MAIN_FUELS)


def main_fuel(label: Column) -> Column:
    """Return the first entry of `MAIN_FUELS` that the label contains, or null if none match."""
    lowercase_label = F.lower(label)
    return F.coalesce(
        *[F.when(lowercase_label.contains(fuel), fuel) for fuel in MAIN_FUELS]
    )


def is_total(label: Column) -> Column:
    """Check whether the label marks a total row, which sums a product's tanks."""
    return F.lower(label).contains("total")


def extract_fuel_type(label: Column) -> Column:
    """Extract the fuel type shared by tank and total rows: "87" for both "87" and "87 Total"."""
    return strip(F.replace(F.lower(label), F.lit("total")))


def base_product(label: Column) -> Column:
    """Return the product name for a total label. Other labels are returned unchanged."""
    return F.when(is_total(label), extract_fuel_type(label)).otherwise(label)
