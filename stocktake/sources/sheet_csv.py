"""Read headerless, all-text CSV sheets of any width into a long-format table of cells.

Spark's CSV reader needs the column count in advance, supports only one null marker and does not
number records. Parsing with regular expressions avoids these limits and stays in the JVM. All
quantifiers in the patterns are possessive, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.functions.nested import bind
from stocktake.sources.file_tree import FileTree
from stocktake.sources.paths import exists

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+[^,\r\n]*+'
_RECORD_PATTERN = (
    rf"(?<![^\r\n])(?![ \t]*+(?:[\r\n]|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
_OPENING_QUOTE_PATTERN = r'"(?<![^,\r\n]")'


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read `<city>.csv` files as downloads, using modification time as `fetched_at`.

    A zero-byte file is treated as an unreadable download.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    tree = FileTree(spark, folder)
    return tree.read(tree.files().filter("endswith(file_path, '.csv')")).select(
        F.xxhash64("file_path", "modified_micros").alias("download_id"),
        F.regexp_extract("file_path", r"([^/]*)\.csv\z", 1).alias("city"),
        F.expr(
            "timestampadd(MICROSECOND, modified_micros, TIMESTAMP_NTZ '1970') AS fetched_at"
        ),
        F.lit(200).alias("http_status"),
        F.regexp_replace("file_text", r"\A\x{FEFF}", "").alias("csv_text"),
        F.xxhash64("file_path").alias("origin"),
    )


def _csv_text_error(outline: Column) -> Column:
    """Validate CSV text in which each quoted section is masked by one placeholder character."""
    records = F.filter(F.split(outline, r"[\r\n]+"), lambda line: line.rlike(r"[^ \t]"))
    comma_counts = F.transform(
        records,
        lambda line: F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))),
    )
    shape_error = bind(
        comma_counts,
        lambda counts: F.when(F.get(counts, 0).isNull(), "no records").when(
            F.array_max(counts) > F.get(counts, 0), "a record is longer than the first"
        ),
    )
    return F.when(outline.rlike(_OPENING_QUOTE_PATTERN), "unclosed quote").otherwise(
        shape_error
    )


def download_error() -> Column:
    """Return a download's error message based on `http_status` and `csv_text`, or null if valid."""
    status = F.col("http_status")
    masked_csv = F.regexp_replace(
        "csv_text", f'{_OPENING_QUOTE_PATTERN}{_QUOTED_CONTENT_PATTERN}"', "q"
    )
    return (
        F.when(status.isNull(), "no response")
        .when(status != 200, F.format_string("HTTP %d", status))
        .otherwise(bind(masked_csv, _csv_text_error))
    )


def _unquote(field: Column) -> Column:
    """Unquote a field that starts with a quote, keeping any text after the closing quote."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_cells(valid_downloads: DataFrame) -> DataFrame:
    """Explode `csv_text` into one row per non-null field.

    Each row has the download's other columns plus `row_idx`, `col_idx` and `cell_text`.
    """
    metadata_cols = [name for name in valid_downloads.columns if name != "csv_text"]
    records = F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 0)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "record"), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return (
        valid_downloads.select(
            *metadata_cols, F.posexplode(records).alias("row_idx", "record")
        )
        .select(
            *metadata_cols, "row_idx", F.posexplode(fields).alias("col_idx", "field")
        )
        .select(
            *metadata_cols,
            F.expr("bigint(row_idx) AS row_idx"),
            F.expr("bigint(col_idx) AS col_idx"),
            F.explode(F.array(_unquote(F.col("field")))).alias("cell_text"),
        )
        .filter(~F.col("cell_text").isin(*NULL_MARKERS))
    )
