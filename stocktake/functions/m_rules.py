"""Rules for translating the M operators, functions and types in load queries to Spark SQL and T-SQL.

This table is the single source of truth. The SQL generator renders its templates, and the load
query job evaluates the Spark templates, so any query that can be translated can also be executed
with the same results. To support another function, add a rule.

In templates, $a, $b and $c are operand placeholders. The T-SQL targets SQL Server 2019.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from string import Template

from stocktake.functions.parsing import (
    TIME_PATTERN,
    DECIMAL_PATTERN,
    ISO_DATE_PATTERN,
    INTEGER_PATTERN,
)
from stocktake.functions.text import WHITE_SPACE

# Column kinds (data types) mapped to their Spark SQL and T-SQL types.
# The first matching rule is used, so narrower kinds come first.
SQL_TYPES_BY_KIND = {
    "integer": ("BIGINT", "BIGINT"),
    "number": ("DOUBLE", "FLOAT"),
    "date": ("DATE", "DATE"),
    "datetime": ("TIMESTAMP_NTZ", "DATETIME2(6)"),
    "text": ("STRING", "NVARCHAR(MAX)"),
    "logical": ("BOOLEAN", "BIT"),
}
_ORDERABLE_KINDS = [kind for kind in SQL_TYPES_BY_KIND if kind != "logical"]

# Literals have their own kinds, which resolve to these when used as a column.
LITERAL_KINDS = {"quoted": "text", "digits": "integer", "null": "text"}

# Allowed implicit cast targets for each kind.
IMPLICIT_CASTS = {
    "quoted": ["text"],
    "digits": ["integer", "number"],
    "null": list(SQL_TYPES_BY_KIND),
    "integer": ["number", "text"],
    "date": ["text"],
}


@dataclass(frozen=True)
class Rule:
    """Type signature and SQL templates for an M token; `of_group` marks aggregate functions."""

    word: str
    takes: tuple[str, ...]
    gives: str
    spark: str
    tsql: str
    of_group: bool = False


def render_template(template: str, operands: Sequence[str]) -> str:
    """Substitute the operands' SQL expressions into the template."""
    return Template(template).substitute(dict(zip("abc", operands)))


def _rule(
    token: str,
    operand_kinds: str,
    result_kind: str,
    spark: str,
    tsql: str | None = None,
) -> Rule:
    return Rule(token, tuple(operand_kinds.split()), result_kind, spark, tsql or spark)


def _build_spark_cast(pattern: str, sql_type: str) -> str:
    return rf"TRY_CAST(REGEXP_EXTRACT($a, r'\A *+({pattern}) *+\z') AS {sql_type})"


def _build_tsql_cast(condition: str, sql_type: str) -> str:
    """Build a guarded cast. Truncate to 4,000 characters, as even TRY_CAST fails on longer input."""
    return (
        f"CASE WHEN {condition} THEN TRY_CAST(LEFT(TRIM($a), 4000) AS {sql_type}) END"
    )


def _generate_conversion_rules() -> Iterator[Rule]:
    """Yield cast rules that validate string formats first, as both dialects cast too leniently."""
    yield _rule("type text", "text", "text", "$a")

    is_integer = "TRIM($a) LIKE N'[-+0-9]%' AND TRIM($a) LIKE N'%[0-9]' AND TRIM($a) NOT LIKE N'_%[^0-9]%'"
    round_half_even = "IIF($a - FLOOR($a) = 0.5, 2 * ROUND($a / 2, 0), ROUND($a, 0))"
    for token, sql_type in (("Int64.Type", "BIGINT"), ("Int32.Type", "INT")):
        rounded_casts = (
            f"TRY_CAST({rounded} AS {sql_type})"
            for rounded in ("RINT($a)", round_half_even)
        )
        yield _rule(token, "integer", "integer", f"TRY_CAST($a AS {sql_type})")
        yield _rule(token, "number", "integer", *rounded_casts)
        yield _rule(
            token,
            "text",
            "integer",
            _build_spark_cast(INTEGER_PATTERN, sql_type),
            _build_tsql_cast(is_integer, sql_type),
        )

    finite_double_cast = f"NULLIF(NULLIF({_build_spark_cast(DECIMAL_PATTERN, 'DOUBLE')}, DOUBLE('inf')), DOUBLE('-inf'))"
    float_cast = _build_tsql_cast(
        "$a LIKE N'%[0-9]%' AND TRIM($a) NOT LIKE N'%[^-+.0-9Ee]%'", "FLOAT"
    )
    templates = {
        "type number": "%s",
        "Percentage.Type": "%s",
        "Currency.Type": "ROUND(%s, 4)",
    }
    for token, template in templates.items():
        yield _rule(token, "number", "number", template % "$a")
        yield _rule(
            token,
            "text",
            "number",
            template % finite_double_cast,
            template % float_cast,
        )

    date_pattern = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
    is_date = f"TRIM($a) LIKE N'{date_pattern}'"
    is_timestamp = (
        f"{is_date} OR TRIM($a) LIKE N'{date_pattern} [0-2][0-9]:[0-5][0-9]:[0-5][0-9]'"
    )
    timestamp_cast = _build_spark_cast(
        f"{ISO_DATE_PATTERN}(?: {TIME_PATTERN})?", "TIMESTAMP_NTZ"
    )
    yield _rule("type date", "date", "date", "$a")
    yield _rule("type date", "datetime", "date", "CAST($a AS DATE)")
    yield _rule(
        "type date",
        "text",
        "date",
        _build_spark_cast(ISO_DATE_PATTERN, "DATE"),
        _build_tsql_cast(is_date, "DATE"),
    )
    yield _rule("type datetime", "datetime", "datetime", "$a")
    yield _rule(
        "type datetime",
        "text",
        "datetime",
        timestamp_cast,
        _build_tsql_cast(is_timestamp, "DATETIME2(6)"),
    )

    boolean_cast = (
        "(CASE LOWER(TRIM($a)) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END = 1)"
    )
    yield _rule("type logical", "logical", "logical", "$a")
    yield _rule("type logical", "text", "logical", boolean_cast)


def _build_tsql_equality(kind: str) -> str:
    """Build T-SQL for M equality, which, unlike `=`, is null-safe and respects trailing spaces."""
    equality_sql = "$a + N'|' = $b + N'|'" if kind == "text" else "$a = $b"
    return f"{equality_sql} OR ($a IS NULL AND $b IS NULL)"


def _generate_comparison_rules() -> Iterator[Rule]:
    for token, negation, expected in (("=", "", 1), ("<>", "NOT ", 0)):
        # Staging conflates empty and missing cells, so treat null as "" against a string literal.
        for operand_kinds, value, literal in (
            ("text quoted", "$a", "$b"),
            ("quoted text", "$b", "$a"),
        ):
            spark_sql = f"(COALESCE({value}, '') {token} {literal})"
            tsql = f"(COALESCE({value}, N'') + N'|' {token} {literal} + N'|')"
            yield _rule(token, operand_kinds, "logical", spark_sql, tsql)
        spark_sql = f"({negation}$a <=> $b)"
        for kind in _ORDERABLE_KINDS:
            tsql = f"(IIF({_build_tsql_equality(kind)}, 1, 0) = {expected})"
            yield _rule(token, f"{kind} {kind}", "logical", spark_sql, tsql)
        tsql = f"(IIF($a, 1, IIF(NOT $a, 0, 2)) {token} IIF($b, 1, IIF(NOT $b, 0, 2)))"
        yield _rule(token, "logical logical", "logical", spark_sql, tsql)

    for token in ("<", "<=", ">", ">="):
        for kind in _ORDERABLE_KINDS:
            unpadded_tsql = (
                f"($a + NCHAR(0) {token} $b + NCHAR(0))" if kind == "text" else None
            )
            yield _rule(
                token, f"{kind} {kind}", "logical", f"($a {token} $b)", unpadded_tsql
            )


def _generate_conditional_rules() -> Iterator[Rule]:
    yield _rule("and", "logical logical", "logical", "($a AND $b)")
    yield _rule("or", "logical logical", "logical", "($a OR $b)")
    yield _rule("not", "logical", "logical", "(NOT $a)")
    for kind in _ORDERABLE_KINDS:
        replace_templates = (
            "IF($a <=> $b, $c, $a)",
            f"IIF({_build_tsql_equality(kind)}, $c, $a)",
        )
        yield _rule(
            "else", f"logical {kind} {kind}", kind, "IF($a, $b, $c)", "IIF($a, $b, $c)"
        )
        yield _rule(
            "Replacer.ReplaceValue", f"{kind} {kind} {kind}", kind, *replace_templates
        )


def _generate_arithmetic_rules() -> Iterator[Rule]:
    """Yield M's double-precision rules. Division by zero is null, as warehouses lack infinity."""
    for token in "+-*":
        yield _rule(token, "number number", "number", f"($a {token} $b)")
    yield _rule(
        "/", "number number", "number", "TRY_DIVIDE($a, $b)", "($a / NULLIF($b, 0))"
    )
    yield _rule("sign -", "number", "number", "(- $a)")
    yield _rule("sign +", "number", "number", "$a")
    yield _rule("Number.Abs", "number", "number", "ABS($a)")


def _generate_text_rules() -> Iterator[Rule]:
    yield _rule("&", "text text", "text", "($a || $b)", "($a + $b)")
    yield _rule(
        "Replacer.ReplaceText", "text quoted quoted", "text", "REPLACE($a, $b, $c)"
    )
    yield _rule("Text.Upper", "text", "text", "UPPER($a)")
    yield _rule("Text.Lower", "text", "text", "LOWER($a)")

    whitespace_sql = " + ".join(f"NCHAR({ord(char)})" for char in WHITE_SPACE)
    trim_sql = r"REGEXP_REPLACE($a, r'(?U)\A\s++|(?<!\s)\s++\z', '')"
    yield _rule(
        "Text.Trim", "text", "text", trim_sql, f"TRIM({whitespace_sql} FROM $a)"
    )
    utf16_length_sql = "(OCTET_LENGTH(ENCODE($a, 'UTF-16BE')) DIV 2)"
    yield _rule(
        "Text.Length", "text", "integer", utf16_length_sql, "(DATALENGTH($a) / 2)"
    )

    search_templates = {
        "Contains": "(CHARINDEX($b, $a) >= SIGN(DATALENGTH($b)))",
        "StartsWith": "(LEFT($a, DATALENGTH($b) / 2) + N'|' = $b + N'|')",
        "EndsWith": "(RIGHT($a, DATALENGTH($b) / 2) + N'|' = $b + N'|')",
    }
    for name, tsql in search_templates.items():
        yield _rule(
            f"Text.{name}", "text text", "logical", f"{name.upper()}($a, $b)", tsql
        )


def _generate_aggregate_rules() -> Iterator[Rule]:
    yield _rule("Table.RowCount(_)", "", "integer", "COUNT(*)", "COUNT_BIG(*)")
    yield _rule("List.Sum", "number", "number", "SUM($a)")
    yield _rule("List.Average", "number", "number", "AVG($a)")
    for kind in _ORDERABLE_KINDS:
        yield _rule("List.Min", kind, kind, "MIN($a)")
        yield _rule("List.Max", kind, kind, "MAX($a)")


RULES = (
    *_generate_conversion_rules(),
    *_generate_comparison_rules(),
    *_generate_conditional_rules(),
    *_generate_arithmetic_rules(),
    *_generate_text_rules(),
    *(replace(rule, of_group=True) for rule in _generate_aggregate_rules()),
)
