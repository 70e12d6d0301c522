"""Translate the load query steps parsed by `m_steps` into a single T-SQL or Spark SQL SELECT.

Each step becomes a CTE preceded by an explanatory comment. The staging table's load order is
propagated through every CTE because it determines which row `Table.Distinct` keeps.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktake.functions.m_formulas import (
    NUMBER_PATTERN,
    kind_of,
    index_of,
    text_of,
    extract_full_match,
)
from stocktake.functions.m_rules import SQL_TYPES_BY_KIND, RULES, Rule, render_template
from stocktake.functions.m_steps import get_grouping_keys
from stocktake.functions.names import bracketed
from stocktake.functions.nested import bind, lookup, make_struct
from stocktake.functions.text import to_single_line, snippet

# Staging table column that numbers rows in load order.
LOAD_ORDER_COLUMN = "row_id"

_STEP_DESCRIPTIONS = {
    "Source": "read the staging table in place of the source",
    "PromoteHeaders": "change nothing, since the staging table has its header already",
    "SelectColumns": "keep only the listed columns",
    "RemoveColumns": "leave out the listed columns",
    "RenameColumns": "give columns new names",
    "TransformColumnTypes": "convert columns; a value that does not convert becomes NULL",
    "SelectRows": "keep the rows that meet the condition",
    "AddColumn": "compute a further column",
    "ReplaceValue": "replace within the listed columns",
    "Distinct": "keep the first loaded row of each key",
    "Group": "sum up the rows of each key",
}


def _concat(*parts: Column | str) -> Column:
    """Concatenate string literals and columns. Return null if any column is null."""
    return F.concat(*[F.lit(part) for part in parts])


def _format_by_kind(templates: Mapping[str, str], kind: Column, sql: Column) -> Column:
    return (
        F.printf(F.coalesce(lookup(templates, kind), F.lit("%s")), sql)
        if templates
        else sql
    )


def _make_unique_name(name: str, existing_names: Column) -> Column:
    """Append underscores to `name` as needed to avoid colliding with existing names."""
    collisions = F.filter(existing_names, lambda x: x.rlike(rf"(?i)\A{name}_*+ *+\z"))
    max_length = F.array_max(F.transform(collisions, lambda x: F.length(x)))
    return F.rpad(F.lit(name), F.coalesce(max_length + 1, F.lit(len(name))), "_")


@dataclass(frozen=True, eq=False)
class Dialect:
    """A SQL dialect's identifier and string quoting, type mappings and expression templates.

    Some data types need a special template when they are `read` from a column into a formula,
    `stored` from a formula into a column, or `grouped` by.
    """

    name: Callable[[Column], Column]
    text: Callable[[Column], Column]
    template: Callable[[Rule], str]
    types: Mapping[str, str]
    read: Mapping[str, str]
    stored: Mapping[str, str]
    grouped: Mapping[str, str]

    def literal(self, token: Column) -> Column:
        """Render a string or number token as a SQL literal."""
        return F.coalesce(
            self.text(text_of(token)), extract_full_match(token, f"({NUMBER_PATTERN})")
        )

    def select(self, steps: Column, staging_table: Column) -> Column:
        """Render the full query. Steps must be resolved and have valid column references."""
        table = self.name(staging_table)
        existing_names = F.flatten(steps["outputs"])

        def render_query(helper_columns: Column) -> Column:
            def render_cte(step: Column, index: Column) -> Column:
                source = F.when(index == 0, table).otherwise(_concat("step_", index))
                return F.format_string(
                    "-- %s: %s\n--   M: %s\nstep_%s AS (%s)",
                    to_single_line(step["name"]),
                    lookup(_STEP_DESCRIPTIONS, step["function"]),
                    to_single_line(snippet(step["written"])),
                    index + 1,
                    self._step(
                        step, source, helper_columns["order"], helper_columns["copy"]
                    ),
                )

            return F.format_string(
                "-- Prerequisite: the source %s\n"
                "--   is loaded into %s as text columns, with the load order in %s.\n"
                "WITH\n%s\nSELECT %s FROM step_%s",
                to_single_line(snippet(F.get(steps, 0)["written"])),
                to_single_line(table),
                helper_columns["order"],
                F.array_join(F.transform(steps, render_cte), ",\n"),
                self._names(F.element_at(steps, -1)["outputs"]),
                F.size(steps),
            )

        order_col, row_number_col = (
            self.name(_make_unique_name(name, existing_names))
            for name in (LOAD_ORDER_COLUMN, "copy_no")
        )
        return bind(make_struct(order=order_col, copy=row_number_col), render_query)

    def _names(self, names: Column) -> Column:
        return F.array_join(F.transform(names, lambda name: self.name(name)), ", ")

    def _cast(self, sql: Column, kind: Column) -> Column:
        cast = F.format_string("CAST(%s AS %s)", sql, lookup(self.types, kind))
        return _format_by_kind(self.read, kind, cast)

    def _as(self, value: Column, target_kind: Column) -> Column:
        """Return the value's `sql`, cast to `target_kind` if necessary."""
        source_kind, sql = value["kind"], value["sql"]
        is_compatible = (
            (source_kind == target_kind)
            | (source_kind == "quoted")
            | ((source_kind == "digits") & (target_kind == "integer"))
        )
        return F.when(is_compatible, sql).otherwise(self._cast(sql, target_kind))

    def _formula(self, program: Column, inputs: Column) -> Column:
        """Render a postfix program as SQL, using an operand stack whose top is at index 0."""
        placeholders = ["%1$s", "%2$s", "%3$s"]
        templates = [
            {
                "form": render_template(
                    self.template(rule).replace("%", "%%"), placeholders
                ),
                "takes": rule.takes,
            }
            for rule in RULES
        ]
        schema = "array<struct<form: string, takes: array<string>>>"
        rules = F.from_json(F.lit(json.dumps(templates)), schema)

        def push_term(stack: Column, term: Column) -> Column:
            def apply_rule(rule: Column) -> Column:
                arguments = F.reverse(F.slice(stack, 1, term["arity"]))
                operands = F.zip_with(
                    arguments,
                    rule["takes"],
                    lambda arg, target_kind: self._as(arg, target_kind),
                )
                return bind(
                    operands,
                    lambda sql: F.printf(
                        rule["form"], *[F.get(sql, i) for i in range(3)]
                    ),
                )

            kind, text = term["kind"], term["text"]
            column = _format_by_kind(
                self.read, kind, self.name(F.get(inputs, term["place"]))
            )
            sql = (
                F.when(
                    term["rule"].isNotNull(),
                    bind(F.get(rules, term["rule"]), apply_rule),
                )
                .when(term["place"].isNotNull(), column)
                .when(kind == "quoted", self.text(text))
                .when(kind == "logical", self._cast(self.text(text), kind))
                .when(kind == "number", _concat(text, "E0"))
                .otherwise(F.coalesce(text, F.lit("NULL")))
            )
            remaining = F.slice(stack, term["arity"] + 1, F.size(stack))
            return F.concat(F.array(make_struct(sql=sql, kind=kind)), remaining)

        empty_stack = F.array().cast("array<struct<sql: string, kind: string>>")
        return F.aggregate(
            program,
            empty_stack,
            push_term,
            lambda stack: self._as(F.get(stack, 0), kind_of(program)),
        )

    def _keys(self, step: Column) -> Column:
        def render_key(name: Column) -> Column:
            kind = F.get(step["kinds"], index_of(name, step["outputs"]))
            return _format_by_kind(self.grouped, kind, self.name(name))

        return F.array_join(F.transform(get_grouping_keys(step), render_key), ", ")

    def _step(
        self, step: Column, source: Column, order_col: Column, row_number_col: Column
    ) -> Column:
        function = step["function"]
        inputs = step["inputs"]

        def render_select(formulas: Column) -> Column:
            def render_column(source_index: Column, output_index: Column) -> Column:
                output_name = F.get(step["outputs"], output_index)
                input_name = F.get(inputs, source_index)
                value = F.coalesce(
                    self.name(input_name),
                    F.get(formulas, source_index - F.size(inputs)),
                )
                stored_sql = _format_by_kind(
                    self.stored, F.get(step["kinds"], output_index), value
                )
                is_new = input_name.isNull() | (function == "Source")
                sql = F.when(is_new, stored_sql).otherwise(self.name(input_name))
                return F.concat_ws(
                    " AS ", F.array_distinct(F.array(sql, self.name(output_name)))
                )

            dedup_sql = F.format_string(
                "(SELECT *, ROW_NUMBER() OVER (PARTITION BY %1$s ORDER BY %2$s) AS %3$s "
                "FROM %4$s) AS numbered WHERE %3$s = 1",
                self._keys(step),
                order_col,
                row_number_col,
                source,
            )
            from_sql = (
                F.when(
                    function == "SelectRows",
                    _concat(source, " WHERE ", F.get(formulas, 0)),
                )
                .when(
                    function == "Group", _concat(source, " GROUP BY ", self._keys(step))
                )
                .when(function == "Distinct", dedup_sql)
                .otherwise(source)
            )
            min_order_sql = F.when(
                function == "Group", _concat("MIN(", order_col, ") AS ", order_col)
            )
            columns = F.array_join(F.transform(step["places"], render_column), ", ")
            return _concat(
                "SELECT ",
                min_order_sql.otherwise(order_col),
                ", ",
                columns,
                " FROM ",
                from_sql,
            )

        formulas = F.transform(
            step["programs"], lambda program: self._formula(program, inputs)
        )
        return bind(formulas, render_select)


# T-SQL has predicates but no boolean values, and by default ignores case and trailing spaces.
TSQL = Dialect(
    name=bracketed,
    text=lambda text: _concat("N'", F.replace(text, F.lit("'"), F.lit("''")), "'"),
    template=attrgetter("tsql"),
    types={kind: tsql for kind, (_, tsql) in SQL_TYPES_BY_KIND.items()},
    read={"logical": "(%s = 1)"},
    stored={
        "text": "CAST(%s AS NVARCHAR(MAX)) COLLATE Latin1_General_100_BIN2",
        "logical": "CAST(CASE WHEN %1$s THEN 1 WHEN NOT %1$s THEN 0 END AS BIT)",
    },
    grouped={"text": "%1$s, DATALENGTH(%1$s)"},
)
SPARK_SQL = Dialect(
    name=lambda name: _concat("`", F.replace(name, F.lit("`"), F.lit("``")), "`"),
    text=lambda text: _concat(
        "'", F.regexp_replace(text, r"['\\]|(?<=\$)\{", r"\\$0"), "'"
    ),
    template=attrgetter("spark"),
    types={kind: spark for kind, (spark, _) in SQL_TYPES_BY_KIND.items()},
    read={},
    stored={},
    grouped={},
)
DIALECTS = {"tsql": TSQL, "spark": SPARK_SQL}
