"""Apply load query steps parsed by `m_steps` to rows represented as string arrays.

Steps are stored as data, so a single expression processes rows from all tables. An action is a
step's row-level operation: its `function`, `programs`, and output or key indices (`places`).
All values are stored as strings and cast to their data type only while a rule is evaluated.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktake.functions.m_formulas import index_of
from stocktake.functions.m_rules import (
    LITERAL_KINDS,
    SQL_TYPES_BY_KIND,
    RULES,
    Rule,
    render_template,
)
from stocktake.functions.m_steps import GROUPING_FUNCTIONS, get_grouping_keys
from stocktake.functions.nested import make_struct

_METADATA_ONLY_STEPS = ("Source", "PromoteHeaders", "RenameColumns")


def changes_rows(function: Column) -> Column:
    """Return whether a step function transforms rows rather than only setting column names."""
    return ~function.isin(*_METADATA_ONLY_STEPS)


def get_row_actions(steps: Column) -> Column:
    """Return an action for each step that transforms rows."""

    def build_action(step: Column) -> Column:
        key_indices = F.transform(
            get_grouping_keys(step), lambda name: index_of(name, step["inputs"])
        )
        indices = F.when(
            step["function"].isin(*GROUPING_FUNCTIONS), key_indices
        ).otherwise(step["places"])
        return make_struct(
            function=step["function"], places=indices, programs=step["programs"]
        )

    return F.transform(
        F.filter(steps, lambda step: changes_rows(step["function"])), build_action
    )


def select_cells(cells: Column | str, indices: Column | str) -> Column:
    """Return the cells at the given indices, with null for any index that is out of range."""
    return F.transform(indices, lambda index: F.get(cells, index.try_cast("int")))


def _render_string_rule(rule: Rule, operands: Iterable[str]) -> str:
    """Render a rule as SQL with string operands and a string result. 14.0 is formatted as 14."""
    sql_types = [
        SQL_TYPES_BY_KIND[LITERAL_KINDS.get(kind, kind)][0] for kind in rule.takes
    ]
    result_sql = render_template(
        rule.spark,
        [
            f"CAST({operand} AS {sql_type})"
            for operand, sql_type in zip(operands, sql_types)
        ],
    )
    if rule.gives != "number":
        return f"string({result_sql})"
    format_sql = "if(n = rint(n) AND abs(n) < 1e15, string(bigint(n)), string(n))"
    return f"transform(array({result_sql}), n -> {format_sql})[0]"


def _build_program_sql(program: str, rule_ids: Iterable[int]) -> str:
    """Build SQL that evaluates a program against `row`. The top of the stack is at index 0."""
    cases = ["WHEN term.rule IS NULL THEN coalesce(term.text, get(row, term.place))"]
    for rule_id in rule_ids:
        operands = [
            f"stack[{depth}]" for depth in reversed(range(len(RULES[rule_id].takes)))
        ]
        cases.append(
            f"WHEN term.rule = {rule_id} THEN {_render_string_rule(RULES[rule_id], operands)}"
        )
    push_sql = f"concat(array(CASE {' '.join(cases)} END), slice(stack, term.arity + 1, size(stack)))"
    return f"aggregate({program}, CAST(array() AS array<string>), (stack, term) -> {push_sql})[0]"


def _build_action_sql(rule_ids: Iterable[int]) -> str:
    """Build SQL that applies a single `action` to `row`."""
    rule_ids = [rule_id for rule_id in rule_ids if not RULES[rule_id].of_group]
    computed_sql = _build_program_sql("action.programs[place - size(row)]", rule_ids)
    return f"""CASE
        WHEN row IS NULL THEN NULL
        WHEN action.function <> 'SelectRows' THEN
            transform(action.places, place -> if(place < size(row), row[place], {computed_sql}))
        WHEN {_build_program_sql("action.programs[0]", rule_ids)} = 'true' THEN row END"""


def apply_actions(actions: str, cells: str, rule_ids: Iterable[int]) -> Column:
    """Apply non-grouping actions to a row's cells. Return null if the row is filtered out.

    `rule_ids` must include every rule the actions use. Other rules are omitted from the expression.
    """
    return F.expr(
        f"aggregate({actions}, {cells}, (row, action) -> {_build_action_sql(rule_ids)})"
    )


def trace_actions(actions: str, cells: str, rule_ids: Iterable[int]) -> Column:
    """Like `apply_actions`, but return an array of the input row and the row after each action."""
    initial_sql = f"CAST(array({cells}) AS array<array<string>>)"
    next_row_sql = (
        f"transform(slice(seen, -1, 1), row -> {_build_action_sql(rule_ids)})"
    )
    return F.expr(
        f"aggregate({actions}, {initial_sql}, (seen, action) -> concat(seen, {next_row_sql}))"
    )


def evaluate_aggregate(
    index: int, aggregates: str, operands: str, rule_ids: Iterable[int]
) -> Column:
    """Evaluate the aggregate at `index`. `aggregates` holds rule ids and must be a grouping key."""
    cases = []
    for rule_id in (rule_id for rule_id in rule_ids if RULES[rule_id].of_group):
        matches_rule = f"get({aggregates}, {index}) = {rule_id}"
        result_sql = _render_string_rule(
            RULES[rule_id], [f"if({matches_rule}, get({operands}, {index}), NULL)"]
        )
        cases.append(f"WHEN {matches_rule} THEN {result_sql}")
    return F.expr(f"CASE {' '.join(cases)} END")
