"""Parse an M load query into a list of table transformation steps over its staging table.

This is not a full M parser. A load query is a list of named steps, and only calls to a few table
functions are parsed. The step that connects to the source maps to the staging table, which is
assumed to be already loaded with its headers promoted. Everything here is a column expression, so
queries are parsed in the JVM without a shuffle.

A parsed step is a struct with its `name`, `function`, listed `columns`, their `settings`, added
columns (`adds`), `formulas` and original M code (`written`). `resolve_steps` then propagates the
staging table's schema through the steps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktake.functions import m_formulas
from stocktake.functions.m_formulas import (
    NUMBER_PATTERN,
    unquote_identifier,
    index_of,
    text_of,
    extract_full_match,
)
from stocktake.functions.nested import bind, make_struct
from stocktake.functions.text import strip

SOURCE_PATTERN = r"(?:Sql|Oracle|PostgreSQL|MySQL)\.Databases?|Csv\.Document|Excel\.Workbook|OData\.Feed"

# Supported `Table.` functions, with their minimum and maximum argument counts.
FUNCTION_ARITIES = {
    "PromoteHeaders": (1, 2),
    "SelectColumns": (2, 2),
    "RemoveColumns": (2, 2),
    "RenameColumns": (2, 2),
    "TransformColumnTypes": (2, 2),
    "SelectRows": (2, 2),
    "AddColumn": (3, 4),
    "ReplaceValue": (5, 5),
    "Distinct": (1, 2),
    "Group": (3, 3),
}

# Steps that require rows to be grouped by key.
GROUPING_FUNCTIONS = ("Distinct", "Group")
_PAIR_LIST_FUNCTIONS = ("RenameColumns", "TransformColumnTypes", "Group")

_STRING_PATTERN = r'"(?:[^"]++|"")*+"'
_IDENTIFIER_PATTERN = rf"#{_STRING_PATTERN}|[\w.]++"
_FIELD_PATTERN = rf"\[(?:#{_STRING_PATTERN}|(?:[^\[\]]++|\[[^\[\]]*+\])++)\]"
_TOKEN_PATTERN = (
    rf"{_STRING_PATTERN}|{_FIELD_PATTERN}|[\w.]++(?: *\( *_ *\))?|<>|<=|>=|\S"
)
_FRAGMENT_PATTERN = rf'(?s)(?:{_STRING_PATTERN}|[^"(\[{{}}\]),]++)++|.'


def _get_column_setting(step: Column, column: Column) -> Column:
    """Look up a column in the step's {column, setting} pairs, using the last matching entry."""
    return F.get(
        F.reverse(step["settings"]), index_of(column, F.reverse(step["columns"]))
    )


def has_no_nulls(items: Column) -> Column:
    """Check that the array and all of its elements are non-null."""
    return F.coalesce(F.forall(items, lambda item: item.isNotNull()), F.lit(False))


def _split_top_level(text: Column) -> Column:
    """Split text into `items` on top-level commas; `outline` holds the text outside all brackets.

    A depth counter supports arbitrary nesting. Return null if the brackets are unbalanced.
    """

    def make_state(
        depth: Column, items: Column, item: Column, outline: Column
    ) -> Column:
        return make_struct(depth=depth, items=items, item=item, outline=outline)

    def consume_fragment(state: Column, fragment: Column) -> Column:
        depth_delta = (
            F.when(fragment.isin(*"([{"), 1)
            .when(fragment.isin(*")]}"), -1)
            .otherwise(0)
        )
        is_top_level = (state["depth"] == 0) & (depth_delta == 0)
        is_separator = is_top_level & (fragment == ",")
        updated_items = F.array_append(state["items"], strip(state["item"]))
        return make_state(
            F.nullif(state["depth"] + depth_delta, F.lit(-1)),
            F.when(is_separator, updated_items).otherwise(state["items"]),
            F.when(is_separator, "").otherwise(F.concat(state["item"], fragment)),
            F.when(is_top_level, F.concat(state["outline"], fragment)).otherwise(
                state["outline"]
            ),
        )

    def finish(state: Column) -> Column:
        items = F.array_append(state["items"], strip(state["item"]))
        return F.when(state["depth"] == 0, state.withField("items", items))

    initial_state = make_state(
        F.lit(0), F.expr("array()").cast("array<string>"), F.lit(""), F.lit("")
    )
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_FRAGMENT_PATTERN), 0),
        initial_state,
        consume_fragment,
        finish,
    )


def _parse_list(text: Column) -> Column:
    return _split_top_level(extract_full_match(text, r"\{(.*)\}"))["items"]


def _formula(text: Column) -> Column:
    tokens = F.regexp_extract_all(
        extract_full_match(text, r"each\b(\s*+\S.*)"), F.lit(_TOKEN_PATTERN), 0
    )
    return m_formulas.to_postfix(tokens)


def _ensure_list(text: Column, of_pairs: Column | bool) -> Column:
    """Wrap a single name or pair in a list, since M accepts either as a one-element list."""
    is_list = F.when(F.lit(of_pairs), text.rlike(r"\A\{\s*+\{")).otherwise(
        text.startswith("{")
    )
    return F.when(is_list, text).otherwise(F.format_string("{%s}", text))


def _parse_table_step(name: Column, function: Column, arguments: Column) -> Column:
    """Parse a call into a step struct. Its `function` is null if any part is unsupported."""

    def when_function_in(function_names: str, items: Column) -> Column:
        return F.when(function.isin(function_names.split()), items)

    def build_step(list_entries: Column) -> Column:
        entry_names, entry_values = (
            F.transform(list_entries, lambda entry: F.get(entry, i)) for i in (0, 1)
        )
        empty = F.array()
        second_arg = F.slice(arguments, 2, 1)
        third_arg = F.slice(arguments, 3, 1)
        group_keys = _parse_list(_ensure_list(F.get(arguments, 1), of_pairs=False))
        columns = when_function_in("Group", group_keys).otherwise(entry_names)
        settings = when_function_in("ReplaceValue", F.slice(arguments, 2, 3)).otherwise(
            entry_values
        )
        settings = when_function_in(
            "RenameColumns", F.transform(entry_values, text_of)
        ).otherwise(settings)
        added_columns = (
            when_function_in("Group", entry_names)
            .when(function == "AddColumn", second_arg)
            .otherwise(empty)
        )
        formulas = when_function_in("Group", entry_values).when(
            function == "AddColumn", third_arg
        )
        formulas = formulas.when(function == "SelectRows", second_arg).otherwise(empty)
        return F.struct(
            name.alias("name"),
            function.alias("function"),
            unquote_identifier(
                extract_full_match(F.get(arguments, 0), f"({_IDENTIFIER_PATTERN})")
            ).alias("source"),
            F.transform(columns, text_of).alias("columns"),
            settings.alias("settings"),
            F.transform(added_columns, text_of).alias("adds"),
            F.transform(formulas, _formula).alias("formulas"),
        )

    def validate_step(step: Column) -> Column:
        arity_checks = [
            F.when(function == function_name, F.size(arguments).between(*bounds))
            for function_name, bounds in FUNCTION_ARITIES.items()
        ]
        needs_settings = function.isin("RenameColumns", "TransformColumnTypes")
        is_supported = (
            F.coalesce(*arity_checks, function == "Source")
            & has_no_nulls(
                F.concat(step["columns"], step["adds"], F.flatten(step["formulas"]))
            )
            & (has_no_nulls(step["settings"]) | ~needs_settings)
        )
        return step.withField("function", F.when(is_supported, function))

    # Functions that take a list of names or pairs always take it as the last argument.
    has_list = ~function.isin("Source", "PromoteHeaders", "SelectRows", "AddColumn")
    items = _parse_list(
        _ensure_list(
            F.get(F.reverse(arguments), 0), function.isin(*_PAIR_LIST_FUNCTIONS)
        )
    )
    entries = F.transform(
        items, lambda item: F.coalesce(_parse_list(item), F.array(item))
    )
    list_entries = F.when(has_list & (F.size(arguments) > 1), entries).otherwise(
        F.array()
    )
    return bind(bind(list_entries, build_step), validate_step)


def _step(definition: Column) -> Column:
    """Parse a `name = formula` definition into a step struct."""

    def parse_call(formula: Column) -> Column:
        # Navigation selects a table from a connection, as in `Source{[Item="Sales"]}[Data]`.
        navigation_pattern = rf"(?:{_IDENTIFIER_PATTERN})\s*+\{{\s*+\["
        starts_with_source = formula.rlike(
            rf"(?U)\A(?:(?:{SOURCE_PATTERN})\s*+\(|{navigation_pattern})"
        )
        is_source = (
            starts_with_source
            & extract_full_match(
                _split_top_level(formula)["outline"], f"({_IDENTIFIER_PATTERN})"
            ).isNotNull()
        )
        function = F.when(is_source, "Source").otherwise(
            extract_full_match(formula, r"Table\.(?!Source)(\w+).*")
        )
        arguments = _split_top_level(
            extract_full_match(formula, r"Table\.\w++\s*+\((.*)\)")
        )["items"]
        return make_struct(function=function, arguments=arguments, written=formula)

    def build_step(call: Column) -> Column:
        name = unquote_identifier(
            extract_full_match(definition, rf"({_IDENTIFIER_PATTERN})\s*+=.*")
        )
        parsed_step = _parse_table_step(name, call["function"], call["arguments"])
        return bind(
            parsed_step, lambda step: step.withField("written", call["written"])
        )

    return bind(
        bind(
            extract_full_match(definition, rf"(?:{_IDENTIFIER_PATTERN})\s*+=\s*+(.*)"),
            parse_call,
        ),
        build_step,
    )


def strip_comments(m_code: Column | str) -> Column:
    """Remove M comments, as required by `parse_step_chain` and `extract_parameter_value`."""
    return F.regexp_replace(
        m_code, rf"({_STRING_PATTERN}|{_FIELD_PATTERN})|//.*+|(?s:/\*.*?\*/)", "$1"
    )


def is_query(code: Column) -> Column:
    """Check whether the code is a `let` expression. Return false for null."""
    return extract_full_match(code, r"(let)\b.*\bin\b\s*+\S.*").isNotNull()


def extract_parameter_value(code: Column) -> Column:
    """Return the raw string or number literal if the code only defines a parameter."""
    return extract_full_match(
        _split_top_level(code)["outline"],
        rf"({_STRING_PATTERN}|{NUMBER_PATTERN})(?:\s*+meta)?",
    )


def parse_step_chain(code: Column) -> Column:
    """Return the steps from the source to the result, or null if any of them is unsupported."""

    def trace_dependencies(steps: Column) -> Column:
        def prepend_dependency(chain: Column, step: Column) -> Column:
            result_name = unquote_identifier(
                extract_full_match(code, rf"let\s.*\sin\s++({_IDENTIFIER_PATTERN})")
            )
            target_name = F.when(F.size(chain) == 0, result_name).otherwise(
                F.get(chain, 0)["source"]
            )
            return F.when(
                step["name"] == target_name, F.concat(F.array(step), chain)
            ).otherwise(chain)

        return F.aggregate(F.reverse(steps), F.slice(steps, 1, 0), prepend_dependency)

    def validate_chain(chain: Column) -> Column:
        return F.when(
            (F.get(chain, 0)["function"] == "Source") & has_no_nulls(chain["function"]),
            chain,
        )

    definitions = _split_top_level(
        extract_full_match(code, rf"let\s(.*)\sin\s++(?:{_IDENTIFIER_PATTERN})")
    )["items"]
    return bind(
        bind(F.transform(definitions, _step), trace_dependencies), validate_chain
    )


def _get_column_transforms(step: Column, previous_step: Column) -> Column:
    """Return the `name` and `formula` of each column whose values the step casts or replaces."""
    function = step["function"]

    def build_transform(name: Column) -> Column:
        types = F.filter(
            step["settings"], lambda _, i: F.get(step["columns"], i) == name
        )
        is_text = (
            F.get(previous_step["kinds"], index_of(name, previous_step["outputs"]))
            == "text"
        )
        is_noop_cast = is_text & F.forall(types, lambda m_type: m_type == "type text")
        tokens = F.when(function == "ReplaceValue", step["settings"])
        tokens = tokens.when(
            (function == "TransformColumnTypes") & ~is_noop_cast, types
        )
        return make_struct(
            name=name,
            formula=F.concat(F.array(m_formulas.to_field_token(name)), tokens),
        )

    columns = F.transform(F.array_distinct(step["columns"]), build_transform)
    return F.filter(columns, lambda column: column["formula"].isNotNull())


def _resolved(step: Column, previous_step: Column, transforms: Column) -> Column:
    function = step["function"]
    listed_columns = step["columns"]
    inputs = previous_step["outputs"]
    retained_columns = (
        F.when(function.isin("SelectColumns", "Group"), listed_columns)
        .when(function == "RemoveColumns", F.array_except(inputs, listed_columns))
        .otherwise(inputs)
    )

    def get_output_name(name: Column) -> Column:
        return F.coalesce(
            F.when(function == "RenameColumns", _get_column_setting(step, name)), name
        )

    def get_source_index(name: Column) -> Column:
        transform_index = index_of(name, transforms["name"])
        return F.when(transform_index >= 0, F.size(inputs) + transform_index).otherwise(
            index_of(name, inputs)
        )

    def compile_program(formula: Column) -> Column:
        return m_formulas.compile_formula(
            formula, inputs, previous_step["kinds"], function == "Group"
        )

    def build_resolved_step(compiled: Column) -> Column:
        kinds = F.concat(
            previous_step["kinds"],
            F.transform(compiled["programs"], m_formulas.kind_of),
        )
        return make_struct(
            **{name: step[name] for name in ("name", "function", "written", "columns")},
            inputs=inputs,
            outputs=F.concat(
                F.transform(retained_columns, get_output_name), step["adds"]
            ),
            kinds=F.transform(compiled["places"], lambda i: F.get(kinds, i)),
            places=compiled["places"],
            programs=compiled["programs"],
        )

    added_indices = F.transform(step["adds"], lambda _, i: F.size(inputs) + i)
    source_indices = F.concat(
        F.transform(retained_columns, get_source_index), added_indices
    )
    programs = F.transform(
        F.concat(step["formulas"], transforms["formula"]), compile_program
    )
    return bind(
        make_struct(places=source_indices, programs=programs), build_resolved_step
    )


def resolve_steps(chain: Column, staged_columns: Column) -> Column:
    """Propagate the staging table's all-text schema through the steps.

    Each resolved step has `inputs`, compiled `programs`, and `outputs` with their types (`kinds`).
    `places` holds each output's source index into the concatenation of inputs and programs.
    """

    def resolve_next(acc: Column, step: Column) -> Column:
        previous_step = F.element_at(acc, -1)
        resolved_step = bind(
            _get_column_transforms(step, previous_step),
            lambda transforms: _resolved(step, previous_step, transforms),
        )
        return F.concat(acc, F.array(resolved_step))

    array_fields = ", ".join(
        f"{name} array<string>" for name in ("columns", "inputs", "outputs", "kinds")
    )
    fields = f"name string, function string, written string, {array_fields}, places array<int>"
    staged_kinds = F.array_repeat(F.lit("text"), F.size(staged_columns))
    # Cast to make the array elements nullable, since later steps may contain nulls.
    staging_step = (
        F.from_json(
            F.lit("{}"), f"{fields}, programs array<array<{m_formulas.TERM_SCHEMA}>>"
        )
        .withField("outputs", staged_columns.cast("array<string>"))
        .withField("kinds", staged_kinds.cast("array<string>"))
    )
    return F.aggregate(
        chain,
        F.array(staging_step),
        resolve_next,
        lambda acc: F.slice(acc, 2, F.size(acc)),
    )


def get_grouping_keys(step: Column) -> Column:
    """Return a resolved step's grouping keys: its listed columns, or all inputs by default."""
    return F.when(F.size(step["columns"]) > 0, step["columns"]).otherwise(
        step["inputs"]
    )


def has_rules(step: Column) -> Column:
    """Check that all formulas in a resolved step compiled and any filter predicate is boolean."""
    is_boolean = m_formulas.kind_of(F.get(step["programs"], 0)) == "logical"
    return has_no_nulls(step["programs"]) & (
        (step["function"] != "SelectRows") | is_boolean
    )


def columns_fit(step: Column) -> Column:
    """Check that a resolved step references only its inputs and has one or more outputs, all uniquely named."""
    missing_columns = F.array_except(step["columns"], step["inputs"])
    has_unresolved_ref = F.exists(
        F.flatten(step["programs"]), lambda term: term["place"].eqNullSafe(-1)
    )
    output_count = F.size(step["outputs"])
    has_unique_names = output_count == F.size(F.array_distinct(step["outputs"]))
    return (
        (F.size(missing_columns) == 0)
        & ~has_unresolved_ref
        & (output_count > 0)
        & has_unique_names
    )
