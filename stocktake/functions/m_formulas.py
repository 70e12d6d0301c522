"""Compile tokenized M formulas, such as `each [Qty] * 2 < 5`, using the rules in `m_rules`.

A compiled program is an array of terms in postfix order. Each term has a data type (`kind`) and is
a column index (`place`), a literal (`text`), or a `rule` index with its `arity`.
Parentheses and precedence are resolved once, for both SQL generation and row evaluation.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktake.functions.m_rules import IMPLICIT_CASTS, LITERAL_KINDS, RULES
from stocktake.functions.nested import bind, lookup, make_struct
from stocktake.functions.text import extract_first_match

NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
TERM_SCHEMA = "struct<rule: int, arity: int, place: int, text: string, kind: string>"

# Infix operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = [",", "else", "or", "and", "= <>", "< <= > >=", "+ - &", "* /"]
_PRECEDENCE = {
    token: level
    for level, tokens in enumerate(_PRECEDENCE_LEVELS)
    for token in tokens.split()
}
_PREFIX = len(_PRECEDENCE_LEVELS)
_BRACKET = len(_PRECEDENCE_LEVELS) + 1

# Rewrite `if a then b else c` as `(a, b) else c`.
_TOKEN_REWRITES = {"if": "(", "then": ",", "else": ") else"}


def extract_full_match(text: Column, pattern: str) -> Column:
    """Return capture group 1 if the pattern matches the whole string, ignoring outer whitespace."""
    return extract_first_match(text, rf"(?sU)\A\s*+{pattern}\s*+\z")


def text_of(literal: Column) -> Column:
    """Unquote a string literal. Return null for other input and for escapes such as `#(tab)`."""
    return F.replace(
        extract_full_match(literal, r'#?"((?:[^"#]++|""|#(?!\())*+)"'),
        F.lit('""'),
        F.lit('"'),
    )


def unquote_identifier(name: Column) -> Column:
    """Unquote an identifier such as `#"Changed Type"`, leaving unquoted names unchanged."""
    return bind(name, lambda raw_name: F.coalesce(text_of(raw_name), raw_name))


def to_field_token(name: Column) -> Column:
    """Return the M field access token for a column name."""
    return F.format_string('[#"%s"]', F.replace(name, F.lit('"'), F.lit('""')))


def index_of(name: Column, names: Column) -> Column:
    """Return the zero-based index of the first occurrence of `name` in `names`, or -1 if absent."""
    return F.array_position(names, name).cast("int") - 1


def to_postfix(tokens: Column) -> Column:
    """Convert infix tokens to postfix, dropping parentheses and commas; null if malformed."""

    def consume_token(state: Column, token: Column) -> Column:
        def make_operator_entry(name: Column, level: Column | int) -> Column:
            return F.array(
                make_struct(word=name, rank=state["depth"] * _BRACKET + level)
            )

        def parse_before_operand() -> Column:
            prefixes = {rule.word for rule in RULES if rule.takes} - set(_PRECEDENCE)
            name = F.when(
                token.isin("+", "-"), F.concat(F.lit("sign "), token)
            ).otherwise(token)
            operator_stack = F.concat(
                make_operator_entry(name, _PREFIX), state["waiting"]
            )
            with_operand = state.withField("done", F.array_append(state["done"], token))
            return (
                F.when(token == "(", state.withField("depth", state["depth"] + 1))
                .when(
                    name.isin(*sorted(prefixes)),
                    state.withField("waiting", operator_stack),
                )
                .otherwise(with_operand.withField("has_operand", F.lit(True)))
            )

        def parse_after_operand(level: Column) -> Column:
            # Infix operators are left-associative, except for `else`.
            min_rank = state["depth"] * _BRACKET + level + (token == "else").cast("int")
            popped = F.filter(state["waiting"], lambda op: op["rank"] >= min_rank)
            remaining = F.filter(state["waiting"], lambda op: op["rank"] < min_rank)
            infix_state = make_struct(
                done=F.concat(state["done"], popped["word"]),
                waiting=F.concat(make_operator_entry(token, level), remaining),
                depth=state["depth"],
                has_operand=False,
            )
            is_closing_paren = (token == ")") & (state["depth"] > 0)
            paren_state = F.when(
                is_closing_paren, state.withField("depth", state["depth"] - 1)
            )
            return paren_state.when(level.isNotNull(), infix_state)

        with_operator = bind(
            lookup(_PRECEDENCE, token).cast("int"), parse_after_operand
        )
        return F.when(state["has_operand"], with_operator).when(
            state.isNotNull(), parse_before_operand()
        )

    def finish(state: Column) -> Column:
        is_complete = state["has_operand"] & (state["depth"] == 0)
        return F.when(
            is_complete,
            F.array_remove(F.concat(state["done"], state["waiting"]["word"]), ","),
        )

    initial_state = F.from_json(
        F.lit('{"done": [], "waiting": [], "depth": 0, "has_operand": false}'),
        "done array<string>, waiting array<struct<word: string, rank: int>>, "
        "depth int, has_operand boolean",
    )
    rewritten_tokens = F.transform(
        tokens,
        lambda token: F.coalesce(
            F.split(lookup(_TOKEN_REWRITES, token), " "), F.array(token)
        ),
    )
    return F.aggregate(
        F.flatten(rewritten_tokens), initial_state, consume_token, finish
    )


def _build_operand_term(
    token: Column, column_names: Column, column_kinds: Column
) -> Column:
    """Build the term for a column reference or literal. Its kind is null for any other token."""

    def build_term(column_index: Column) -> Column:
        kind = (
            F.when(
                column_index.isNotNull(),
                F.coalesce(F.get(column_kinds, column_index), F.lit("text")),
            )
            .when(token.startswith('"') & text_of(token).isNotNull(), "quoted")
            .when(token.rlike(r"\A-?[0-9]{1,18}\z"), "digits")
            .when(token.rlike(rf"\A-?{NUMBER_PATTERN}\z"), "number")
            .when(token.isin("true", "false"), "logical")
            .when(token == "null", "null")
        )
        text = F.when(
            column_index.isNull() & (token != "null"), F.coalesce(text_of(token), token)
        )
        return make_struct(
            rule=F.lit(None).cast("int"),
            arity=0,
            place=column_index,
            text=text,
            kind=kind,
        )

    return bind(
        index_of(
            unquote_identifier(extract_full_match(token, r"\[(.+)\]")), column_names
        ),
        build_term,
    )


def _build_operator_term(
    token: Column, operand_kinds: Column, is_grouped: Column
) -> Column:
    """Build the term for the first rule matching the token and kinds (last operand first)."""
    signatures = [
        {
            "word": rule.word,
            "of_group": rule.of_group,
            "accepts": [
                [
                    expected,
                    *(
                        kind
                        for kind, targets in IMPLICIT_CASTS.items()
                        if expected in targets
                    ),
                ]
                for expected in reversed(rule.takes)
            ],
            "term": {"rule": rule_id, "arity": len(rule.takes), "kind": rule.gives},
        }
        for rule_id, rule in enumerate(RULES)
    ]
    fields = f"word: string, of_group: boolean, accepts: array<array<string>>, term: {TERM_SCHEMA}"

    def matches_signature(rule: Column) -> Column:
        operand_matches = F.transform(
            rule["accepts"],
            lambda kinds, index: F.array_contains(kinds, F.get(operand_kinds, index)),
        )
        is_candidate = (rule["word"] == token) & (rule["of_group"] == is_grouped)
        return is_candidate & F.forall(operand_matches, lambda is_match: is_match)

    rules = F.from_json(F.lit(json.dumps(signatures)), f"array<struct<{fields}>>")
    return F.get(F.filter(rules, matches_signature), 0)["term"]


def compile_formula(
    postfix: Column, column_names: Column, column_kinds: Column, is_grouped: Column
) -> Column:
    """Compile a postfix formula against the given columns; null if a token has no matching rule.

    Missing columns get index -1. When `is_grouped` is true, the formula must be a single aggregate.
    """

    def consume_token(state: Column, token: Column) -> Column:
        def push_term(term: Column) -> Column:
            remaining_kinds = F.slice(
                state["kinds"], term["arity"] + 1, F.size(state["kinds"])
            )
            next_state = make_struct(
                terms=F.concat(state["terms"], F.array(term)),
                kinds=F.concat(F.array(term["kind"]), remaining_kinds),
            )
            return F.when(term["kind"].isNotNull(), next_state)

        operator_term = bind(
            F.regexp_replace(token, r" *\( *_ *\)\z", "(_)"),
            lambda normalized: _build_operator_term(
                normalized, state["kinds"], is_grouped
            ),
        )
        return bind(
            F.coalesce(
                operator_term, _build_operand_term(token, column_names, column_kinds)
            ),
            push_term,
        )

    def finish(state: Column) -> Column:
        non_column_terms = F.filter(state["terms"], lambda term: term["place"].isNull())
        is_aggregate = (F.size(non_column_terms) == 1) & F.get(non_column_terms, 0)[
            "rule"
        ].isNotNull()
        return F.when(
            (F.size(state["kinds"]) == 1) & (is_aggregate | ~is_grouped), state["terms"]
        )

    initial_json = F.lit('{"terms": [], "kinds": []}')
    initial_state = F.from_json(
        initial_json, f"terms array<{TERM_SCHEMA}>, kinds array<string>"
    )
    return F.aggregate(postfix, initial_state, consume_token, finish)


def kind_of(program: Column) -> Column:
    """Return the kind (data type) of a program's output column."""
    kind = F.element_at(program, -1)["kind"]
    return F.coalesce(lookup(LITERAL_KINDS, kind), kind)
