"""Generate random Power Query (M) load queries and compute their expected rows in pure Python."""

import operator
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from random import Random

# Synthetic staging values, deliberately dirty.
VALUES = {
    "Name": ["a", "A", "a ", " a\t", "", None, "it's", 'say "a"', "n/k n/k", "é😀"],
    "Qty [kg]": ["7", "+07", " 7 ", "-2", "0", "2.5", "1e2", "", None, "x", "9" * 20],
    "Day": [
        "2024-02-29",
        " 2025-10-17",
        "2025-02-29",
        "2024",
        "2024-1-5",
        "0000-01-01",
        "",
        None,
    ],
    "Kind": ["a", "b", "", None],
}
TEXTS = ["a", "A", "a ", "", "7", "n/k", "it's", '"', "2024-02-29", ") or (", "\\"]
COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
STRING_PREDICATES = {
    "Contains": operator.contains,
    "StartsWith": str.startswith,
    "EndsWith": str.endswith,
}
CHOICE, OR, AND, EQUALITY, ORDER, SUM, PRODUCT, ATOM = range(8)


def staged_rows(count: int) -> dict[int, list]:
    """Generate cells keyed by row ID. IDs are shuffled so row order must come from the ID alone."""
    rng = Random(0)
    ids = rng.sample(range(10 * count), count)
    return {
        row_id: [rng.choice(choices) for choices in VALUES.values()] for row_id in ids
    }


def as_text(value) -> str | None:
    """Format a value as a string, matching the load job's output."""
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else repr(value)
    return (
        None
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


def _parse_integer(text):
    is_integer = re.fullmatch(" *[+-]?[0-9]+ *", text)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def _parse_date(text):
    try:
        is_iso = re.fullmatch(" *[0-9]{4}-[0-9]{2}-[0-9]{2} *", text)
        return date.fromisoformat(text.strip()) if is_iso else None
    except ValueError:
        return None


def _propagate_nulls(function: Callable) -> Callable:
    return lambda *values: None if None in values else function(*values)


def _quote_m_string(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def _format_m_list(names) -> str:
    return "{" + ", ".join(map(_quote_m_string, names)) + "}"


@dataclass
class Formula:
    code: str
    level: int
    value: Callable[[dict], object]


class RandomQuery:
    """A random query with its M source (`code`), column types (`kinds`) and expected `rows`.

    `sizes` holds the row count after each step, and `lost` lists values that failed type conversion.
    """

    def __init__(self, seed: int, source_rows: dict[int, list]):
        self.random = Random(seed)
        self.kinds = dict.fromkeys(VALUES, "text")
        self.rows = {
            row_id: dict(zip(VALUES, source_rows[row_id]))
            for row_id in sorted(source_rows)
        }
        self.sizes, self.lost = [len(self.rows)], []
        step_builders = [self.convert, self.filter, self.add, self.add, self.replace]
        step_builders += [self.rename, self.select, self.distinct, self.group]
        lines = ['S0 = Csv.Document("made-up.csv")']
        for i, build_step in enumerate(
            [self.convert, *self.random.choices(step_builders, k=4)], 1
        ):
            self.new_name = f"New {i}"
            function, arguments = build_step()
            self.sizes.append(len(self.rows))
            lines.append(f"S{i} = Table.{function}(S{i - 1}, {arguments})")
        self.code = f"let {', '.join(lines)} in S{len(lines) - 1}"

    def result(self) -> dict[int, tuple]:
        """Return the expected rows as tuples of formatted values, keyed by row ID."""
        return {
            row_id: tuple(as_text(row[name]) for name in self.kinds)
            for row_id, row in self.rows.items()
        }

    def _some(self, *kinds: str) -> list[str]:
        names = [
            name for name, dtype in self.kinds.items() if not kinds or dtype in kinds
        ]
        return self.random.sample(names, min(len(names), self.random.randint(1, 2)))

    def _set(self, name: str, dtype: str, value: Callable[[dict], object]) -> None:
        self.kinds[name] = dtype
        for row in self.rows.values():
            row[name] = value(row)

    def _within(self, formula: Formula, precedence: int) -> str:
        use_parentheses = formula.level < precedence or self.random.random() < 0.15
        return f"({formula.code})" if use_parentheses else formula.code

    def _joined(
        self, left: Formula, op: str, right: Formula, precedence: int, function
    ) -> Formula:
        code = f"{self._within(left, precedence)} {op} {self._within(right, precedence + 1)}"
        return Formula(
            code, precedence, lambda row: function(left.value(row), right.value(row))
        )

    def _call(self, name: str, function: Callable, *operands: Formula) -> Formula:
        code = f"{name}({', '.join(operand.code for operand in operands)})"
        apply = _propagate_nulls(function)
        return Formula(
            code, ATOM, lambda row: apply(*[operand.value(row) for operand in operands])
        )

    def _constant(self) -> Formula:
        text = self.random.choice(TEXTS)
        return Formula(_quote_m_string(text), ATOM, lambda row: text)

    def text(self, depth: int) -> Formula:
        match self.random.randrange(4) if depth else None, self._some(
            "text", "integer", "date"
        ):
            case 0, _:
                right = self.random.choice([self._constant(), self.text(depth - 1)])
                left = self.text(depth - 1)
                return self._joined(
                    left, "&", right, SUM, _propagate_nulls(operator.add)
                )
            case 1, _:
                text_functions = [
                    ("Upper", str.upper),
                    ("Lower", str.lower),
                    ("Trim", str.strip),
                ]
                name, function = self.random.choice(text_functions)
                return self._call(f"Text.{name}", function, self.text(depth - 1))
            case 2, _:
                condition = self.logical(depth - 1)
                then_expr = self.text(depth - 1)
                else_expr = self.text(depth - 1)
                code = (
                    f"if {condition.code} then {then_expr.code} else {else_expr.code}"
                )
                return Formula(
                    code,
                    CHOICE,
                    lambda row: (
                        then_expr if condition.value(row) else else_expr
                    ).value(row),
                )
            case _, [name, *_]:
                return Formula(f"[{name}]", ATOM, lambda row: as_text(row[name]))
        return self._constant()

    def number(self, depth: int) -> Formula:
        match self.random.randrange(4) if depth else None, self._some(
            "integer", "number"
        ):
            case 0 | 1, _:
                additive_ops = [("+", SUM, operator.add), ("-", SUM, operator.sub)]
                op, precedence, function = self.random.choice(
                    [*additive_ops, ("*", PRODUCT, operator.mul)]
                )
                left = self.number(depth - 1)
                right = self.number(depth - 1)
                return self._joined(
                    left, op, right, precedence, _propagate_nulls(function)
                )
            case 2, _:
                divisor = self.random.choice([0, 2, -4, 0.5])
                right = Formula(str(divisor), ATOM, lambda row: divisor or None)
                divide = _propagate_nulls(operator.truediv)
                return self._joined(self.number(depth - 1), "/", right, PRODUCT, divide)
            case _, [name, *_]:
                return Formula(f"[{name}]", ATOM, lambda row: row[name])
        text = self.text(0)
        return self._call(
            "Text.Length", lambda value: len(value.encode("utf-16be")) // 2, text
        )

    def logical(self, depth: int) -> Formula:
        def make_three_valued_op(short_circuit: bool) -> Callable:
            return lambda *args: (
                short_circuit
                if short_circuit in args
                else None if None in args else args[0]
            )

        match self.random.randrange(6) if depth else None:
            case 0 | 1 as is_or:
                op, precedence = ("or", OR) if is_or else ("and", AND)
                left = self.logical(depth - 1)
                right = self.logical(depth - 1)
                return self._joined(
                    left, op, right, precedence, make_three_valued_op(bool(is_or))
                )
            case 2:
                return self._call("not ", operator.not_, self.logical(depth - 1))
            case 3:
                op, function = self.random.choice(list(COMPARISON_OPERATORS.items()))
                left = self.number(depth - 1)
                right = self.number(depth - 1)
                return self._joined(left, op, right, ORDER, _propagate_nulls(function))
            case 4:
                name, function = self.random.choice(list(STRING_PREDICATES.items()))
                return self._call(
                    f"Text.{name}", function, self.text(depth - 1), self._constant()
                )
        op = self.random.choice(["=", "<>", "<>"])
        left, right = self.random.sample([self.text(depth // 2), self._constant()], 2)
        return self._joined(
            left,
            op,
            right,
            EQUALITY,
            lambda a, b: ((a or "") == (b or "")) == (op == "="),
        )

    def convert(self) -> tuple[str, str]:
        type_specs = []
        for name in self._some("text", "integer", "date"):
            m_type, dtype, parse = {
                "Qty [kg]": ("Int64.Type", "integer", _parse_integer),
                "Day": ("type date", "date", _parse_date),
            }.get(name, ("type text", "text", str))
            for row_id, row in self.rows.items():
                if (text := as_text(row[name]) or "").strip(" ") and parse(
                    text
                ) is None:
                    self.lost.append((row_id, len(self.sizes) + 1, name, text))
            self._set(
                name, dtype, lambda row: _propagate_nulls(parse)(as_text(row[name]))
            )
            type_specs.append(f"{{{_quote_m_string(name)}, {m_type}}}")
        return (
            ("TransformColumnTypes", f"{{{', '.join(type_specs)}}}")
            if type_specs
            else self.add()
        )

    def filter(self) -> tuple[str, str]:
        predicate = self.logical(3)
        self.rows = {
            row_id: row for row_id, row in self.rows.items() if predicate.value(row)
        }
        return "SelectRows", f"each {self._within(predicate, CHOICE)}"

    def add(self) -> tuple[str, str]:
        dtype = self.random.choice(["text", "number", "logical"])
        formula = getattr(self, dtype)(2 if dtype == "number" else 3)
        self._set(self.new_name, dtype, formula.value)
        return "AddColumn", f"{_quote_m_string(self.new_name)}, each {formula.code}"

    def replace(self) -> tuple[str, str]:
        names = self._some("text", "date")
        old = self.random.choice(["a", "n/k", "-", " "])
        new = "_"
        for name in names:
            replace_text = _propagate_nulls(
                lambda value: as_text(value).replace(old, new)
            )
            self._set(name, "text", lambda row: replace_text(row[name]))
        arguments = f"{_quote_m_string(old)}, {_quote_m_string(new)}, Replacer.ReplaceText, {_format_m_list(names)}"
        return ("ReplaceValue", arguments) if names else self.add()

    def rename(self) -> tuple[str, str]:
        old, new = self._some()[0], self.new_name
        self.kinds = {
            new if name == old else name: dtype for name, dtype in self.kinds.items()
        }
        self._set(new, self.kinds[new], lambda row: row[old])
        return "RenameColumns", self.random.choice(["%s", "{%s}"]) % _format_m_list(
            [old, new]
        )

    def select(self) -> tuple[str, str]:
        self.kinds = {name: self.kinds[name] for name in self._some() + self._some()}
        return "SelectColumns", _format_m_list(self.kinds)

    def _groups(self, key_columns: list[str]) -> list[list[int]]:
        groups = {}
        for row_id, row in self.rows.items():
            groups.setdefault(tuple(row[name] for name in key_columns), []).append(
                row_id
            )
        return list(groups.values())

    def distinct(self) -> tuple[str, str]:
        key_columns = self._some()
        self.rows = {ids[0]: self.rows[ids[0]] for ids in self._groups(key_columns)}
        return "Distinct", _format_m_list(key_columns)

    def group(self) -> tuple[str, str]:
        key_columns, rows = self._some(), self.rows
        groups = self._groups(key_columns)
        key_types = {name: self.kinds[name] for name in key_columns}
        aggregations = [
            (name, "Sum", sum, "number") for name in self._some("integer", "number")[:1]
        ]
        for name in self._some("text", "integer", "number", "date"):
            min_or_max = self.random.choice([("Min", min), ("Max", max)])
            aggregations.append((name, *min_or_max, self.kinds[name]))

        self.kinds = key_types | {self.new_name: "integer"}
        self.rows = {ids[0]: rows[ids[0]] | {self.new_name: len(ids)} for ids in groups}
        agg_specs = [
            f"{{{_quote_m_string(self.new_name)}, each Table.RowCount(_), Int64.Type}}"
        ]
        for i, (name, agg_name, function, dtype) in enumerate(aggregations):
            self.kinds[alias := f"{self.new_name}.{i}"] = dtype
            agg_specs.append(
                f"{{{_quote_m_string(alias)}, each List.{agg_name}([{name}])}}"
            )
            for ids in groups:
                values = [
                    rows[row_id][name]
                    for row_id in ids
                    if rows[row_id][name] is not None
                ]
                self.rows[ids[0]][alias] = function(values) if values else None
        return "Group", f"{_format_m_list(key_columns)}, {{{', '.join(agg_specs)}}}"
