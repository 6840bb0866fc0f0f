"""Schema rules checked before a batch is loaded. They read the schema, never the rows.

Each rule yields breach rows `rule, position, column_name, expected, actual`;
names compare case-insensitively and types by Spark's SQL type names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

BREACH_SCHEMA = StructType(
    [
        StructField("rule", StringType()),
        StructField("position", IntegerType()),
        StructField("column_name", StringType()),
        StructField("expected", StringType()),
        StructField("actual", StringType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    kind: str
    columns: tuple = ()
    value: object = None
    min_value: int | None = None
    max_value: int | None = None
    other: DataFrame | None = None


def column_to_exist(column: str, column_index: int | None = None) -> Rule:
    """The column exists (at the 1-based `column_index`, when given)."""
    return Rule("column_to_exist", (column,), value=column_index)


def columns_contain_set(columns: Sequence[str]) -> Rule:
    """Every listed column exists."""
    return Rule("contain_set", tuple(columns))


def columns_not_contain_set(columns: Sequence[str]) -> Rule:
    """No listed column exists."""
    return Rule("not_contain_set", tuple(columns))


def columns_match_set(columns: Sequence[str]) -> Rule:
    """The column names equal the listed set."""
    return Rule("match_set", tuple(columns))


def columns_match_ordered_list(columns: Sequence[str]) -> Rule:
    """The column names equal the list, position by position."""
    return Rule("match_ordered_list", tuple(columns))


def column_count_equal(value: int) -> Rule:
    """The table has exactly `value` columns."""
    return Rule("column_count_equal", value=value)


def column_count_between(min_value: int | None = None, max_value: int | None = None) -> Rule:
    """A bound of 0 or None is ignored."""
    return Rule("column_count_between", min_value=min_value, max_value=max_value)


def column_count_equal_other_table(other: DataFrame) -> Rule:
    """The table has as many columns as `other`."""
    return Rule("column_count_equal_other_table", other=other)


def in_type_list(column: str, types: Sequence[str]) -> Rule:
    """The column, if present, has one of the listed SQL types."""
    return Rule("in_type_list", (column,), value=tuple(t.upper() for t in types))


def of_type(column: str, type_name: str) -> Rule:
    """The column, if present, has the given SQL type."""
    return Rule("of_type", (column,), value=(type_name.upper(),))


def _type_name(field: StructField) -> str:
    return field.dataType.simpleString().upper()


def breaches(schema: StructType, rules: Sequence[Rule]) -> list[tuple]:
    """Breach rows of `rules` against `schema`."""
    names = [f.name for f in schema.fields]
    lower = [n.lower() for n in names]
    by_lower = {f.name.lower(): f for f in schema.fields}
    out: list[tuple] = []
    for r in rules:
        if r.kind == "column_to_exist":
            col = r.columns[0]
            if col.lower() not in by_lower:
                out.append(("column_to_exist", r.value, col, col, None))
            elif r.value is not None and lower.index(col.lower()) + 1 != r.value:
                out.append(("column_to_exist", r.value, col, col, names[r.value - 1] if r.value <= len(names) else None))
        elif r.kind == "contain_set":
            out += [("contain_set", None, c, c, None) for c in r.columns if c.lower() not in by_lower]
        elif r.kind == "not_contain_set":
            out += [("not_contain_set", None, c, None, by_lower[c.lower()].name) for c in r.columns if c.lower() in by_lower]
        elif r.kind == "match_set":
            wanted = {c.lower(): c for c in r.columns}
            out += [("match_set", None, c, c, None) for k, c in wanted.items() if k not in by_lower]
            out += [("match_set", None, n, None, n) for n in names if n.lower() not in wanted]
        elif r.kind == "match_ordered_list":
            for i in range(max(len(r.columns), len(names))):
                exp = r.columns[i] if i < len(r.columns) else None
                act = names[i] if i < len(names) else None
                if exp is None or act is None or exp.lower() != act.lower():
                    out.append(("match_ordered_list", i + 1, exp if exp is not None else act, exp, act))
        elif r.kind == "column_count_equal":
            if len(names) != r.value:
                out.append(("column_count_equal", None, None, str(r.value), str(len(names))))
        elif r.kind == "column_count_between":
            lo, hi = r.min_value or None, r.max_value or None
            if (lo is not None and len(names) < lo) or (hi is not None and len(names) > hi):
                out.append(("column_count_between", None, None, f"{lo or ''}..{hi or ''}", str(len(names))))
        elif r.kind == "column_count_equal_other_table":
            other = len(r.other.columns)
            if other != len(names):
                out.append(("column_count_equal_other_table", None, None, str(other), str(len(names))))
        elif r.kind in ("in_type_list", "of_type"):
            col = r.columns[0]
            field = by_lower.get(col.lower())
            if field is not None and _type_name(field) not in r.value:
                out.append((r.kind, None, col, ",".join(r.value), _type_name(field)))
        else:
            raise ValueError(f"unknown rule {r.kind}")
    return out


def breach_report(spark: SparkSession, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Breaches of `df`'s schema as a DataFrame; reads no rows of `df`."""
    return spark.createDataFrame(breaches(df.schema, rules), BREACH_SCHEMA)


def load_with_contract(spark: SparkSession, target: DataFrame | None, batch: DataFrame, keys, rules, merge=None):
    """Upserts `batch` only if its schema keeps every rule.

    Returns `(merged, breaches)`: the merged table (None when a rule broke, so the
    caller writes nothing) and the breach report. `merge(target, batch, keys)`
    defaults to a key upsert.
    """
    from lumbung.operators.incremental import upsert

    report = breach_report(spark, batch, rules)
    if breaches(batch.schema, rules):
        return None, report
    return (merge or upsert)(target, batch, keys), report
