"""Column expressions for the registry's declared rules.

Each rule is a boolean ``Column`` that is true when a value *fails*.  A rule
on a NULL value passes (only the 'required' rule looks at NULLs), which is how
SQL CHECK constraints treat NULL.  All expressions are built-in Spark
functions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger import schemas as S


def fails(condition: Column) -> Column:
    """A failure flag that is false, never NULL, when the condition is NULL."""
    return F.coalesce(condition, F.lit(False))


def is_missing(col: Column, is_text: bool) -> Column:
    """NULL, or empty text ('' is missing, a blank is not)."""
    return (col.isNull() | (col == F.lit(""))) if is_text else col.isNull()


def over_bytes(col: Column, limit: int) -> Column:
    return fails(F.octet_length(col) > F.lit(limit))


def over_digits(col: Column, limit: int) -> Column:
    """Absolute value at or above the limit (written without abs, which overflows)."""
    return fails((col >= F.lit(limit)) | (col <= F.lit(-limit)))


def breaks_pattern(col: Column, pattern: str) -> Column:
    return fails(~col.rlike(pattern))


def not_in(col: Column, values) -> Column:
    return fails(~col.isin(*values))


def negative(col: Column) -> Column:
    return fails(col < F.lit(0))


def officer_fields_mismatch(kind: Column, badge: Column, rank: Column, department: Column) -> Column:
    """Officers carry badge, rank and department; citizens carry none of them.

    A NULL kind passes (it fails 'required' instead); any other kind fails.
    """
    none_set = badge.isNull() & rank.isNull() & department.isNull()
    all_set = badge.isNotNull() & rank.isNotNull() & department.isNotNull()
    ok = (
        kind.isNull()
        | ((kind == F.lit(S.CITIZEN)) & none_set)
        | ((kind == F.lit(S.OFFICER)) & all_set)
    )
    return ~fails(ok)


def row_checks(table: str, schema: T.StructType | None = None) -> list[tuple[str, str, Column]]:
    """Every row-local rule of a registry table as (column_name, rule, failed).

    Keys, uniqueness and references need other rows and are checked elsewhere.
    """
    schema = schema or S.REGISTRY_SCHEMAS[table]
    types = {f.name: f.dataType for f in schema.fields}
    checks: list[tuple[str, str, Column]] = []
    for c in S.required_columns(table):
        checks.append((c, "required", is_missing(F.col(c), isinstance(types[c], T.StringType))))
    for c, n in S.byte_limits(table).items():
        checks.append((c, "width", over_bytes(F.col(c), n)))
    for c, n in S.number_limits(table).items():
        checks.append((c, "width", over_digits(F.col(c), n)))
    for t, c, rule, pattern in S.PATTERN_RULES:
        if t == table:
            checks.append((c, rule, breaks_pattern(F.col(c), pattern)))
    for t, c, values in S.ENUM_RULES:
        if t == table:
            checks.append((c, "enum", not_in(F.col(c), values)))
    for t, c in S.NON_NEGATIVE_RULES:
        if t == table:
            checks.append((c, "non_negative", negative(F.col(c))))
    if table == "people":
        checks.append((
            "kind", "officer_fields",
            officer_fields_mismatch(F.col("kind"), F.col("badge_no"), F.col("rank"), F.col("department")),
        ))
    return checks


def failure_array(checks: list[tuple[str, str, Column]]) -> Column:
    """array<struct<column_name, rule>> of the checks that fail on a row."""
    if not checks:
        return F.array().cast("array<struct<column_name:string,rule:string>>")
    items = F.array(*[
        F.when(failed, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")))
        for c, r, failed in checks
    ])
    return F.filter(items, lambda x: x.isNotNull())


def sorted_rule_names(failures: Column) -> Column:
    """Sorted distinct rule names of an array<struct<column_name, rule>>."""
    return F.array_sort(F.array_distinct(F.transform(failures, lambda x: x["rule"])))
