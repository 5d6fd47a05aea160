"""Typing raw text columns to declared types, and filling omitted columns.

Raw records arrive as text.  ``coerce_types`` converts each column to its
declared type: empty text becomes NULL; dates must be real ``YYYY-MM-DD``
dates; whole numbers may carry blanks around an optional sign and digits
with an optional fraction, which rounds half away from zero.  A non-empty
value that does not convert becomes NULL and its column is listed in
``cast_failures``.  ``apply_defaults`` fills the columns a record did not
supply (absent from its ``given`` list) with declared defaults, keeping
explicit NULLs.  Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_TEXT = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def text_to_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def text_to_whole(text: Column, target: T.DataType) -> Column:
    """Blanks, an optional sign, digits and an optional fraction; rounds half away from zero."""
    number = F.trim(text)
    whole = F.substring_index(number, ".", 1).try_cast("decimal(38,0)")
    # The first fraction digit alone decides, however long the fraction is.
    away = F.when(number.startswith("-"), -1).otherwise(1)
    rounded = F.when(number.rlike(r"\.[5-9]"), whole + away).otherwise(whole)
    return F.when(text.rlike(NUMBER_TEXT), rounded.try_cast(target))


def typed_column(name: str, target: T.DataType) -> tuple[Column, Column | None]:
    """(typed value, failure flag or None) for one raw text column."""
    text = empty_to_null(F.col(name))
    if isinstance(target, T.StringType):
        return text, None
    if isinstance(target, T.DateType):
        typed = text_to_date(text)
    elif isinstance(target, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        typed = text_to_whole(text, target)
    else:
        typed = text.try_cast(target)
    return typed, text.isNotNull() & typed.isNull()


def coerce_types(df: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns unchanged, every ``schema`` column typed, and ``cast_failures``
    (the failing column names in schema order)."""
    cols, failures = [], []
    for field in schema.fields:
        typed, failed = typed_column(field.name, field.dataType)
        cols.append(typed.alias(field.name))
        if failed is not None:
            failures.append(F.when(failed, F.lit(field.name)))
    failed_names = (F.filter(F.array(*failures), lambda x: x.isNotNull()) if failures
                    else F.array().cast("array<string>"))
    return df.select(*(keep or []), *cols, failed_names.alias("cast_failures"))


def apply_defaults(df: DataFrame, schema: T.StructType, defaults: dict[str, object],
                   given: str = "given", keep: list[str] | None = None) -> DataFrame:
    """Columns absent from the ``given`` list take ``defaults`` (NULL when not named)."""
    out = []
    for field in schema.fields:
        default = F.lit(defaults.get(field.name)).cast(field.dataType)
        supplied = F.coalesce(F.array_contains(F.col(given), field.name), F.lit(False))
        out.append(F.when(supplied, F.col(field.name)).otherwise(default).alias(field.name))
    return df.select(*(keep or []), *out)
