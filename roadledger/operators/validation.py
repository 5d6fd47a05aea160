"""Table-wide validation of the registry.

Each check returns a *violations* DataFrame with one row per failure:
``(table_name, row_key, column_name, rule)``, where ``row_key`` is the row's
first column as text.  Row-local rules of one table are evaluated in a single
projection that builds an array of failed rules and explodes it, so a table
is scanned once whatever the number of rules.  Key and uniqueness checks
aggregate by the key (a partial aggregate, so a hot key collapses before the
shuffle) and reference checks compare distinct references with the parent keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger import schemas as S
from roadledger.functions import rules as R
from roadledger.sources.workspace import staged

VIOLATION_COLUMNS = ["table_name", "row_key", "column_name", "rule"]
FILTER_BITS = 1 << 25  # at most 524,288 rows of 64 bits are broadcast for a column


def _row_key(table: str):
    return F.col(S.PRIMARY_KEYS[table]).cast("string").alias("row_key")


def row_rule_violations(df: DataFrame, table: str, only: set[str] | None = None) -> DataFrame:
    """Failures of the row-local rules of a table (optionally only some rules)."""
    checks = [c for c in R.row_checks(table) if only is None or c[1] in only]
    return (
        df.select(_row_key(table), F.explode(R.failure_array(checks)).alias("f"))
        .select(F.lit(table).alias("table_name"), "row_key",
                F.col("f.column_name").alias("column_name"), F.col("f.rule").alias("rule"))
    )


def primary_key_violations(df: DataFrame, table: str, missing_fails: bool = False) -> DataFrame:
    """Keys shared by two or more rows (one row per shared key value).

    All rows sharing a key have the same row key, so the aggregate alone gives
    the answer and no join back to the table is needed.  With
    ``missing_fails`` a NULL or empty key fails too.
    """
    key = S.PRIMARY_KEYS[table]
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.col("n") >= 2
    if missing_fails:
        missing = F.col(key).isNull()
        if isinstance(S.REGISTRY_SCHEMAS[table][key].dataType, T.StringType):
            missing = missing | (F.col(key) == "")
        bad = bad | missing
    else:
        bad = bad & F.col(key).isNotNull()
    return counted.filter(bad).select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
        F.lit(key).alias("column_name"), F.lit("primary_key").alias("rule"),
    )


def unique_badge_violations(people: DataFrame) -> DataFrame:
    """People whose non-NULL badge number another people row also has."""
    officers = people.select("person_id", "badge_no").filter(F.col("badge_no").isNotNull())
    shared = (
        officers.groupBy("badge_no").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2).select("badge_no")
    )
    return officers.join(shared, "badge_no", "left_semi").select(
        F.lit("people").alias("table_name"), F.col("person_id").alias("row_key"),
        F.lit("badge_no").alias("column_name"), F.lit("unique").alias("rule"),
    )


def dangling_references(references: list[DataFrame], keys: DataFrame) -> DataFrame:
    """Distinct values (``reference``) of one-column tables that are no parent key.

    The references are made distinct before the anti join (a partial
    aggregate, so an officer on a tenth of all rows is one row here).  The few
    dangling values are written, so their size is known and the join back to
    the rows is a broadcast only when they are small.
    """
    values = _union([r.toDF("reference") for r in references]).filter("reference IS NOT NULL").distinct()
    return staged(values.join(keys.toDF("reference"), "reference", "left_anti"))


def shared_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values (``reference``) of a column that two or more rows have."""
    return (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("reference")).agg(F.count(F.lit(1)).alias("n"))
            .filter("n >= 2").select("reference"))


def _place(value: Column) -> Column:
    """The bit for a value, out of ``FILTER_BITS``; NULL has none."""
    return F.when(value.isNotNull(), F.pmod(F.xxhash64(value), F.lit(FILTER_BITS)))


def with_possible_members(rows: DataFrame, sets: dict[str, DataFrame]) -> tuple[DataFrame, Column]:
    """The rows, and a condition on them that is true where a column may hold a value of its set.

    ``sets`` maps columns to tables of one column ``reference``.  Each value sets
    one bit, 64 of which make a row of a table that is small enough for a broadcast
    however large the sets are.  The condition is never false for a row that holds
    such a value; it is also true for the few whose values share a bit with one.
    """
    possible = F.lit(False)
    if not sets:
        return rows, possible
    places = _union([values.select(F.lit(column).alias("column"), _place(F.col("reference")).alias("place"))
                     for column, values in sets.items()])
    words = staged(places.groupBy("column", F.expr("place div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))").alias("bits")))
    rows = rows.withColumns({f"_place_{n}": _place(F.col(column)) for n, column in enumerate(sets)})
    for n, column in enumerate(sets):
        place, word, bits = F.col(f"_place_{n}"), f"_word_{n}", f"_bits_{n}"
        found = words.filter(F.col("column") == column).select(F.col("word").alias(word), F.col("bits").alias(bits))
        rows = rows.join(F.broadcast(found), F.shiftright(place, 6) == F.col(word), "left")
        possible = possible | R.fails(F.getbit(F.col(bits), (place % 64).cast("int")) == 1)
    return rows, possible


def join_badges(rows: DataFrame, badges: DataFrame, spread_by: str) -> DataFrame:
    """Left join on ``badge_no``.

    Most people have no badge.  They get a key of their own that no badge
    equals, so they spread over all tasks instead of filling one.
    """
    key = F.coalesce(F.col("badge_no").cast("string"), F.concat(F.lit("none:"), F.col(spread_by).cast("string")))
    right = badges.withColumn("_badge", F.col("badge_no").cast("string")).drop("badge_no")
    return rows.withColumn("_badge", key).join(right, "_badge", "left").drop("_badge")


def all_foreign_key_violations(tables: dict[str, DataFrame], skip_empty: bool = True) -> DataFrame | None:
    """Non-NULL references that name no parent, for all ten references.

    With ``skip_empty`` an empty reference counts as missing (it fails
    'required', not this rule).
    """
    parts = []
    for parent in sorted({p for _, _, p in S.FOREIGN_KEYS}):
        children = [(t, c) for t, c, p in S.FOREIGN_KEYS if p == parent and t in tables]
        if parent not in tables or not children:
            continue
        dangling = dangling_references([tables[t].select(c) for t, c in children],
                                       tables[parent].select(S.PRIMARY_KEYS[parent]))
        if skip_empty:
            dangling = dangling.filter("reference <> ''")
        parts += [
            tables[t].select(_row_key(t), F.col(c).alias("reference")).join(dangling, "reference", "left_semi").select(
                F.lit(t).alias("table_name"), "row_key", F.lit(c).alias("column_name"), F.lit("foreign_key").alias("rule"))
            for t, c in children]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame | None:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def validate_registry(tables: dict[str, DataFrame]) -> DataFrame:
    """Every failure of every rule over the six registry tables, each once."""
    parts: list[DataFrame] = []
    for t in S.LOAD_ORDER:
        if t not in tables:
            continue
        parts.append(row_rule_violations(tables[t], t))
        parts.append(primary_key_violations(tables[t], t))
    if "people" in tables:
        parts.append(unique_badge_violations(tables["people"]))
    fk = all_foreign_key_violations(tables, skip_empty=False)
    if fk is not None:
        parts.append(fk)
    return _union(parts).distinct()


def violation_summary(violations: DataFrame) -> DataFrame:
    """Failures and distinct failing rows per (table, rule)."""
    return violations.groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("row_key").alias("rows"),
    )


# Single-rule checks: (table_name, row_key, column_name), each failure once.

def _checks_over(tables: dict[str, DataFrame], rule_names: set[str], table_names) -> DataFrame:
    parts = [row_rule_violations(tables[t], t, rule_names) for t in table_names if t in tables]
    return _union(parts).select("table_name", "row_key", "column_name").distinct()


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    return _checks_over(tables, {"required"}, S.LOAD_ORDER)


def check_widths(tables: dict[str, DataFrame]) -> DataFrame:
    return _checks_over(tables, {"width"}, S.LOAD_ORDER)


def check_birth_number(people: DataFrame) -> DataFrame:
    return _checks_over({"people": people}, {"birth_number"}, ["people"])


def check_email(people: DataFrame) -> DataFrame:
    return _checks_over({"people": people}, {"email"}, ["people"])


def check_vin(vehicles: DataFrame) -> DataFrame:
    return _checks_over({"vehicles": vehicles}, {"vin"}, ["vehicles"])


def check_plate(registrations: DataFrame) -> DataFrame:
    return _checks_over({"registrations": registrations}, {"plate"}, ["registrations"])


def check_enum(people: DataFrame, thefts: DataFrame) -> DataFrame:
    return _checks_over({"people": people, "thefts": thefts}, {"enum"}, ["people", "thefts"])


def check_non_negative(tables: dict[str, DataFrame]) -> DataFrame:
    return _checks_over(tables, {"non_negative"}, ["thefts", "fines", "bans"])


def check_officer_fields(people: DataFrame) -> DataFrame:
    return _checks_over({"people": people}, {"officer_fields"}, ["people"])


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [primary_key_violations(tables[t], t, missing_fails=True) for t in S.LOAD_ORDER if t in tables]
    return _union(parts).select("table_name", "row_key", "column_name").distinct()


def check_unique_badge(people: DataFrame) -> DataFrame:
    return unique_badge_violations(people).select("table_name", "row_key", "column_name").distinct()


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return all_foreign_key_violations(tables, skip_empty=True).select(
        "table_name", "row_key", "column_name").distinct()
