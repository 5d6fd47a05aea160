"""Loading the registry: validate every table and store the rows that pass.

Tables are read under their declared schemas and validated parents first
(people; vehicles; then registrations, thefts, fines and bans).  A row is
accepted when it breaks no row rule, its key is not shared, a person's badge
is not shared, and every reference names an *accepted* parent, so the child
of a rejected parent is rejected too.  The accepted tables, the violations and
a per-table summary are published together as one version of a
``TableStore``: a rerun (a reload) replaces them, and a reload that fails
part-way leaves the previous registry readable.

Run as a standalone job::

    python -m roadledger.plans.registry --input DIR --output DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger import schemas as S
from roadledger.functions import rules as R
from roadledger.operators.intake import first_comers
from roadledger.operators.validation import dangling_references, join_badges, shared_values, with_possible_members
from roadledger.sources.store import TableStore
from roadledger.sources.tables import load_tables
from roadledger.sources.workspace import staged

VIOLATIONS = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_key", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("rule", T.StringType()),
])
SUMMARY = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_read", T.LongType()),
    T.StructField("rows_accepted", T.LongType()), T.StructField("rows_rejected", T.LongType()),
])
REJECTIONS = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_key", T.StringType()),
    T.StructField("rules", T.ArrayType(T.StringType())),
])
STORE_SCHEMAS = {**S.REGISTRY_SCHEMAS, "violations": VIOLATIONS, "load_summary": SUMMARY,
                 "rejections": REJECTIONS}


def _struct(column: str, rule: str):
    return F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))


def flag_table(df: DataFrame, table: str, accepted_parents: dict[str, DataFrame], shared_keys_fail: bool = True,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """The table's rows with ``_failures``: every rule each row breaks.

    ``accepted_parents`` maps a parent table name to its accepted rows.  Rows
    with a common key or badge all fail, unless ``shared_keys_fail`` is off.
    """
    sound, doubtful = sort_out(df, table, accepted_parents, shared_keys_fail, keep)
    return sound.withColumn("_failures", R.failure_array([])).unionByName(doubtful)


def sort_out(df: DataFrame, table: str, accepted_parents: dict[str, DataFrame], shared_keys_fail: bool = True,
             keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(rows that surely break no rule, all others with ``_failures``).

    Most rows are sound, and they are never shuffled: only rows that break a row
    rule, or may hold a shared key or a dangling reference, meet those values.
    """
    key = S.PRIMARY_KEYS[table]
    bad = {}  # column -> (the values that fail, the rule)
    if shared_keys_fail:
        bad[key] = staged(shared_values(df, key)), "primary_key"
        if table == "people":
            bad["badge_no"] = staged(shared_values(df, "badge_no")), "unique"
    for child, column, parent in S.FOREIGN_KEYS:
        if child == table:
            parents = accepted_parents[parent].select(S.PRIMARY_KEYS[parent])
            bad[column] = dangling_references([df.select(column)], parents), "foreign_key"
    names = [*S.REGISTRY_SCHEMAS[table].names, *keep]
    rows, doubt = with_possible_members(df, {column: values for column, (values, _) in bad.items()})
    for _, _, failed in R.row_checks(table):
        doubt = doubt | failed
    sound, doubtful = rows.filter(~doubt).select(*names), rows.filter(doubt).select(*names)

    extra = []
    for column, (values, rule) in bad.items():
        flag = f"_bad_{column}"
        values = values.select(F.col("reference").alias(column), F.lit(True).alias(flag))
        doubtful = (join_badges(doubtful, values, spread_by=key) if column == "badge_no"
                    else doubtful.join(values, column, "left"))
        extra.append(F.when(R.fails(F.col(flag)), _struct(column, rule)))
    failures = R.failure_array(R.row_checks(table))
    if extra:
        failures = F.concat(failures, F.filter(F.array(*extra), lambda x: x.isNotNull()))
    return sound, doubtful.select(*names, failures.alias("_failures"))


def validated_registry(tables: dict[str, DataFrame], write: Callable[[str, DataFrame], DataFrame] | None = None,
                       ) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """(accepted tables, violations, summary) for the six registry tables.

    Each table's accepted rows are written once, by ``write(table, rows)``,
    which returns them as written; without it they are staged.  The children's
    reference checks read that copy, so no table is validated twice and lineage
    stays short.
    """
    accepted: dict[str, DataFrame] = {}
    violations: list[DataFrame] = []
    summaries: list[DataFrame] = []
    for table in S.LOAD_ORDER:
        sound, doubtful = sort_out(tables[table], table, accepted)
        doubtful = staged(doubtful)
        rows = sound.unionByName(doubtful.filter(F.size("_failures") == 0).drop("_failures"))
        accepted[table] = write(table, rows) if write else staged(rows)
        rejected = doubtful.filter(F.size("_failures") > 0)
        key = S.PRIMARY_KEYS[table]
        violations.append(rejected.select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
            F.explode("_failures").alias("f"),
        ).select("table_name", "row_key", "f.column_name", "f.rule"))
        summaries.append(
            accepted[table].select(F.lit(True).alias("ok")).unionByName(rejected.select(F.lit(False).alias("ok")))
            .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if("ok").alias("rows_accepted"))
            .select(F.lit(table).alias("table_name"), "rows_read", "rows_accepted",
                    (F.col("rows_read") - F.col("rows_accepted")).alias("rows_rejected")))
    all_violations = violations[0]
    for v in violations[1:]:
        all_violations = all_violations.unionByName(v)
    summary = summaries[0]
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    return accepted, all_violations.distinct(), summary.coalesce(1)


def load_registry(spark: SparkSession, input_dir: str, output_dir: str,
                  organised_by: dict[str, str] | None = None) -> DataFrame:
    """Validate the registry in ``input_dir`` and publish it in ``output_dir``.

    Running it again on the same output replaces the stored registry (a
    reload): tables are written parents first and become visible together
    only after the last one is written.  ``organised_by`` maps tables to the
    column that their rows are laid out by.  Returns the per-table summary.
    """
    return store_registry(spark, load_tables(spark, input_dir), output_dir, organised_by)


def store_registry(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str,
                   organised_by: dict[str, str] | None = None) -> DataFrame:
    """``load_registry`` for tables that are already read."""
    store = open_registry(spark, output_dir, organised_by)
    load_into(store, tables)
    return store.read("load_summary")


def load_into(store: TableStore, tables: dict[str, DataFrame], only: dict[str, Column] | None = None) -> None:
    """Validate the tables and publish them in a store, with the violations and the summary.

    ``only`` maps tables to a condition: other accepted rows of them are counted, but not stored.
    """
    only, segments = only or {}, {}

    def write(table: str, rows: DataFrame) -> DataFrame:
        if table in only:
            return staged(rows)
        segments[table], written = store.write_ahead(table, rows)
        return written

    accepted, violations, summary = validated_registry(tables, write)
    chosen = {table: accepted[table].filter(condition) for table, condition in only.items()}
    store.commit(replace={**segments, **chosen, "violations": violations, "load_summary": summary},
                 order=[*S.LOAD_ORDER, "violations", "load_summary"], note="load")


def open_registry(spark: SparkSession, output_dir: str, organised_by: dict[str, str] | None = None) -> TableStore:
    """The registry stored in a folder; what is written from now on is laid out by the given columns."""
    return TableStore(spark, output_dir, STORE_SCHEMAS, organised_by)


def screen_batch(stored: dict[str, DataFrame], table: str, batch: DataFrame, order: str | None = None) -> DataFrame:
    """A batch of new rows for ``table`` with ``_failures`` against the stored registry.

    Row rules as in a load; keys (and people's badges) already stored fail, and
    references must name stored rows.  Rows of the batch that share a key all
    fail, or, with a column ``order``, all but the first that fails nothing else.
    """
    parents = {p: stored[p] for c, _, p in S.FOREIGN_KEYS if c == table}
    keep = (order,) if order else ()
    flagged = flag_table(batch, table, parents, shared_keys_fail=order is None, keep=keep)
    key = S.PRIMARY_KEYS[table]
    taken = stored[table].select(F.col(key), F.lit(True).alias("_key_taken")).dropDuplicates([key])
    flagged = flagged.join(taken, key, "left")
    extra = [F.when(R.fails(F.col("_key_taken")), _struct(key, "primary_key"))]
    if table == "people":
        badges = stored["people"].filter(F.col("badge_no").isNotNull()).select(
            "badge_no", F.lit(True).alias("_badge_taken")).dropDuplicates(["badge_no"])
        flagged = join_badges(flagged, badges, spread_by=key)
        extra.append(F.when(R.fails(F.col("_badge_taken")), _struct("badge_no", "unique")))
    failures = F.concat(F.col("_failures"), F.filter(F.array(*extra), lambda x: x.isNotNull()))
    screened = flagged.select(*S.REGISTRY_SCHEMAS[table].names, *keep, failures.alias("_failures"))
    return _first_rows(staged(screened), table, order) if order else screened


def _first_rows(screened: DataFrame, table: str, order: str) -> DataFrame:
    """The rows, in which only the first valid one of each key has no failures.

    Rows count one after another in ``order``, so it must differ between rows
    with a common key.  A row that fails takes nothing away from later ones.
    """
    key, valid = S.PRIMARY_KEYS[table], screened.filter(F.size("_failures") == 0)
    if table == "people":
        winners = first_comers(valid.withColumnRenamed(order, "intake_seq")).select(
            key, "badge_no", F.col("intake_seq").alias("_first"))
    else:
        winners = valid.groupBy(key).agg(F.min(order).alias("_first"))
    rows = screened.join(winners.select(key, "_first"), key, "left")
    lost = [F.when(R.fails(F.col(order) > F.col("_first")), _struct(key, "primary_key"))]
    if table == "people":
        badges = winners.filter("badge_no IS NOT NULL").select("badge_no", F.col("_first").alias("_first_badge"))
        rows = join_badges(rows, badges, spread_by=key)
        lost.append(F.when(R.fails(F.col(order) > F.col("_first_badge")), _struct("badge_no", "unique")))
    failures = F.array_distinct(F.concat(F.col("_failures"), F.filter(F.array(*lost), lambda x: x.isNotNull())))
    return rows.select(*S.REGISTRY_SCHEMAS[table].names, order, failures.alias("_failures"))


def append_validated(store: TableStore, table: str, batch: DataFrame, order: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Append the rows of ``batch`` that pass every rule to a stored table.

    With a column ``order`` the rows count one after another, so the first valid
    one of each key is appended; without it no row of a shared key is.
    Returns (accepted rows, rejected rows as table_name, row_key, rules).
    Accepted rows and the rejections are published in one version; rejected
    rows change nothing else.  Fines are refused: they also change scores and
    bans, so they go through ``roadledger.plans.fines``.
    """
    screened = screened_for(store, table, batch, order)
    accepted, rejected = split_screened(screened, table)
    store.commit(append={table: accepted, "rejections": rejected}, order=[table, "rejections"],
                 note=f"append {table}")
    return accepted, rejected


def screened_for(store: TableStore, table: str, batch: DataFrame, order: str | None = None) -> DataFrame:
    """``screen_batch`` against the stored tables, written once."""
    if table == "fines":
        raise ValueError("record new fines with roadledger.plans.fines, which also updates scores and bans")
    return staged(screen_batch({name: store.read(name) for name in S.LOAD_ORDER}, table, batch, order))


def split_screened(screened: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """The accepted rows, and the rejected ones as table_name, row_key and rules."""
    accepted = screened.filter(F.size("_failures") == 0).select(*S.REGISTRY_SCHEMAS[table].names)
    rejected = screened.filter(F.size("_failures") > 0).select(
        F.lit(table).alias("table_name"), F.col(S.PRIMARY_KEYS[table]).cast("string").alias("row_key"),
        R.sorted_rule_names(F.col("_failures")).alias("rules"))
    return accepted, rejected


def main(argv=None) -> None:
    from roadledger.session import build_session

    parser = argparse.ArgumentParser(description="Validate and store the traffic registry.")
    parser.add_argument("--input", required=True, help="folder with the six registry tables")
    parser.add_argument("--output", required=True, help="folder of the stored registry")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    load_registry(spark, args.input, args.output).show(truncate=False)


if __name__ == "__main__":
    main()
