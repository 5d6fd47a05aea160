"""Raw person records: typing, defaults and validation before they enter people.

Clerks type every value as text and list the columns they supplied in
``given``.  Records are typed (``''`` becomes NULL; dates must be real
``YYYY-MM-DD`` dates; numbers may carry blanks, a sign and a fraction, which
rounds half away from zero), defaulted (an omitted score is 0, other omitted
columns are NULL, an explicit NULL stays NULL) and then checked against the
people rules.  All of it is built-in column expressions in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger import schemas as S
from roadledger.functions import rules as R
from roadledger.functions.casting import apply_defaults, coerce_types
from roadledger.operators.validation import join_badges
from roadledger.sources.workspace import staged

PERSON_DEFAULTS = {"score": 0}  # an omitted score is 0; other omitted columns are NULL


def coerce_person_intake(intake: DataFrame) -> DataFrame:
    """Distinct intake rows typed to the people columns, with ``cast_failures`` and the id as typed in."""
    distinct = intake.dropDuplicates(["intake_seq"]).withColumn("raw_person_id", F.col("person_id"))
    return coerce_types(distinct, S.PEOPLE, keep=["intake_seq", "given", "raw_person_id"])


def apply_person_defaults(typed: DataFrame) -> DataFrame:
    """Replace omitted columns (absent from ``given``) by their defaults."""
    return apply_defaults(typed, S.PEOPLE, PERSON_DEFAULTS,
                          keep=["intake_seq", "cast_failures", "raw_person_id"])


def prepared_intake(intake: DataFrame) -> DataFrame:
    """Typed and defaulted intake."""
    return apply_person_defaults(coerce_person_intake(intake))


def _local_failures(df: DataFrame) -> Column:
    """Row-local people rules plus 'cast', as array<struct<column_name, rule>>."""
    checks = [c for c in R.row_checks("people") if c[1] not in ("primary_key", "unique")]
    local = R.failure_array(checks)
    casts = F.transform(F.col("cast_failures"),
                        lambda c: F.struct(c.alias("column_name"), F.lit("cast").alias("rule")))
    return F.concat(casts, local)


def _key_struct(column: str, rule: str) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))


def validate_person_intake(intake: DataFrame, people: DataFrame) -> DataFrame:
    """Every (intake_seq, column_name, rule) a raw person record breaks.

    Keys: a person id fails 'primary_key' when NULL, already stored, or shared
    with a smaller intake_seq; a badge fails 'unique' when already stored or
    shared with a smaller intake_seq.
    """
    rows = prepared_intake(intake)
    stored_ids = people.select(F.col("person_id"), F.lit(True).alias("_id_stored")).dropDuplicates(["person_id"])
    stored_badges = people.filter(F.col("badge_no").isNotNull()).select(
        "badge_no", F.lit(True).alias("_badge_stored")).dropDuplicates(["badge_no"])
    first_id = rows.filter(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.min("intake_seq").alias("_first_id"))
    first_badge = rows.filter(F.col("badge_no").isNotNull()).groupBy("badge_no").agg(
        F.min("intake_seq").alias("_first_badge"))
    badges = stored_badges.join(first_badge, "badge_no", "full")
    joined = join_badges(rows.join(stored_ids, "person_id", "left").join(first_id, "person_id", "left"), badges, "intake_seq")
    pk_bad = (
        F.col("person_id").isNull() | F.col("_id_stored").isNotNull()
        | (F.col("intake_seq") > F.col("_first_id"))
    )
    badge_bad = F.col("badge_no").isNotNull() & (
        F.col("_badge_stored").isNotNull() | (F.col("intake_seq") > F.col("_first_badge")))
    failures = F.concat(
        _local_failures(joined),
        F.array(F.when(R.fails(pk_bad), _key_struct("person_id", "primary_key")),
                F.when(R.fails(badge_bad), _key_struct("badge_no", "unique"))),
    )
    return joined.select("intake_seq", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f")).select(
        "intake_seq", F.col("f.column_name").alias("column_name"), F.col("f.rule").alias("rule")
    ).distinct()


def screen_person_intake(intake: DataFrame, people: DataFrame) -> DataFrame:
    """Decide which intake rows may be appended to people.

    Rows are taken in intake_seq order: one is accepted when it breaks no row
    rule and its id and badge are neither stored nor those of a row accepted
    before it.  Returns the typed people columns
    with ``intake_seq``, ``raw_person_id``, ``accepted`` and ``rules``.
    """
    rows = prepared_intake(intake)
    stored_ids = people.select(F.col("person_id"), F.lit(True).alias("_id_stored")).dropDuplicates(["person_id"])
    stored_badges = people.filter(F.col("badge_no").isNotNull()).select(
        "badge_no", F.lit(True).alias("_badge_stored")).dropDuplicates(["badge_no"])
    joined = join_badges(rows.join(stored_ids, "person_id", "left"), stored_badges, "intake_seq")
    base = F.concat(
        _local_failures(joined),
        F.array(
            F.when(R.fails(F.col("person_id").isNotNull() & F.col("_id_stored").isNotNull()),
                   _key_struct("person_id", "primary_key")),
            F.when(R.fails(F.col("badge_no").isNotNull() & F.col("_badge_stored").isNotNull()),
                   _key_struct("badge_no", "unique")),
        ),
    )
    checked = staged(joined.withColumn("_base", F.filter(base, lambda x: x.isNotNull())).drop("_id_stored", "_badge_stored"))
    taken = first_comers(checked.filter(F.size("_base") == 0))
    ids = taken.select("person_id", F.col("intake_seq").alias("_first_id"))
    badges = taken.filter("badge_no IS NOT NULL").select("badge_no", F.col("intake_seq").alias("_first_badge"))
    ranked = join_badges(checked.join(ids, "person_id", "left"), badges, "intake_seq")
    valid_so_far = F.size("_base") == 0
    lost_id = valid_so_far & (F.col("intake_seq") > F.col("_first_id"))
    lost_badge = valid_so_far & F.col("badge_no").isNotNull() & (F.col("intake_seq") > F.col("_first_badge"))
    rules = F.concat(
        F.col("_base"),
        F.array(F.when(R.fails(lost_id), _key_struct("person_id", "primary_key")),
                F.when(R.fails(lost_badge), _key_struct("badge_no", "unique"))),
    )
    names = R.sorted_rule_names(F.filter(rules, lambda x: x.isNotNull()))
    return ranked.withColumn("rules", names).withColumn("accepted", F.size("rules") == 0).select(
        "intake_seq", "raw_person_id", *S.PEOPLE.names, "accepted", "rules")


def first_comers(valid: DataFrame) -> DataFrame:
    """The rows that get in when each takes its id and badge away from all later ones.

    A row that is first for both its id and its badge gets in and puts out the
    rows that share either; the rest is decided again.  Nearly every
    row is decided at once: each further pass needs a chain of rows that
    share by turns an id and a badge.
    """
    columns = ["intake_seq", "person_id", "badge_no"]
    undecided, accepted = staged(valid.select(*columns)), None
    while accepted is None or not undecided.isEmpty():
        first_id = undecided.groupBy("person_id").agg(F.min("intake_seq").alias("_first_id"))
        first_badge = undecided.filter("badge_no IS NOT NULL").groupBy("badge_no").agg(
            F.min("intake_seq").alias("_first_badge"))
        won = staged(join_badges(undecided.join(first_id, "person_id"), first_badge, "intake_seq").filter(
            "intake_seq = _first_id AND (badge_no IS NULL OR intake_seq = _first_badge)").select(*columns))
        accepted = won if accepted is None else accepted.unionByName(won)
        taken = won.filter("badge_no IS NOT NULL").select("badge_no", F.lit(True).alias("_taken"))
        undecided = staged(join_badges(undecided.join(won, "person_id", "left_anti"), taken, "intake_seq").filter(
            "_taken IS NULL").select(*columns))
    return accepted


def intake_decisions(screened: DataFrame) -> DataFrame:
    """(intake_seq, person_id as typed, accepted, rules)."""
    return screened.select("intake_seq", F.col("raw_person_id").alias("person_id"), "accepted", "rules")
