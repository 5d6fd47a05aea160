"""Appending validated person records to a stored people table.

Raw records are typed, defaulted and screened (see
``roadledger.operators.intake``); accepted rows are appended to ``people``
with typed columns and rejected rows go to ``person_quarantine`` with their
failed rules, both in one published version.  Rejected rows change nothing
else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger import schemas as S
from roadledger.operators import intake
from roadledger.sources.store import TableStore
from roadledger.sources.tables import read_table, table_path
from roadledger.sources.workspace import staged

PERSON_QUARANTINE = T.StructType(
    [T.StructField("intake_seq", T.LongType()), T.StructField("raw_person_id", T.StringType())]
    + list(S.PEOPLE.fields)
    + [T.StructField("rules", T.ArrayType(T.StringType()))]
)
DECISIONS = T.StructType([
    T.StructField("intake_seq", T.LongType()), T.StructField("person_id", T.StringType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("rules", T.ArrayType(T.StringType())),
])
STORE_SCHEMAS = {"people": S.PEOPLE, "person_quarantine": PERSON_QUARANTINE, "intake_decisions": DECISIONS}


def append_validated_people(spark: SparkSession, data_dir: str, store_root: str) -> DataFrame:
    """Screen ``person_intake`` against the stored people and append the accepted rows.

    Returns one row per distinct intake_seq: intake_seq, person_id as typed,
    accepted and the sorted failed rules.
    """
    store = TableStore(spark, store_root, STORE_SCHEMAS)
    if store.version() is None:
        store.adopt({"people": table_path(data_dir, "people")}, note="adopted")
    screened = staged(intake.screen_person_intake(read_table(spark, data_dir, "person_intake"), store.read("people")))
    store.commit(
        append={
            "people": screened.filter(F.col("accepted")).select(*S.PEOPLE.names),
            "person_quarantine": screened.filter(~F.col("accepted")),
            "intake_decisions": intake.intake_decisions(screened),
        },
        order=["people", "person_quarantine", "intake_decisions"],
        note="person_intake",
    )
    return store.read_last_segment("intake_decisions")
