"""A copy of the registry for analysts that names nobody but joins and counts as before.

Ids of people, VINs and plates become keyed digests (HMAC-SHA256).  Equal values
have equal pseudonyms in every table and column.  There are few possible ids, so
a plain digest could be undone by trying them all; without the key this can't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger import schemas as S
from roadledger.sources.store import TableStore

LEFT_OUT = ("first_name", "last_name", "address", "email", "password", "badge_no")
_BLOCK = 64  # bytes of a SHA-256 block


def pseudonym(value: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a text column under the key, in hexadecimal (NULL stays NULL)."""
    if len(key) < 16:
        raise ValueError("the key needs 16 bytes or more")
    if len(key) > _BLOCK:
        raise ValueError(f"the key must not be longer than {_BLOCK} bytes")
    padded = key.ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ mask for b in padded)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def pseudonymised(table: str, rows: DataFrame, key: bytes) -> DataFrame:
    """A registry table without names and contacts; birth dates become years."""
    hidden = {*S.PERSON_ID_COLUMNS.get(table, []), "vin", "plate"}
    return rows.select(*(
        pseudonym(F.col(c), key).alias(c) if c in hidden else F.year(c).alias("birth_year") if c == "birth_date" else F.col(c)
        for c in rows.columns if c not in LEFT_OUT))


def pseudonymise_registry(spark: SparkSession, tables: dict[str, DataFrame], key: bytes, store_root: str) -> DataFrame:
    """Write the copy of all six tables; returns its fines with the driver's year of birth.

    Hexadecimal digests hold half a byte a letter, which only an entropy coder such as zstd makes use of.
    """
    store = TableStore(spark, store_root, {}, compression="zstd")
    store.commit(replace={name: pseudonymised(name, tables[name], key) for name in S.LOAD_ORDER}, note="pseudonymised")
    # Rows meet as bytes, which take half the room of their digits.
    born = store.read("people").groupBy(F.unhex("person_id").alias("driver")).agg(F.max("birth_year").alias("driver_born"))
    fines = store.read("fines").select("fine_id", F.unhex("driver_id").alias("driver"), F.unhex("officer_id").alias("officer"),
                                       "points", "issued_on")
    return fines.join(born, "driver", "left").select(
        "fine_id", *(F.lower(F.hex(c)).alias(c) for c in ("driver", "officer")), "driver_born", "points", "issued_on")
