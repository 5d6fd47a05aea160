"""Declared schemas and rule specifications of the traffic registry.

Everything the validators need is stated here as data: column types, which
columns are mandatory, byte and digit limits, key columns, references and the
text patterns.  The operators read these tables instead of hard-coding rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PEOPLE = _struct(
    ("person_id", S), ("first_name", S), ("last_name", S), ("birth_date", D),
    ("address", S), ("email", S), ("password", S), ("licence_classes", S),
    ("score", L), ("badge_no", L), ("rank", S), ("department", S), ("kind", S),
)
VEHICLES = _struct(
    ("vin", S), ("owner_id", S), ("model", S), ("body_type", S), ("colour", S),
    ("built_year", I), ("condition", S), ("emission_class", S),
)
REGISTRATIONS = _struct(
    ("registration_id", L), ("vin", S), ("officer_id", S), ("owner_id", S),
    ("registered_on", D), ("plate", S),
)
THEFTS = _struct(
    ("theft_id", L), ("vin", S), ("officer_id", S), ("stolen_on", D),
    ("place", S), ("damage", L), ("status", S),
)
FINES = _struct(
    ("fine_id", L), ("driver_id", S), ("officer_id", S), ("reason", S),
    ("points", L), ("points_valid_for", L), ("issued_on", D), ("place", S),
)
BANS = _struct(
    ("ban_id", L), ("driver_id", S), ("officer_id", S), ("reason", S),
    ("duration", L), ("issued_on", D),
)

# Raw inputs that arrive from outside the registry.
FINE_BATCH = _struct(
    ("arrival_seq", L), ("batch_no", I), ("received_at", T.TimestampType()),
    ("driver_id", S), ("officer_id", S), ("reason", S), ("points", L),
    ("points_valid_for", L), ("issued_on", D), ("place", S),
)
PLATE_LOOKUPS = _struct(("lookup_id", L), ("plate", S), ("asked_at", T.TimestampType()))
PERSON_INTAKE = T.StructType(
    [T.StructField("intake_seq", L, True)]
    + [T.StructField(f.name, S, True) for f in PEOPLE.fields]
    + [T.StructField("given", T.ArrayType(S, True), True)]
)

REGISTRY_SCHEMAS: dict[str, T.StructType] = {
    "people": PEOPLE,
    "vehicles": VEHICLES,
    "registrations": REGISTRATIONS,
    "thefts": THEFTS,
    "fines": FINES,
    "bans": BANS,
}
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "fine_batch": FINE_BATCH,
    "plate_lookups": PLATE_LOOKUPS,
    "person_intake": PERSON_INTAKE,
}
ALL_SCHEMAS = {**REGISTRY_SCHEMAS, **INPUT_SCHEMAS}

# Tables in parent-first order: a table only references tables before it.
LOAD_ORDER = ["people", "vehicles", "registrations", "thefts", "fines", "bans"]

# The first column of every registry table is its key.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in REGISTRY_SCHEMAS.items()}

# Columns of people that may be NULL; every other registry column is mandatory.
PEOPLE_OPTIONAL = ("licence_classes", "score", "badge_no", "rank", "department")


def required_columns(table: str) -> list[str]:
    names = REGISTRY_SCHEMAS[table].names
    if table == "people":
        return [c for c in names if c not in PEOPLE_OPTIONAL]
    return list(names)


# Byte limits of text columns (UTF-8 bytes), by column name.
PERSON_ID_BYTES = 11
TEXT_BYTES = {
    "first_name": 20, "last_name": 20, "colour": 20, "body_type": 20,
    "address": 50, "email": 50, "place": 50, "reason": 50,
    "password": 20,
    "licence_classes": 30, "department": 30, "model": 30,
    "rank": 10, "kind": 10,
    "vin": 17, "plate": 8, "emission_class": 6, "condition": 20, "status": 14,
}
# Columns holding a person id, per table; they share the person-id limit.
PERSON_ID_COLUMNS = {
    "people": ["person_id"],
    "vehicles": ["owner_id"],
    "registrations": ["officer_id", "owner_id"],
    "thefts": ["officer_id"],
    "fines": ["driver_id", "officer_id"],
    "bans": ["driver_id", "officer_id"],
}
# Numbers fail at this absolute value or more: NUMBER(10) columns and the build year.
NUMBER_LIMITS = {
    "score": 10 ** 10, "badge_no": 10 ** 10, "damage": 10 ** 10, "points": 10 ** 10,
    "points_valid_for": 10 ** 10, "duration": 10 ** 10, "built_year": 10 ** 4,
}


def byte_limits(table: str) -> dict[str, int]:
    """Byte limit of every text column of a table."""
    limits = {}
    for f in REGISTRY_SCHEMAS[table].fields:
        if f.name in PERSON_ID_COLUMNS.get(table, []):
            limits[f.name] = PERSON_ID_BYTES
        elif f.name in TEXT_BYTES:
            limits[f.name] = TEXT_BYTES[f.name]
    return limits


def number_limits(table: str) -> dict[str, int]:
    return {c: NUMBER_LIMITS[c] for c in REGISTRY_SCHEMAS[table].names if c in NUMBER_LIMITS}


# References (child table, column) -> (parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("vehicles", "owner_id", "people"),
    ("registrations", "vin", "vehicles"),
    ("registrations", "officer_id", "people"),
    ("registrations", "owner_id", "people"),
    ("thefts", "vin", "vehicles"),
    ("thefts", "officer_id", "people"),
    ("fines", "driver_id", "people"),
    ("fines", "officer_id", "people"),
    ("bans", "driver_id", "people"),
    ("bans", "officer_id", "people"),
]

# Text patterns of the registry, as Java regular expressions anchored at both
# ends (\z, so a trailing newline does not pass).
# Birth number: YYMMDD with month 01-12 and day 01-31, an optional slash, 3 or 4 digits.
BIRTH_NUMBER_PATTERN = r"^[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])/?[0-9]{3,4}\z"
# Email: letters, digits, dots or backslashes; '@'; letters; a dot; letters.
EMAIL_PATTERN = r"^[A-Za-z0-9.\\]+@[A-Za-z]+\.[A-Za-z]+\z"
# VIN: one digit, ten capitals or digits, six digits.
VIN_PATTERN = r"^[0-9][A-Z0-9]{10}[0-9]{6}\z"
# Plate: capitals and digits without G, O, Q or W, with at least one digit.
PLATE_PATTERN = r"^[A-FH-NPR-VX-Z0-9]*[0-9][A-FH-NPR-VX-Z0-9]*\z"

PATTERN_RULES: list[tuple[str, str, str, str]] = [
    # (table, column, rule name, pattern)
    ("people", "person_id", "birth_number", BIRTH_NUMBER_PATTERN),
    ("people", "email", "email", EMAIL_PATTERN),
    ("vehicles", "vin", "vin", VIN_PATTERN),
    ("registrations", "plate", "plate", PLATE_PATTERN),
]

# Person kinds and theft statuses.
CITIZEN, OFFICER = "citizen", "officer"
FOUND, MISSING = "found", "missing"
ENUM_RULES: list[tuple[str, str, tuple[str, ...]]] = [
    ("people", "kind", (CITIZEN, OFFICER)),
    ("thefts", "status", (FOUND, MISSING)),
]

NON_NEGATIVE_RULES: list[tuple[str, str]] = [
    ("thefts", "damage"),
    ("fines", "points"),
    ("fines", "points_valid_for"),
    ("bans", "duration"),
]

OFFICER_FIELDS = ("badge_no", "rank", "department")

# Penalty rules: a fine bans its driver when the score after it is above this.
BAN_THRESHOLD = 10
AUTOMATIC_BAN_REASON = "driver score too high"
DEFAULT_DEPARTMENT = "traffic"
