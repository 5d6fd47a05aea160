"""Small tables for the corpus tests; all texts are made up."""

ODD_DOCS = [
    (1, "The red fox runs over the old stone bridge.", "en", "a", 1.5),
    (1, "The red fox runs over the old stone bridge.", "en", "a", 1.5),  # a repeated row
    (2, None, None, None, None),
    (3, "", "en", "a", 0.0),
    (4, " \t\n", "en", None, 1.0),
    (None, "No id here", "en", "b", 1.0),
    (5, "word " * 60_000, "en", "b", 2.0),  # a very long text
    (6, "été ▁ 日本 😀 fin", "fr", "b", 2.0),
]
# "size", "shard" and "rank" are also names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size double"


def odd(spark):
    return spark.createDataFrame(ODD_DOCS, SCHEMA).coalesce(2)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]
