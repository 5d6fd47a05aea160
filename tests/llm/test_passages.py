import random
import re

import pytest

from roadledger.llm.passages import remove_repeats, text_units
from tests.llm.helpers import empty, odd, rows

PASSAGE = ("The ferry leaves the northern pier at seven every morning in summer. "
           "Tickets are sold on board and cost four coins for each adult passenger. "
           "Dogs travel free if they are quiet and stay below the upper deck.")


def test_the_earliest_occurrence_stays_and_offsets_are_original(spark):
    docs = {3: f"Own start here.\n{PASSAGE}\nOwn end.", 1: f"First of all. {PASSAGE.upper()} More words follow.",
            2: "All rights reserved.\nNothing else.", 4: "All rights reserved.\nSomething else."}
    found = {r.doc_id: r for r in remove_repeats(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()}
    assert {i for i, r in found.items() if r.removed} == {3}
    assert found[3].text == "Own start here.\nOwn end."
    assert [docs[3][s.start:s.end].strip() for s in found[3].removed] == [PASSAGE]
    assert all(found[i].text == docs[i] for i in (1, 2, 4))


def cleaned(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in remove_repeats(docs).orderBy("doc_id").collect()]


def test_copies_of_short_lines_go(spark):
    names = [f"item {i}" for i in range(15)]
    listed, shuffled = "\n".join(names), "\n".join(names[::2] + names[1::2])
    assert cleaned(spark, listed, f"A new start of the list.\n{listed}\nThe end of this list.", shuffled, listed) == [
        listed, "A new start of the list.\nThe end of this list.", shuffled, ""]
    # The whole run goes, up to a last line that fills no passage of its own.
    verse = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen.\n" \
            "Six more words stand right here.\nAll gone."
    assert cleaned(spark, f"{verse}\nFirst.", f"{verse}\nSecond.") == [f"{verse}\nFirst.", "Second."]


def test_short_copies_of_whole_texts_go(spark):
    assert cleaned(spark, "Good morning!", "Good morning!", "Good morning! And you?", "***", "***", "---", " ", " ") == [
        "Good morning!", "", "Good morning! And you?", "***", "", "---", " ", " "]


def test_the_first_of_many_equal_lines_stays_a_passage(spark):
    assert cleaned(spark, "la\n" * 50) == ["la\n" * 20]


def test_passages_in_writing_without_blanks_go(spark):
    passage = "渡船每天早上七点从北码头出发。船票在船上出售，每位成人四枚硬币。"
    assert cleaned(spark, f"这是第一篇。{passage}", f"另一篇文章的开头。{passage}然后结束了。") == [
        f"这是第一篇。{passage}", "另一篇文章的开头。然后结束了。"]


def test_units_are_lines_and_sentences():
    # The same rule, searched character by character.
    plain = re.compile(r"[^\n]+?(?:[.!?]+(?=\s)|[。！？｡]+[」』”’）]*|(?=\n)|\Z)\s*")
    draw = random.Random(5)
    for letters in ("aB .!?_ \n\t", "aB é.!?。」_ \n\t"):
        for _ in range(20_000):
            text = "".join(draw.choices(letters, k=draw.randrange(16)))
            want = [(*m.span(), " ".join(re.findall(r"\w+", m[0].lower())).encode()) for m in plain.finditer(text)]
            assert [(a, b, normal) for a, b, _, normal in text_units(text)] == [u for u in want if u[2]]


def test_passages_across_small_batches(spark):
    lines = "\n".join(f"item {i}" for i in range(40))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert cleaned(spark, lines, f"A start.\n{lines}\nAn end.", f"Other start.\n{lines}") == [
            lines, "A start.\nAn end.", "Other start.\n"]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_odd_and_empty_tables(spark):
    copies = odd(spark).union(spark.createDataFrame([(None, PASSAGE, None, None, None), (9, PASSAGE, None, None, None)],
                                                    odd(spark).schema))
    found = remove_repeats(copies)
    assert found.count() == copies.count() and found.columns == [*copies.columns, "removed"]
    changed = [r for r in found.collect() if r.removed]
    assert [(r.doc_id, r.text) for r in changed] == [(None, "")]
    assert rows(remove_repeats(empty(spark))) == []
    with pytest.raises(ValueError):
        remove_repeats(odd(spark), into="Text")
