"""Spelling variants of the words of a corpus, found through pairs of trie nodes.

All words are put into two tries, one read forwards and one backwards, and the
nodes of both are numbered.  A place in a word is then a pair of integers: the
node of what stands before it and the node of what stands after it.  Two words
differ by one replaced letter when they have the same pair around a skipped
letter, and by one inserted letter when the pair around a skipped letter of the
longer one is a cut between two letters of the shorter one.  No two words are
ever compared, and no neighbour is missed.

The entries that meet at one pair differ in a single letter, so there are never
more of them than letters.  They are counted and ranked there; pairs of words
are not written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import column, staged

LETTERS = r"[A-Za-zÀ-ÿ]"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_occurrences(docs: DataFrame, least_length: int = 6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word): every run of letters with at least ``least_length`` letters, repeats included.

    A-Z become small letters.  NULL and empty texts have no words.
    """
    runs = F.regexp_extract_all(F.translate(column(docs, text), _CAPITALS, _SMALL),
                                F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    return docs.select(column(docs, doc_id).alias("doc_id"), F.explode(runs).alias("word"))


def spelling_variants(occurrences: DataFrame, least_length: int = 6, least_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every different word in the column ``word``.

    Words need ``least_length`` code points and ``least_count`` occurrences
    (``n``).  ``n_near`` counts the words at one inserted, deleted or replaced
    code point.  ``form`` is the most frequent of them (ties: the first in
    code-point order) if it is at least ``ratio`` times as frequent, else NULL.
    ``root`` is where following the forms ends, the word itself without a form.
    NULL words are ignored; other columns too.  No words give an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in a circle")
    counted = occurrences.groupBy("word").agg(F.count("*").alias("n")).filter(
        (F.col("n") >= least_count) & (F.char_length("word") >= least_length))
    # Sorted first, so that the order of the numbers is that of the words.
    words = staged(counted.orderBy("word").select("word", "n", F.monotonically_increasing_id().alias("id")))
    near = _nearest(_places(words)).hint("merge")
    formed = F.when(-F.col("best.rank") >= F.col("n") * ratio, F.col("best.id"))
    linked = staged(words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), formed.alias("form_id")))
    named = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    roots = _roots(linked.filter("form_id IS NOT NULL").select("id", F.col("form_id").alias("root_id")))
    ends = words.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    return (linked.join(named, "form_id", "left").join(roots.join(ends, "root_id"), "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _places(words: DataFrame) -> DataFrame:
    """(id, n, before, after, whole, first): the pairs of trie nodes of each word.

    ``whole`` marks a cut between two letters, where nothing is skipped; other
    rows skip one letter.  ``first`` marks the first letter of a run of equal
    ones, since skipping any of them leaves the same word.

    Parts and paths take many times the room of the words, which the planner can't
    foresee.  Merge joins keep it from collecting them for a broadcast.
    """
    length = F.char_length("word")
    parts = words.select("id", "word", F.explode(F.sequence(F.lit(0), length)).alias("at")).select(
        "id", "at", F.explode(F.array(
            F.struct(F.lit(True).alias("forward"), F.expr("left(word, at)").alias("part")),
            F.struct(F.lit(False).alias("forward"), F.expr("substring(word, at + 1)").alias("part")))).alias("node")
    ).select("id", "at", "node.*")
    # The root of each trie is left of or right of every word: it has number -1 and needs no join.
    inner = parts.filter("part <> ''")
    nodes = staged(inner.select("forward", "part").distinct().select(
        "forward", "part", F.monotonically_increasing_id().alias("number")))
    numbered = inner.join(nodes.hint("merge"), ["forward", "part"]).select("id", "forward", "at", "number")

    def path(forward: bool) -> Column:
        own = F.sort_array(F.collect_list(F.when(F.col("forward") == forward, F.struct("at", "number"))))
        return F.transform(own, lambda step: step["number"])

    root = F.array(F.lit(-1).cast("long"))
    paths = numbered.groupBy("id").agg(F.concat(root, path(True)).alias("before"),
                                       F.concat(path(False), root).alias("after"))
    letter = F.expr("substring(word, at, 1)")
    skipped = F.struct(F.expr("before[at - 1]").alias("before"), F.expr("after[at]").alias("after"),
                       F.lit(False).alias("whole"),
                       ((F.col("at") == 1) | (letter != F.expr("substring(word, at - 1, 1)"))).alias("first"))
    cut = F.struct(F.expr("before[at]").alias("before"), F.expr("after[at]").alias("after"),
                   F.lit(True).alias("whole"), F.lit(False).alias("first"))
    placed = words.join(paths.hint("merge"), "id").select("*", F.explode(F.sequence(F.lit(0), length)).alias("at"))
    return placed.select("id", "n", F.explode(F.when(F.col("at") > 0, F.array(skipped, cut)).otherwise(
        F.array(cut))).alias("place")).select("id", "n", "place.*")


def _nearest(places: DataFrame) -> DataFrame:
    """(id, n_near, best): number of near words, and the most frequent one as (rank, id), rank being -n."""
    pair = Window.partitionBy("before", "after")
    # Skipping rows come first, the most frequent word in front; at most one whole word follows.
    order = pair.orderBy("whole", "rank", "id")
    other = F.struct("rank", "id")
    rows = places.withColumn("rank", -F.col("n")).select(
        "id", "whole", "first",
        F.count(F.when(~F.col("whole"), 1)).over(pair).alias("replacing"),
        F.count(F.when(F.col("first"), 1)).over(pair).alias("longer"),
        F.min(F.when(F.col("first"), other)).over(pair).alias("best_longer"),
        F.min(F.when(F.col("whole"), other)).over(pair).alias("shorter"),
        F.min(F.when(~F.col("whole"), other)).over(pair).alias("leading"),
        F.lead(F.when(~F.col("whole"), other)).over(order).alias("following"))
    replaced = F.when(F.col("leading.id") == F.col("id"), F.col("following")).otherwise(F.col("leading"))
    shorter = F.when(F.col("first"), F.col("shorter"))
    count = F.when(F.col("whole"), F.col("longer")).otherwise(
        F.col("replacing") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0))
    best = F.when(F.col("whole"), F.col("best_longer")).otherwise(
        F.coalesce(F.least(replaced, shorter), replaced, shorter))
    return rows.select("id", count.alias("near"), best.alias("best")).filter("near > 0").groupBy("id").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root_id) with every form followed to its end, twice as far in each pass.

    Each form is several times as frequent as its word, so even the longest
    chain is short and a few passes end it.
    """
    roots = staged(forms)
    while True:
        onward = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        if roots.join(onward, "root_id", "left_semi").isEmpty():
            return roots
        roots = staged(roots.join(onward, "root_id", "left").select(
            "id", F.coalesce("next_id", "root_id").alias("root_id")))
