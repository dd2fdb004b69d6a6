"""Spelling variants: words that differ from a more frequent one by a single character.

The words form a trie, stored as a table of edges. A search state is a word, the
position reached in it, the trie node reached and whether the one allowed edit is
spent. All states of a level are joined with the edges of that level: a state follows
the edge of its next character, or spends its edit on another edge. States that
arrive at the end of a word with the edit spent are neighbours.

One edit leaves the first or the second half of a word as it was. Each word is
therefore searched twice, forwards and reversed, and starts at the node of its first
half, where few words are left, instead of the root, where all of them are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.tables import stored

#: A-Z in lower case, a-z and the characters from U+00C0 to U+00FF stay; the rest separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def runs(text: str | None) -> list[bytes]:
    """Runs of Latin letters up to U+00FF, A-Z in lower case, one byte for each character."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of all words with at least so many characters and occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            found = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= min_length]
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(runs(value.as_py()))
                if len(counts) > 500_000:
                    yield flush()
        yield flush()

    rows = docs.select(text).mapInArrow(run, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letter(at: Column) -> Column:
    """The character at a position of ``text``, empty at its end."""
    return F.substring(F.col("text"), at + 1, F.lit(1))


def _node(length: Column) -> Column:
    """The trie node of the first characters of ``text``."""
    return F.xxhash64("side", F.substring(F.col("text"), F.lit(1), length))


def _start(length: Column) -> Column:
    return F.floor((length + F.col("side")) / 2).cast("int")


def _searched(words: DataFrame) -> DataFrame:
    """Both directions of the words that share their first half with another word of about their length."""
    lengths = F.sequence(F.col("length") - 1, F.col("length") + 1)
    announced = words.select("side", "text", F.explode(lengths).alias("to"))
    halves = announced.select("to", _node(_start(F.col("to"))).alias("node")).groupBy("to", "node").count().where("count > 1")
    mine = words.withColumn("start", _start(F.col("length"))).withColumn("node", _node(F.col("start")))
    return mine.join(halves, (mine["length"] == halves["to"]) & (mine["node"] == halves["node"]), "left_semi").drop("node")


def _edges(words: DataFrame, level: int) -> DataFrame:
    """Edges from the nodes at ``level``: the character, the node below and one that may follow; empty: the word ends."""
    at = F.lit(level)
    reached = words.where((F.col("length") >= level) & (F.floor((F.col("length") - 1) / 2) <= level))
    return reached.select(
        _node(at).alias("from"), _letter(at).alias("by"), _letter(at + 1).alias("then"), _node(at + 1).alias("to")).distinct()


def _advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states after one more level; ``found`` marks those that ended at the node of another word."""
    here, after, last = _letter(F.col("at")), _letter(F.col("at") + 1), F.col("by") == ""
    exact = F.col("edited") & (F.col("by") == here) & (last | (F.col("then") == after))
    other = ~F.col("edited") & ~last & (F.col("by") != here)
    replaced, inserted = other & (here != "") & (F.col("then") == after), other & (F.col("then") == here)
    moved = states.join(edges, (states["node"] == edges["from"]) & (exact | replaced | inserted))
    places = F.array_compact(F.array(F.when(exact | replaced, F.col("at") + 1), F.when(inserted, F.col("at"))))
    return moved.select("side", "text", F.explode(places).alias("at"), F.col("to").alias("node"), last.alias("found"))


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``words`` (word, n) with one character inserted, deleted or replaced."""
    sides = words.select(F.lit(0).alias("side"), F.col("word").alias("text"), "word", "n").unionByName(
        words.select(F.lit(1).alias("side"), F.reverse("word").alias("text"), "word", "n"))
    sides = stored(sides.withColumn("length", F.length("text")), "spelling-words")
    searched = stored(_searched(sides), "spelling-searched")
    first, last = searched.agg(F.min("start"), F.max("length")).first()
    levels: list[DataFrame] = []
    for level in range(first or 0, (last or -1) + 2):
        at = F.lit(level)
        fresh = searched.where((F.col("start") <= level) & (F.col("length") >= level)).select(
            "side", "text", at.alias("at"), _node(at).alias("node"), F.lit(False).alias("edited"))
        # Of equal characters in a row only the last is deleted, as the result is the same.
        deleted = fresh.where(_letter(at) != _letter(at + 1)).withColumn("at", at + 1).withColumn("edited", F.lit(True))
        states = fresh.unionByName(deleted)
        if levels:
            states = states.unionByName(levels[-1].where("NOT found").drop("found").withColumn("edited", F.lit(True)))
        levels.append(stored(_advance(states, _edges(sides, level)), "spelling-level"))
    if not levels:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    found = reduce(DataFrame.unionByName, [x.where("found").select("side", "text", "node") for x in levels])
    ends = sides.select(_node(F.col("length")).alias("node"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    word = F.when(F.col("side") == 0, F.col("text")).otherwise(F.reverse("text"))
    return found.join(ends, "node").select(word.alias("word"), "near", "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Every step doubles the way covered."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(ways.join(further, "root", "left"), "spelling-roots")
        ways = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where(F.col("further").isNotNull()).isEmpty():
            return ways


def group_variants(docs: DataFrame, text: str = "text", *, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of Latin letters with at least ``min_length`` characters and
    ``min_count`` occurrences in all texts; a NULL text has none. ``form`` is the most
    frequent word one character away, of equal ones the first in code-point order, if
    it occurs at least ``ratio`` times as often, else NULL. ``root`` is where the forms
    lead in the end, the word itself if it has none.
    """
    words = stored(word_counts(docs, text, min_length, min_count), "spelling-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = neighbours(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    better = -F.col("best.n") >= ratio * F.col("n")
    rows = stored(words.join(near, "word", "left").select(
        "word", F.when(better, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, -F.col("best.n")).alias("form_n")), "spelling-forms")
    roots = _roots(rows.where(F.col("form").isNotNull()))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
