"""Catalogue titles that misspelled review titles probably mean."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import collapsed_title_key
from playlake.operators import all_not_null

#: Most single-character edits between a title and its suggestion, and characters needed for each.
MOST_EDITS = 2
CHARACTERS_PER_EDIT = 5


def _moves(edits: int, reach: int) -> list[Column]:
    """Every two of ``edits + 2`` parts of a key, with how far that many edits can move each.

    ``longer`` is the number of characters that the edits add in all, at most ``reach``.
    """
    names = ("edits", "i", "j", "i_shift", "j_shift", "longer")
    return [
        F.struct(*[F.lit(v).alias(n) for n, v in zip(names, (edits, i, j, a, b, longer), strict=True)])
        for i, j in combinations(range(edits + 2), 2) for a, b, longer in product(range(-reach, reach + 1), repeat=3)
        if abs(a) + abs(b - a) + abs(longer - b) <= edits]


def _fragments(keys: DataFrame, name: str, moves: Column) -> DataFrame:
    """Hashes of each key and of every two of its parts after the ``moves``."""
    text, m = F.col(name), F.col("m")
    length = F.length(text) - m["longer"]

    def part(number: Column, shift: Column) -> Column:
        start, end = (F.floor(n * length / (m["edits"] + 2)).cast("int") for n in (number, number + 1))
        inside = (start + shift >= 0) & (end + shift <= F.length(text))
        return F.when(inside, F.substring(text, start + shift + 1, end - start))

    rows = keys.select(name, F.explode(moves).alias("m")).select(
        name, "m", length.alias("length"), part(m["i"], m["i_shift"]).alias("x"), part(m["j"], m["j_shift"]).alias("y"))
    return rows.where(all_not_null("x", "y")).select(
        F.xxhash64(name).alias(f"{name}_hash"), F.xxhash64("m.edits", "length", "m.i", "m.j", "x", "y").alias("fragment"))


def unmatched_title_suggestions(unmatched: DataFrame, games: DataFrame) -> DataFrame:
    """For each unmatched title key the nearest catalogue keys, all of them if tied.

    ``unmatched`` has ``title_key`` and ``reviews_cnt``. A catalogue key is cut into two
    parts more than there may be edits, so at least two parts are found unchanged in the
    misspelled key, moved by no more places than edits. Only keys that share two such parts
    are compared: one alone, such as a common last word, is shared by too many. Hashes meet
    first, and the keys themselves only for the pairs found. Keys too short for one edit
    get no suggestion.
    """
    catalogue = games.where(all_not_null("gameid", "game_name")).groupBy(
        collapsed_title_key(F.col("game_name")).alias("suggested_key")).agg(F.count_distinct("gameid").alias("games_cnt"))
    allowed = F.least(F.lit(MOST_EDITS), F.floor(F.length("title_key") / CHARACTERS_PER_EDIT)).cast("int")
    titles = unmatched.withColumn("edits", allowed).where("edits >= 1")

    each = range(1, MOST_EDITS + 1)
    moved = F.array(*[F.array(*_moves(edits, edits)) for edits in each])[F.col("edits") - 1]
    unmoved = F.array(*[move for edits in each for move in _moves(edits, 0)])
    sought, indexed = _fragments(titles, "title_key", moved), _fragments(catalogue, "suggested_key", unmoved)
    # Each key has many fragments, which Spark's estimate of the size leaves out, so it would broadcast them.
    near = sought.join(indexed.hint("merge"), "fragment").select("title_key_hash", "suggested_key_hash").distinct()

    pairs = near.join(titles.withColumn("title_key_hash", F.xxhash64("title_key")), "title_key_hash").join(
        catalogue.withColumn("suggested_key_hash", F.xxhash64("suggested_key")), "suggested_key_hash",
    ).withColumn("distance", F.levenshtein("title_key", "suggested_key", MOST_EDITS)).where(F.col("distance").between(1, F.col("edits")))
    nearest = F.min("distance").over(Window.partitionBy("title_key"))
    return pairs.withColumn("nearest", nearest).where("distance = nearest").select(
        "title_key", "suggested_key", "distance", "reviews_cnt", "games_cnt")
