"""Near-duplicate groups from SimHash fingerprints.

Each text gets a 64-bit fingerprint. Fingerprints are embedded as the number of
set bits in each of 16 segments. The Manhattan distance of two such vectors is
never more than the number of differing bits, so every linked pair lies close
together on the grid of vectors; pairs found there are then checked exactly.
Equal fingerprints are merged before anything is joined, so a large group of
copies costs no more than one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.tables import stored

SEED = 42
SEGMENT_BITS = 4
#: Bits of a grid key per segment: room for counts of -1 to 5, shifted by one.
KEY_BITS = 3
#: The grid search looks one step around each vector and so finds pairs up to two steps apart.
MAX_DISTANCE = 2
ROWS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash over word shingles, repeats included: a bit is set when over half of their hashes have it.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. A shorter text is one shingle; no words at all give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - size])).tolist()
    stops = (ends[size - 1:] - 1).tolist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, starts, stops)), repeat(SEED)),
                         dtype=">u8", count=len(starts))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), ROWS_AT_ONCE):
        part = hashes[at:at + ROWS_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long; one row per row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fp bigint")


def linked(fps: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints in ``fps`` that differ in 1 to ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the grid search finds distances up to {MAX_DISTANCE}")
    segments = range(64 // SEGMENT_BITS)
    mask = (1 << SEGMENT_BITS) - 1
    cell = sum(((F.bit_count(F.shiftrightunsigned("fp", SEGMENT_BITS * i).bitwiseAND(F.lit(mask))) + 1).cast("long")
                * F.lit(1 << (KEY_BITS * i)) for i in segments), F.lit(0).cast("long"))
    steps = [0] + [sign * (1 << (KEY_BITS * i)) for i in segments for sign in (1, -1)]
    near = fps.select("fp", cell.alias("cell")).select(
        "fp", "cell", F.explode(F.array(*[F.col("cell") + F.lit(s) for s in steps])).alias("meet"))
    # Spark estimates the size of ``near`` from ``fps``, many times too low, and would broadcast it through the driver.
    a, b = near.alias("a"), near.alias("b").hint("merge")
    # Two vectors in one cell meet there and in all its neighbours; only the cell itself counts.
    once = (F.col("a.cell") != F.col("b.cell")) | (F.col("a.cell") == F.col("a.meet"))
    differing = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp")))
    return a.join(b, (F.col("a.meet") == F.col("b.meet")) & (F.col("a.fp") < F.col("b.fp")) & once
                  & (differing <= max_distance)).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches over the edges ``a``-``b``.

    Alternates two steps until the edges stop changing: every larger neighbour
    of a node is tied to the smallest one, then every smaller neighbour is. Each
    round roughly squares how far a node sees, and is written to the shared
    folder, so a lost executor never sends the work back to the first round.
    """
    def tie(pairs: DataFrame) -> DataFrame:
        """``pairs``: node, neighbour. Ties all its neighbours and itself to the smallest of them."""
        least = pairs.groupBy("node").agg(F.min("neighbour").alias("m")).select(
            "node", F.least("node", "m").alias("m"))
        both = pairs.join(least, "node")
        return both.select(F.col("neighbour").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # From here on an edge leads from the larger node ``a`` to the smaller ``b``.
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "component-edges")
    before, after = None, state(now)
    while before != after:
        around = now.select(F.col("a").alias("node"), F.col("b").alias("neighbour")).unionByName(
            now.select(F.col("b").alias("node"), F.col("a").alias("neighbour")))
        least = around.groupBy("node").agg(F.min("neighbour").alias("m")).select("node", F.least("node", "m").alias("m"))
        larger = around.join(least, "node").where("neighbour > node").select(
            F.col("neighbour").alias("node"), F.col("m").alias("neighbour")).distinct()
        now = stored(tie(larger), "component-edges")
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", *, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint`` in hexadecimal, and ``component_id``.

    Texts whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest key reachable over links. Texts without
    words, NULL included, share fingerprint 0 and so one group.
    """
    marked = stored(fingerprints(docs, shingle_words, key, text), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(linked(distinct, max_distance))
    # These tables grow with the corpus, and copies make their files far smaller than their rows. By the files' size
    # Spark would broadcast them through the driver.
    grouped = distinct.join(roots.hint("merge"), distinct["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest.hint("merge"), "root").select("fp", "component_id")
    return marked.join(named.hint("merge"), "fp").select("doc_id", _hexadecimal(F.col("fp")).alias("fingerprint"), "component_id")


def _hexadecimal(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """The document with the smallest key of each near-duplicate group, all columns unchanged.

    Rows that share a key stay or go together; a NULL key never stays beside
    others of its group.
    """
    found = near_duplicates(docs, key, text, **options)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs[key].eqNullSafe(kept["kept_id"]), "left_semi")
