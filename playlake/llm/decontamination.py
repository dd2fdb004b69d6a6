"""Benchmark decontamination: finds benchmark passages in documents.

A window is ten consecutive words of a benchmark item; an item with fewer words
is one window. The windows are broadcast as a hash table and every document is
scanned once against it. Hashes only pick candidates; each hit is then confirmed
word by word. A benchmark over ``BLOCK_BYTES`` of text is cut into blocks of
items, and the documents are scanned against one block after another.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.tables import stored

WINDOW = 10
BLOCK_BYTES = 8 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20
#: Letters in lower case, digits and everything beyond ASCII stay; the rest separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Words of a text: A-Z in lower case, runs of a-z, 0-9 and characters beyond ASCII."""
    # The white space that split() knows is all ASCII and already turned into spaces.
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def _rolling(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive ids."""
    out = np.zeros(len(ids) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = out * _FACTOR + ids[k:k + len(out)]
    return out ^ (out >> np.uint64(29))


class WindowIndex:
    """Every window of some benchmark items, to be looked up in documents."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = WINDOW) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str | None]]] = defaultdict(lambda: defaultdict(set))
        self.filters: dict[int, np.ndarray] = {}
        for item, text in items:
            found = words(text)
            if not found:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in found], dtype=np.uint64)
            size = min(window, len(ids))
            seen = self.filters.setdefault(size, np.zeros(1 << _FILTER_BITS, dtype=bool))
            seen[_rolling(ids, size) >> np.uint64(64 - _FILTER_BITS)] = True
            for i in range(len(ids) - size + 1):
                self.windows[size][ids[i:i + size].tobytes()].add(None if item is None else str(item))
        self.windows = {size: dict(table) for size, table in self.windows.items()}

    def scan(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Word ranges of the windows that occur, merged where they touch, and the items they come from."""
        ids = np.fromiter(map(self.vocabulary.get, found, repeat(0)), dtype=np.uint64, count=len(found))
        ranges, items = [], set()
        for size, table in self.windows.items():
            if len(ids) < size:
                continue
            for i in np.flatnonzero(self.filters[size][_rolling(ids, size) >> np.uint64(64 - _FILTER_BITS)]).tolist():
                if hit := table.get(ids[i:i + size].tobytes()):
                    ranges.append((i, i + size))
                    items |= hit
        return merged(ranges), items


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _each_block(docs: DataFrame, benchmark: DataFrame, step: Callable[[DataFrame, object], DataFrame],
                item: str, text: str, block_bytes: int) -> DataFrame:
    """Apply ``step`` to the documents and the broadcast index of each block of items in turn."""
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        index = WindowIndex((r["item"], r["text"]) for r in part.toLocalIterator())
        docs = step(docs, docs.sparkSession.sparkContext.broadcast(index))
        if k < blocks - 1:  # so that no task holds two blocks
            docs = stored(docs, "decontamination")
    return docs


def contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", *,
    item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per document: words, words inside a benchmark window, and the items whose windows occur.

    A NULL or empty text has no words. An item without an id marks words, but is
    not counted or listed. Repeated rows get one row each.
    """
    def step(rows: DataFrame, index: object) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, hits, ids = [], [], []
                for value, ranges, items in zip(*(batch.column(c) for c in ("text", "ranges", "items")), strict=True):
                    found = words(value.as_py())
                    new, more = index.value.scan(found)
                    old = [(r["start"], r["end"]) for r in ranges.as_py()]
                    counts.append(len(found))
                    hits.append([{"start": a, "end": b} for a, b in merged(old + new)])
                    ids.append(sorted({*items.as_py(), *more} - {None}))
                new_columns = {"n_words": pa.array(counts, pa.int64()), "ranges": pa.array(hits, batch.schema.field("ranges").type),
                               "items": pa.array(ids, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays(
                    [new_columns.get(n, batch.column(n)) for n in batch.schema.names], batch.schema.names)

        return rows.mapInArrow(run, rows.schema)

    rows = docs.select(
        F.col(key).alias("doc_id"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("ranges"), F.array().cast("array<string>").alias("items"))
    found = _each_block(rows, benchmark, step, item, item_text, block_bytes)
    n_hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256")).withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", *,
    item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The documents in which no benchmark window occurs, all columns unchanged."""
    def step(rows: DataFrame, index: object) -> DataFrame:
        position = rows.columns.index(text)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not index.value.scan(words(t.as_py()))[0] for t in batch.column(position)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return rows.mapInArrow(run, rows.schema)

    return _each_block(docs, benchmark, step, item, item_text, block_bytes)
