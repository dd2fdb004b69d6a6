"""Ranked search of many queries at once, with the sums that queries share computed once.

A document's score for an item is a sum over the item's terms. Items have terms in
common, so the driver mines pairs of terms that many items share, gives each pair a
node of its own, and repeats this with the new nodes. The result is a graph in which
every node is a term or the sum of two others, and every item is a short list of
nodes. Each task then fills one row per node for a block of documents: first the
terms, next the shared sums, each once, last the items.

Scores are 64-bit integers, so the order of addition does not change them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.decontamination import words
from playlake.operators import top_per_key

#: Text of the items that are searched in one pass over the documents.
BLOCK_BYTES = 2 << 20
#: A pair of nodes gets a sum of its own from this many items on.
LEAST_SHARED = 3
#: Pairs are mined among the nodes that most items use. Only the sharing depends on it, never a score.
MINED_NODES = 2000
_CELLS = 4_000_000


class QueryGraph:
    """Items as lists of nodes: terms, and sums of two earlier nodes that several items share."""

    def __init__(self, items: Iterable[tuple[object, str | None]]) -> None:
        self.vocabulary: dict[bytes, int] = {}
        terms: dict[object, set[int]] = {}
        for item, text in items:
            found = {self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)}
            if found:
                terms.setdefault(item, set()).update(found)
        self.items = list(terms)
        self.sums: list[tuple[np.ndarray, np.ndarray]] = []
        self.nodes = len(self.vocabulary)
        lists = list(terms.values())
        while pairs := self._shared_pairs(lists):
            self.sums.append(tuple(np.array(side) for side in zip(*pairs, strict=True)))
            for new, (a, b) in enumerate(pairs, start=self.nodes):
                for nodes in lists:
                    if a in nodes and b in nodes:
                        nodes -= {a, b}
                        nodes.add(new)
            self.nodes += len(pairs)
        self.members = np.array([n for nodes in lists for n in sorted(nodes)], dtype=np.int64)
        self.starts = np.cumsum([0, *map(len, lists)])[:-1]

    def _shared_pairs(self, lists: list[set[int]]) -> list[tuple[int, int]]:
        """Pairs that stand together in most items; no node is in two of them."""
        uses = np.bincount(np.fromiter((n for nodes in lists for n in nodes), dtype=np.int64), minlength=self.nodes)
        mined = np.argsort(-uses, kind="stable")[:MINED_NODES]
        column = {int(n): i for i, n in enumerate(mined) if uses[n] >= LEAST_SHARED}
        table = np.zeros((len(lists), len(column)), dtype=np.float32)
        for row, nodes in enumerate(lists):
            table[row, [column[n] for n in nodes if n in column]] = 1
        together = np.triu(table.T @ table, 1)
        left, right = np.nonzero(together >= LEAST_SHARED)
        pairs, taken = [], set()
        for i in np.argsort(-together[left, right], kind="stable"):
            pair = int(left[i]), int(right[i])
            if taken.isdisjoint(pair):
                taken.update(pair)
                pairs.append((int(mined[pair[0]]), int(mined[pair[1]])))
        return pairs

    def evaluate(self, by_term: np.ndarray) -> np.ndarray:
        """Scores (item x document) from the terms' shares of them (term x document)."""
        nodes = np.empty((self.nodes, by_term.shape[1]), dtype=np.int64)
        done = len(by_term)
        nodes[:done] = by_term
        for left, right in self.sums:
            nodes[done:done + len(left)] = nodes[left] + nodes[right]
            done += len(left)
        return np.add.reduceat(nodes[self.members], self.starts, axis=0)


class Best:
    """The ``k`` best documents of each item so far; equal scores go to the smaller id."""

    def __init__(self, items: int, k: int) -> None:
        self.k, self.least = k, np.ones(items, dtype=np.int64)
        self.parts: list[pa.Table] = []

    def add(self, scores: np.ndarray, ids: pa.Array) -> None:
        item, doc = np.nonzero(scores >= self.least[:, None])
        self.parts.append(pa.table({"item": item, "doc_id": ids.take(pa.array(doc)), "score": scores[item, doc]}))
        if sum(map(len, self.parts)) > 4 * self.k * len(self.least) + 100_000:
            self.parts = [self.best()]

    def best(self) -> pa.Table:
        table = pa.concat_tables(self.parts)
        table = table.take(pc.sort_indices(table, null_placement="at_start", sort_keys=[
            ("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
        item = table["item"].to_numpy()
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = np.flatnonzero(place == self.k - 1)
        self.least[item[last]] = table["score"].to_numpy()[last]
        return table.filter(pa.array(place < self.k))


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all of them, and the number of documents that hold each query term."""
    known, size = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = words(text.as_py())
                counts[[*filter(None.__ne__, map(known.value.get, set(found)))]] += 1
                counts[size:] += bool(found), len(found)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "n"])

    counts = np.zeros(size + 2, dtype=np.int64)
    for r in docs.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r["term"]] = r["n"]
    return int(counts[size]), int(counts[size + 1]), counts[:size]


def _search_block(docs: DataFrame, graph: QueryGraph, item_type: pa.DataType, schema: str, k: int) -> DataFrame:
    """The best documents of each item within every partition."""
    n_docs, n_terms, held = _term_counts(docs.select("text"), graph.vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], dtype=np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((graph, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, weights = shared.value
        size, best = len(weights), Best(len(graph.items), k)
        block = max(1, _CELLS // max(graph.nodes, len(graph.members)))
        for batch in batches:
            for at in range(0, batch.num_rows, block):
                part = batch.slice(at, block)
                by_term = np.zeros((size, part.num_rows), dtype=np.int64)
                for doc, text in enumerate(part.column("text")):
                    found = words(text.as_py())
                    ids = np.fromiter(map(graph.vocabulary.get, found, repeat(size)), dtype=np.int64, count=len(found))
                    times = np.bincount(ids, minlength=size + 1)[:size]
                    used = np.flatnonzero(times)
                    if len(used):
                        length = 50 + 50 * len(found) * n_docs // n_terms
                        by_term[used, doc] = weights[used] * (1_000_000_000 * times[used] // (1000 * times[used] + 20 * length))
                best.add(graph.evaluate(by_term), part.column("doc_id"))
        if best.parts:
            found = best.best()
            items = pa.array(graph.items, item_type).take(found["item"].combine_chunks())
            yield from pa.table({"item_id": items, "doc_id": found["doc_id"], "score": found["score"]}).to_batches()

    return docs.mapInArrow(run, schema)


def search(
    docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", *,
    item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per item its ``k`` best documents: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower
    case. Only scores above 0 count, and equal ones are ordered by document id, NULL
    first. A NULL or empty text has no terms, and an item without any finds nothing.
    Rows of one item id, NULL included, are one item with the terms of all of them;
    repeated document rows are ranked each. Items beyond ``block_bytes`` of text are
    searched in several passes.
    """
    items = queries.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    documents = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kinds = {c.name: c.dataType.simpleString() for c in (items.schema["item"], documents.schema["doc_id"])}
    schema = f"item_id {kinds['item']}, doc_id {kinds['doc_id']}, score long"
    item_type = items.select("item").limit(0).toArrow().schema.field("item").type
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    found = []
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b) if blocks > 1 else items
        graph = QueryGraph((r["item"], r["text"]) for r in part.toLocalIterator())
        if graph.items:
            found.append(_search_block(documents, graph, item_type, schema, k))
    best = reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)
    ranked = top_per_key(best, ["item_id"], [F.desc("score"), F.asc("doc_id")], k)
    return ranked.select("item_id", "rank", "doc_id", "score")
