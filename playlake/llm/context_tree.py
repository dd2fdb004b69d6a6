"""Language-model scores by context-tree weighting over bytes.

A text is read as its words with one space between them and an end mark, A-Z in
lower case. Every byte is decomposed into eight binary decisions. Each decision has a
Krichevsky-Trofimov estimate after the last 0, 1, .. ``ORDER`` bytes, and the tree
weights mix the estimates of all these depths by how well they have done on the
training texts. The sum of a text's log-probabilities is its code length.

Everything rests on one table: how often each sequence of ``ORDER`` + 1 bytes occurs.
The parts of the tree below two context bytes are worked out side by side, and the
levels above them from their sums. Scoring looks up one value per byte and word: the
most frequent ones in a table of bounded size that every task holds, the rest by a join.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.tables import stored

#: Context bytes of the longest estimates.
ORDER = 5
#: Values that each task holds; any others are joined.
HELD_VALUES = 1 << 21
#: The tree is worked out in so many parts.
PARTS = 256
END = b"\n"
_BLOCK = 1_000_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Runs of anything but white space, A-Z in lower case."""
    return (text or b"").translate(_LOWER).split()


def word_key(word: bytes) -> int:
    """A negative number that stands for a word; byte sequences have positive ones."""
    return ~(xxhash.xxh64_intdigest(word) >> 1)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of consecutive texts, some megabytes at a time, with the number of the first text."""
    first, found, size = 0, [], 0
    for text in texts.cast(pa.binary()):
        found.append(words(text.as_py()))
        size += len(text.as_py() or b"")
        if size > _BLOCK:
            yield first, found
            first, found, size = first + len(found), [], 0
    if found:
        yield first, found


def _sequences(found: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every byte of the texts: the number of its text, and the byte with its context as one number."""
    pieces, owners, size = [], [], 0

    def made() -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8).astype(np.int64)
        key = np.zeros(len(data) - ORDER, dtype=np.int64)
        for j in range(ORDER + 1):
            key = key << 8 | data[j:j + len(key)]
        own = np.ones(len(data), dtype=bool)
        starts = np.cumsum(lengths) - lengths
        for j in range(ORDER):
            own[starts + j] = False
        return np.repeat(np.array(owners), lengths)[own], key[own[ORDER:]]

    for owner, text in enumerate(found):
        stream = END * ORDER + b" ".join(text) + END
        for at in range(0, len(stream) - ORDER, _BLOCK):
            pieces.append(stream[at:at + _BLOCK + ORDER])
            owners.append(owner)
            size += len(pieces[-1])
            if size > _BLOCK:
                yield made()
                pieces, owners, size = [], [], 0
    if pieces:
        yield made()


def _summed(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, n = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    return key[starts], np.add.reduceat(n, starts)


def _counts(docs: DataFrame) -> DataFrame:
    """``key`` and ``n``: every word and byte sequence of all documents, with its number in training ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, Counter] = {True: Counter(), False: Counter()}
        keys, times = [], []

        def flush() -> pa.RecordBatch:
            for held, counter in found.items():
                if counter:
                    keys.append(np.fromiter(map(word_key, counter), dtype=np.int64, count=len(counter)))
                    n = np.fromiter(counter.values(), dtype=np.int64, count=len(counter))
                    times.append(n * 0 if held else n)
                    counter.clear()
            key, n = _summed(keys, times)
            keys.clear()
            times.clear()
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

        for batch in batches:
            for held in (True, False):
                for _, block in _blocks(batch.column("text").filter(pa.compute.equal(batch.column("held_out"), held))):
                    found[held].update(chain.from_iterable(block))
                    found[held][END] += len(block)
                    for _, key in _sequences(block):
                        key, n = np.unique(key, return_counts=True)
                        keys.append(key)
                        times.append(n * 0 if held else n)
                    if sum(map(len, keys)) > 4_000_000:
                        key, n = _summed(keys, times)
                        keys, times = [key], [n]
                    if sum(map(len, found.values())) + len(keys[0]) > 2_000_000:
                        yield flush()
        if keys:
            yield flush()

    return docs.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    z = x + 8
    series = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - sum(np.log(x + k) for k in range(8))


class Level:
    """The estimates of some binary decisions at one depth of the tree.

    ``below`` is the sum of the children's log-weights, None at the deepest level.
    """

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> None:
        total = zeros + ones
        alone = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(total + 1.0) - math.log(math.pi)
        self.zeros, self.ones, self.seen = zeros, ones, total > 0
        self.estimate = (ones + 0.5) / (total + 1)
        self.log_weight = alone if below is None else np.logaddexp(alone, below) - math.log(2)
        #: The share of this depth's own estimate; the rest goes to the deeper ones.
        self.stop = np.ones(len(total)) if below is None else np.minimum(1, np.exp(alone - math.log(2) - self.log_weight))

    def mixed(self, deeper: np.ndarray, seen: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The estimate after mixing in ``deeper``; where that context is new, this depth's own."""
        return np.where(seen, self.stop[at] * self.estimate[at] + (1 - self.stop[at]) * deeper, self.estimate[at])


def _below(key: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
    """Per binary decision, the levels from ``ORDER`` context bytes up to two.

    ``key`` holds all sequences that agree in their last two context bytes with any of its own.
    """
    for i in range(8):
        node, bit = (256 | key & 255) >> (8 - i), key >> (7 - i) & 1
        ids, inverse = np.unique(key >> 8 << 8 | node, return_inverse=True)
        first = inverse
        level = Level(np.bincount(inverse, n * (1 - bit)), np.bincount(inverse, n * bit), None)
        levels = [(level, inverse)]
        for depth in range(ORDER - 1, 1, -1):
            ids, inverse = np.unique(ids & (1 << 8 * (depth + 1)) - 1, return_inverse=True)
            level = Level(*(np.bincount(inverse, x) for x in (level.zeros, level.ones, level.log_weight)))
            first = inverse[first]
            levels.append((level, first))
        yield node, bit, ids, levels


def _top_sums(group: pa.Table) -> pa.Table:
    """Counts and weights of each decision after two context bytes."""
    key, n = group["key"].to_numpy(), group["n"].to_numpy()
    out = [(ids, *(getattr(levels[-1][0], x) for x in ("zeros", "ones", "log_weight"))) for _, _, ids, levels in _below(key, n)]
    ids, zeros, ones, weight = (np.concatenate(x) for x in zip(*out, strict=True))
    return pa.table({"last": ids >> 8 & 255, "node": ids & 255, "zeros": zeros, "ones": ones, "weight": weight})


def _top_levels(sums: DataFrame) -> tuple[Level, Level]:
    """The levels of one context byte (at ``last`` * 256 + ``node``) and of none (at ``node``).

    The driver gets at most 256 * 255 rows.
    """
    table = np.zeros((3, 256 * 256))
    rows = sums.groupBy("last", "node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "weight"))).toArrow()
    table[:, rows["last"].to_numpy() * 256 + rows["node"].to_numpy()] = [rows[c].to_numpy() for c in ("zeros", "ones", "weight")]
    one = Level(*table)
    return one, Level(*(x.reshape(256, 256).sum(axis=0) for x in (one.zeros, one.ones, one.log_weight)))


def _sequence_values(sequences: DataFrame) -> DataFrame:
    """``key`` and ``value``: the log10-probability of each sequence's last byte after the others."""
    recent = F.shiftright("key", 8).bitwiseAND(F.lit(65535))
    groups = sequences.withColumn("part", F.pmod(F.xxhash64(recent), F.lit(PARTS))).groupBy("part")
    sums = groups.applyInArrow(_top_sums, "last long, node long, zeros double, ones double, weight double")
    top = sequences.sparkSession.sparkContext.broadcast(_top_levels(sums))

    def values(group: pa.Table) -> pa.Table:
        key, n = group["key"].to_numpy(), group["n"].to_numpy()
        one, none = top.value
        value = np.zeros(len(key))
        for node, bit, _, levels in _below(key, n):
            level, at = levels[0]
            chance, seen = level.estimate[at], level.seen[at]
            for level, at in [*levels[1:], (one, (key >> 8 & 255) * 256 + node), (none, node)]:
                chance, seen = level.mixed(chance, seen, at), level.seen[at]
            value += np.log10(np.where(bit, chance, 1 - chance))
        return pa.table({"key": key, "value": value})

    return groups.applyInArrow(values, "key long, value double")


def _held(values: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``limit`` values, those of the most frequent keys, ordered by key."""
    size = F.floor(4 * F.log2(F.col("n") + 1))
    sizes = values.where("n > 0").groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    room, least = limit, math.inf
    for r in sizes:
        room -= r["count"]
        if room < 0:
            break
        least = r["size"]
    rows = values.where((F.col("n") > 0) & (size >= F.lit(least))).select("key", "value").toArrow()
    key, value = rows["key"].to_numpy(), rows["value"].to_numpy()
    order = np.argsort(key)
    return key[order], value[order]


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each wanted key, 0 where it isn't held, and whether it is."""
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    held = keys[at] == wanted
    return np.where(held, values[at], 0.0), held


def _score_held(docs: DataFrame, held: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Sums over the values that tasks hold, and the keys and numbers of all others, per document."""
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = shared.value
        split = np.searchsorted(keys, 0)
        for batch in batches:
            rows = batch.num_rows
            tokens, known, size = (np.zeros(rows, dtype=np.int64) for _ in range(3))
            base, score = np.zeros(rows), np.zeros(rows)
            rest: list[tuple[np.ndarray, np.ndarray]] = []
            for first, block in _blocks(batch.column("text")):
                lengths = np.fromiter(map(len, block), dtype=np.int64, count=len(block)) + 1
                number: dict[bytes, int] = defaultdict(count().__next__)
                ids = np.fromiter((number[w] for text in block for w in chain(text, (END,))), dtype=np.int64, count=lengths.sum())
                own = np.fromiter(map(word_key, number), dtype=np.int64, count=len(number))
                value, there = _look_up(keys[:split], values[:split], own)
                doc = first + np.repeat(np.arange(len(block)), lengths)
                tokens[first:first + len(block)] = lengths
                base += np.bincount(doc, value[ids], minlength=rows)
                known += np.bincount(doc, there[ids], minlength=rows).astype(np.int64)
                rest.append((doc[~there[ids]], own[ids[~there[ids]]]))
                for doc, key in _sequences(block):
                    value, there = _look_up(keys[split:], values[split:], key)
                    score += np.bincount(first + doc, value, minlength=rows)
                    size += np.bincount(first + doc, minlength=rows)
                    rest.append((first + doc[~there], key[~there]))
            doc, key = (np.concatenate(x) for x in zip(*rest, strict=True))
            order = np.lexsort((key, doc))
            doc, key = doc[order], key[order]
            starts = np.flatnonzero(np.r_[len(doc) > 0, (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])][:len(doc)])
            offsets = pa.array(np.searchsorted(doc[starts], np.arange(rows + 1)).astype(np.int32))
            times = np.diff(np.r_[starts, len(doc)])
            new = [tokens, known, size, base, score]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("row", "doc_id", "held_out")] + [pa.array(x) for x in new]
                + [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (key[starts], times)], names)

    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "n_bytes", "base_score", "score", "keys", "times"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, n_bytes long, "
                                "base_score double, score double, keys array<long>, times array<long>")


def score(
    docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", held_values: int = HELD_VALUES,
) -> DataFrame:
    """Log10-probabilities of all texts, learned from those that are not held out.

    ``score`` is the context tree's and ``bits_per_byte`` its code length over the bytes
    read. ``base_score`` comes from word frequencies alone: ``n_tokens`` counts the words
    and one end, ``n_known`` those that occur in training texts, ``train_tokens`` all
    tokens there. A NULL or empty text is just its end. A document for which ``held_out``
    is NULL is held out, and repeated rows count and are scored each. Without any
    training text every byte has the same probability. Words are told apart by 63-bit hashes.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"))
    counts = stored(_counts(rows), "language-counts")
    size = counts.where("key < 0").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    total = size["n"] or 0
    by_word = counts.where("key < 0").select(
        "key", "n", F.log10((F.col("n") + 0.1) / F.lit(total + 0.1 * (size["distinct"] + 1))).alias("value"))
    by_byte = _sequence_values(counts.where("key >= 0")).join(counts, "key").select("key", "n", "value")
    values = stored(by_word.unionByName(by_byte), "language-values")

    partly = stored(_score_held(rows.withColumn("row", F.monotonically_increasing_id()), _held(values, held_values)), "language-scores")
    others = partly.select("row", F.explode(F.arrays_zip("keys", "times")).alias("k")).select("row", "k.keys", "k.times")
    others = others.join(values, others["keys"] == values["key"]).groupBy("row").agg(
        F.sum(F.when(F.col("key") < 0, F.col("value") * F.col("times"))).alias("more_base"),
        F.sum(F.when(F.col("key") >= 0, F.col("value") * F.col("times"))).alias("more_score"),
        F.sum(F.when((F.col("key") < 0) & (F.col("n") > 0), F.col("times"))).alias("more_known"))
    whole = {c: F.col(c) + F.coalesce(more, F.lit(0)) for c, more in (
        ("n_known", F.col("more_known")), ("base_score", F.col("more_base")), ("score", F.col("more_score")))}
    return partly.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", whole["n_known"].alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        whole["base_score"].alias("base_score"), whole["score"].alias("score"),
        (-whole["score"] * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))
