"""Language identification with unigram models summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, computed by
the forward algorithm, and a text's is the product over its words. The
probabilities are fitted by expectation-maximisation on the word counts of all
training documents.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.tables import stored

UNKNOWN = "und"
MARK = "▁"
#: Longer runs of letters are scored in parts of this length.
WORD_LENGTH = 32
CACHED_WORDS = 1_000_000
_LETTERS = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    found = _LETTERS.findall((text or "").lower())
    return found if found and found[0].isascii() else [w for w in found if any(map(str.isalpha, w))]


def load_pieces(model: str) -> dict[str, int]:
    """Letter pieces of a SentencePiece model file without capitals, numbered from 1; 0 stands for any other character.

    Scripts that have no case keep all their pieces.
    """
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.vocab_size()))
    return {p: n for n, p in enumerate(dict.fromkeys(
        p for p in pieces if p.lstrip(MARK).isalpha() and len(p) - len(p.lstrip(MARK)) < 2 and p == p.lower()), start=1)}


class Lattice:
    """All ways to cut words of one length into pieces, for many words at once."""

    def __init__(self, group: Sequence[str], pieces: dict[str, int], longest: int) -> None:
        size = self.size = len(group[0])
        self.spans = [(i, j) for j in range(1, size + 1) for i in range(max(0, j - longest), j)]
        get = pieces.get
        # -1: no piece. Single characters without one count as piece 0, so every word can be cut.
        ids = [get(w[i:j], 0 if j == i + 1 else -1) for w in group for i, j in self.spans]
        self.ids = np.array(ids, dtype=np.int32).reshape(len(group), len(self.spans)).T

    def forward(self, p: np.ndarray, language: np.ndarray | slice) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Sums over all cuts up to each position, and the probability of each span's piece. The last row of ``p`` is 0."""
        chances = [p[ids, language] for ids in self.ids]
        sums: list = [np.ones_like(chances[0])] + [0.0] * self.size
        for (i, j), chance in zip(self.spans, chances, strict=True):
            sums[j] = sums[j] + sums[i] * chance
        return sums, chances


def _by_length(found: Sequence[str]) -> Iterator[np.ndarray]:
    groups = defaultdict(list)
    for n, w in enumerate(found):
        groups[len(w)].append(n)
    for members in groups.values():
        for at in range(0, len(members), 5000):
            yield np.array(members[at:at + 5000])


def _parts(word: str) -> list[str]:
    marked = MARK + word
    return [marked[i:i + WORD_LENGTH] for i in range(0, len(marked), WORD_LENGTH)]


class Model:
    """Piece probabilities per language, and the words scored so far by this process."""

    def __init__(self, languages: list[str], pieces: dict[str, int], p: np.ndarray) -> None:
        self.languages, self.pieces, self.p = languages, pieces, p
        self.longest = max(map(len, pieces))
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(languages)))

    def learn(self, new: set[str]) -> None:
        """Score words that are not known yet."""
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, self.scores = {}, self.scores[:0]
        listed = sorted(new)
        parts = [(n, part) for n, w in enumerate(listed) for part in _parts(w)]
        scores = np.zeros((len(listed), len(self.languages)))
        for group in _by_length([part for _, part in parts]):
            sums, _ = Lattice([parts[g][1] for g in group], self.pieces, self.longest).forward(self.p, slice(None))
            np.add.at(scores, [parts[g][0] for g in group], np.log(sums[-1]))
        start = len(self.scores)
        self.scores = np.concatenate((self.scores, scores))
        self.known.update((w, start + n) for n, w in enumerate(listed))

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
        names, chances = [], []
        for at in range(0, len(texts), 500):
            found = [words(t) for t in texts[at:at + 500]]
            if new := set(chain.from_iterable(found)) - self.known.keys():
                self.learn(new)
                if missing := set(chain.from_iterable(found)) - self.known.keys():  # the cache was emptied
                    self.learn(missing)
            for w in found:
                if not w:
                    names.append(UNKNOWN)
                    chances.append(0.0)
                    continue
                total = self.scores[np.fromiter(map(self.known.__getitem__, w), dtype=np.int64, count=len(w))].sum(axis=0)
                best = int(total.argmax())
                names.append(self.languages[best])
                chances.append(float(1 / np.exp(total - total[best]).sum()))
        return names, chances


def _word_counts(docs: DataFrame) -> DataFrame:
    """``language``, ``word`` and ``n`` over all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def flush() -> pa.RecordBatch:
            rows = [(lang, w, n) for lang, c in counts.items() for w, n in c.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), (pa.string(), pa.string(), pa.int64()), strict=True)], ["language", "word", "n"])

        for batch in batches:
            for lang, text in zip(*batch.columns, strict=True):
                counts[lang.as_py()].update(words(text.as_py()))
                if sum(map(len, counts.values())) > 200_000:
                    yield flush()
        if any(counts.values()):
            yield flush()

    rows = docs.mapInArrow(run, "language string, word string, n bigint")
    return rows.groupBy("language", "word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, model: str, *, lang: str = "lang", text: str = "text", rounds: int = 1) -> Model | None:
    """Fit the piece probabilities on every document with a text and a language.

    Without any there is no model. The driver gets at most one number per
    language and piece of the vocabulary.
    """
    counts = stored(_word_counts(docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL")), "language-words")
    languages = [r[0] for r in counts.select("language").distinct().orderBy("language").collect()]
    if not languages:
        return None
    pieces = load_pieces(model)
    # Earlier pieces of the vocabulary are more frequent; all languages start alike.
    start = 1 / np.arange(2.0, len(pieces) + 3)
    p = np.repeat((start / start.sum())[:, None], len(languages), axis=1)
    p = np.vstack((p[:-1], np.zeros(len(languages))))
    for _ in range(rounds):
        fitted = Model(languages, pieces, p)
        shared = docs.sparkSession.sparkContext.broadcast((languages, pieces, p))
        rows = counts.mapInArrow(lambda batches, shared=shared: _expected(batches, *shared.value), "language int, piece int, n double")
        expected = np.zeros((len(pieces) + 1, len(languages)))
        for r in rows.groupBy("language", "piece").agg(F.sum("n").alias("n")).toLocalIterator():
            expected[r["piece"], r["language"]] = r["n"]
        overall = expected.sum(axis=1, keepdims=True) + 0.1
        smoothed = expected + 100 * overall / overall.sum()
        smoothed[0] = smoothed[0].max()  # characters beyond the vocabulary say nothing about the language
        p = np.vstack((smoothed / smoothed.sum(axis=0), np.zeros(len(languages))))
    return Model(fitted.languages, pieces, p)


def _expected(batches: Iterator[pa.RecordBatch], languages: list[str], pieces: dict[str, int], p: np.ndarray
              ) -> Iterator[pa.RecordBatch]:
    """How often each piece is expected in the counted words, over all their segmentations."""
    number, longest = {name: i for i, name in enumerate(languages)}, max(map(len, pieces))
    total = np.zeros(p.shape[0] * p.shape[1])
    for batch in batches:
        parts = [(number[lang], part, n) for lang, w, n in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                 for part in _parts(w)]
        for group in _by_length([part for _, part, _ in parts]):
            lattice = Lattice([parts[g][1] for g in group], pieces, longest)
            language = np.array([parts[g][0] for g in group])
            times = np.array([parts[g][2] for g in group], dtype=float)
            ahead, chances = lattice.forward(p, language)
            behind: list = [0.0] * lattice.size + [np.ones(len(group))]
            for (i, j), chance in zip(reversed(lattice.spans), reversed(chances), strict=True):
                # Spans come by their ends, so all that follow position j are done.
                behind[i] = behind[i] + chance * behind[j]
            for (i, j), chance, ids in zip(lattice.spans, chances, lattice.ids, strict=True):
                total += np.bincount((ids % len(p)) * p.shape[1] + language, times * ahead[i] * chance * behind[j] / ahead[-1],
                                     minlength=len(total)) if chance.any() else 0.0
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array(found % p.shape[1], pa.int32()), pa.array(found // p.shape[1], pa.int32()), pa.array(total[found])],
        ["language", "piece", "n"])


_latest: dict[str, Model] = {}


def _kept(name: str, shared: object) -> Model:
    """The model of a broadcast, with the words that earlier tasks of this Python worker have scored."""
    if name not in _latest:
        _latest.clear()
        _latest[name] = Model(*shared.value)
    return _latest[name]


def identify(docs: DataFrame, model: Model | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``lang_pred`` and ``score``, the probability of that language among those learned.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text when there is no model.
    """
    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    if model is None:
        return source.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared, name = docs.sparkSession.sparkContext.broadcast((model.languages, model.pieces, model.p)), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _kept(name, shared)
        for batch in batches:
            names, scores = own.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def held_out(key: Column) -> Column:
    """A fifth of the documents, chosen by key, that no model is trained on."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def cross_checked(docs: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """Train on the documents that are not held out, then identify all of them.

    A document with a NULL key counts as held out.
    """
    out = F.coalesce(held_out(F.col(key)), F.lit(True))
    found = identify(docs, train(docs.where(~out), vocabulary), key)
    return found.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(True)).alias("held_out"), "lang_pred", "score")
