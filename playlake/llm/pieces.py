"""SentencePiece encoding and decoding with a streaming Viterbi search.

The best segmentation of a text is the one whose pieces have the highest sum of
scores. The search keeps only the stretch since the last settled boundary: once
the best paths to all positions from which a later piece could start run through
one boundary, everything before it is final and its ids are committed.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space inside pieces
CACHED_WORDS = 1_000_000
LONGEST_CACHED = 64
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class Vocabulary:
    """Pieces of a SentencePiece model file, with scores and byte pieces for characters that have none.

    With ``merge_ranks`` the file's scores are ranks of merges, as in BPE models,
    and a piece of rank r gets the log-probability that Zipf's law gives it.
    """

    def __init__(self, path: str, merge_ranks: bool = True) -> None:
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.pieces: dict[str, tuple[float, int]] = {}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelled = [b""] * model.vocab_size()
        for b, i in enumerate(self.bytes):
            self.spelled[i] = bytes([b])
        total = math.log(sum(1 / r for r in range(1, model.vocab_size() + 1)))
        for i in range(model.vocab_size()):
            if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                continue
            piece, score = model.id_to_piece(i), model.get_score(i)
            if merge_ranks:
                score = -math.log(min(-score, model.vocab_size()) + 1) - total
            self.pieces[piece] = (score, i)
            self.spelled[i] = piece.replace(MARK, " ").encode()
        self.longest = max(map(len, self.pieces))
        # Finds all pieces in a text, by their ends and the longest first.
        self.matches = Automaton()
        for piece, (score, i) in self.pieces.items():
            self.matches.add_word(piece, (len(piece), score, i))
        self.matches.make_automaton()
        self.byte_score = min(s for s, _ in self.pieces.values()) - 30
        # Without a piece that holds a mark after another character, every path has a boundary before each word.
        self.splits_words = not any(MARK in p.lstrip(MARK) for p in self.pieces)
        self.known: dict[str, bytes] = {}

    def segment(self, text: str) -> Iterator[int]:
        """Ids of the best segmentation, committed as soon as they are settled. Ties go to the longer last piece."""
        # For each position from ``settled`` on: the best score, where its last piece begins, and that piece.
        settled, best, back, last = 0, [0.0], [0], [0]
        here, top, check = 0, 0.0, 4 * self.longest
        for end, (size, score, piece) in self.matches.iter(text):
            if end >= here:
                while here <= end:  # characters that end no piece are spelled in bytes
                    best.append(best[-1] + self.byte_score)
                    back.append(here)
                    last.append(-1)
                    here += 1
                top = best[-1]
                if here > check:
                    meet = self._meeting(back, settled, here)
                    yield from self._path(text, back, last, settled, meet)
                    best, back, last = (x[meet - settled:] for x in (best, back, last))
                    settled, check = meet, here + 4 * self.longest
            total = best[here - size - settled] + score
            if total > top:
                best[-1] = top = total
                back[-1], last[-1] = here - size, piece
        for begin in range(here, len(text)):
            back.append(begin)
            last.append(-1)
        yield from self._path(text, back, last, settled, len(text))

    def _meeting(self, back: list[int], settled: int, here: int) -> int:
        """The last boundary on all best paths to the positions before ``here`` that a later piece can start from."""
        live = set(range(here - self.longest, here))
        while len(live) > 1:
            highest = max(live)
            live.remove(highest)
            live.add(back[highest - settled])
        return live.pop()

    def _path(self, text: str, back: list[int], last: list[int], settled: int, end: int) -> list[int]:
        ids = []
        while end > settled:
            piece = last[end - settled]
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self.bytes[b] for b in reversed(text[end - 1].encode("utf-8", "surrogatepass"))]
            end = back[end - settled]
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = array("i", self.segment(word)).tobytes()
            if len(word) <= LONGEST_CACHED:
                self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, which starts as if after a space. A mark in the text itself becomes bytes."""
        if not text:
            return np.empty(0, dtype="<i4")
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        own_mark = np.array([self.bytes[b] for b in MARK.encode()], dtype="<i4").tobytes()
        out = []
        for part in (" " + text).split(MARK):
            marked = part.replace(" ", MARK)
            words = _WORDS.findall(marked) if self.splits_words else [marked]
            out.append(b"".join(map(self._word, words)))
        return np.frombuffer(own_mark.join(out), dtype="<i4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


@lru_cache(maxsize=1)
def vocabulary(path: str, merge_ranks: bool = True) -> Vocabulary:
    """One vocabulary for each Python worker, with the words it has met."""
    return Vocabulary(path, merge_ranks)


def encode(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", merge_ranks: bool = True) -> DataFrame:
    """Per row: ``doc_id``, ``n_ids``, ``ids``, and ``decoded``, the text spelled by the ids.

    ``decoded`` equals the text exactly. A NULL or empty text has no ids.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = model.rpartition("/")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(SparkFiles.get(name), merge_ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [words.encode(t.as_py() or "") for t in part.column(1)]
                sizes = np.array([len(i) for i in ids], dtype=np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()),
                                                 pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), lists, pa.array([words.decode(i) for i in ids], pa.string())],
                    ["doc_id", "n_ids", "ids", "decoded"])

    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_ids bigint, ids array<int>, decoded string")
