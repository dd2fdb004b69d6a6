"""Token files: the token ids of a corpus, compressed, in document order.

A folder of token files holds two tables. ``codes`` has the code length of each
id, from which the canonical Huffman code follows. ``chunks`` has about a million
ids per row: the ids of whole documents in ascending order of their keys, as a
bit stream with the bit offset of every block, beside the documents' keys and
sizes and the number of ids before the chunk.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import huffman
from playlake.llm.tables import stored
from playlake.session import new_work_dir

CHUNK_IDS = 1 << 20
CACHED_WORDS = 1_000_000
#: Longer words seldom come again and would only fill the memory.
LONGEST_KEPT = 14
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = ("\n\n\n", "\n\n ", "\x00")
_SPACES = re.compile(f"[{_SPACE}]")
_RUNS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_WORD = re.compile(r"(\x00?[^\W\d_]+)([].,;:!?#*$%&|()\"]*)")


class _SpaceAtEdge(Exception):
    """White space next to a cut, which the tokenizer may read together with what lies beyond."""


class WordEncoder:
    """Token ids of words, encoded by the tokenizer once and then remembered.

    A byte-level tokenizer never joins characters across the start of a word, so a
    text's ids are those of its words in turn. Keys are words that follow a space;
    with a leading NUL, exact strings. Values are little-endian 32-bit ids.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        # A plain dict of strings and bytes is left alone by Python's garbage collector.
        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write printable bytes as themselves and others from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = iter(range(256, 512))
        self.letters = {b: b if b in printable else next(hidden) for b in range(256)}
        self.space = chr(self.letters[ord(" ")])

    def word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self._new(word)
            if len(word) <= LONGEST_KEPT:
                self.known[word] = ids
        return ids

    def _new(self, word: str) -> bytes:
        plain = _WORD.fullmatch(word)
        if plain:
            letters, marks = plain.groups()
            if marks:
                return self.word(letters) + self.word("\x00" + marks)
            spelled = letters[1:] if letters[0] == "\x00" else " " + letters
            if letters.isascii():  # only the space is written otherwise
                return self._model(spelled.replace(" ", self.space))
            if letters.lstrip("\x00").isalpha():
                return self._model(spelled.encode().decode("latin-1").translate(self.letters))
        elif not word or _SPACES.match(word[-1]) or _SPACES.match(word.lstrip("\x00")):
            raise _SpaceAtEdge
        return self.exact(word[1:] if word[0] == "\x00" else " " + word)

    def _model(self, spelled: str) -> bytes:
        return _packed([t.id for t in self.tokenizer.model.tokenize(spelled)])

    def exact(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):  # such tokens may span words
            return self.exact(text)
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        if not text.endswith("\n\n") and not any(x in text for x in _LONG_SPACE):
            known.setdefault("\n", self.exact("\n"))
            known.setdefault("\x00", b"")
            words = ("\x00" + text.replace("\n", " \n \x00")).split(" ")
            ids = list(map(known.get, words))
            try:
                new = -1
                for _ in range(ids.count(None)):
                    new = ids.index(None, new + 1)
                    ids[new] = self.word(words[new])
                return b"".join(ids)
            except _SpaceAtEdge:
                pass
        return b"".join([self.exact(run) if "\x00" in run or _SPACES.match(run[-1])
                         else self.word(run[1:] if run[0] == " " else "\x00" + run) for run in _RUNS.findall(text)])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker; Spark reuses workers, and so what they remember."""
    return WordEncoder(path)


def _chunked(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Rows of about ``CHUNK_IDS`` ids, in document order within and across partitions."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rpartition("/")[2]
    end = np.array([end_id], dtype="<u4").tobytes()
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(SparkFiles.get(name)), TaskContext.get().partitionId()
        before, gathered, keys, texts, sizes = 0, 0, [], [], []

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            # Low and high halves apart: the high ones are often 0 and then cost next to nothing on disk.
            halves = np.concatenate((ids.view("<u2")[::2], ids.view("<u2")[1::2])).tobytes()
            row = {"part": part, "before": before, "keys": keys, "sizes": sizes, "ids": halves}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("part", pa.int32()), ("before", pa.int64()), ("keys", pa.list_(batch.schema.field(0).type)),
                ("sizes", pa.list_(pa.int64())), ("ids", pa.binary())])
            for k, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                keys.append(k.as_py())
                texts.append(ids)
                sizes.append(len(ids) // 4)
                gathered += sizes[-1]
                if gathered >= CHUNK_IDS:
                    yield chunk()
                    before, gathered, keys, texts, sizes = before + gathered, 0, [], [], []
        if keys:
            yield chunk()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, f"part int, before bigint, keys array<{key}>, sizes array<bigint>, ids binary")


def _ids(halves: bytes) -> np.ndarray:
    low, high = np.frombuffer(halves, dtype="<u2").reshape(2, -1).astype(np.uint32)
    return low | high << 16


def _id_counts(chunks: DataFrame) -> np.ndarray:
    """How often each id occurs; as many numbers as the vocabulary has ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for halves in batch.column(0):
                new = np.bincount(_ids(halves.as_py()), minlength=len(total))
                new[: len(total)] += total
                total = new
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    rows = chunks.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=-1) + 1, dtype=np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


def write(docs: DataFrame, path: str, tokenizer: str, *, key: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Tokenize ``docs`` and write token files to ``path``, a folder that doesn't exist yet.

    ``tokenizer`` is the file of a byte-level tokenizer. Each document ends with
    ``end_id``; a NULL text is empty. Documents with a NULL key come first.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    chunks = stored(_chunked(source, tokenizer, end_id), "token-ids", compression="zstd")
    lengths = huffman.code_lengths(_id_counts(chunks))
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "id int, bits int").coalesce(1).write.parquet(
        f"{path}/codes")
    code = spark.sparkContext.broadcast(huffman.Code(lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams, offsets = zip(*(code.value.encode(_ids(h.as_py())) for h in batch.column("ids")), strict=True)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("start", "keys", "sizes")), pa.array(streams, pa.binary()),
                 pa.array(offsets, pa.list_(pa.int64()))], ["start", "keys", "sizes", "stream", "offsets"])

    # One row per partition: the ids before it are those of all earlier partitions.
    parts = chunks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = parts.select("part", F.expr("coalesce(sum(n) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING "
                                          "AND 1 PRECEDING), 0)").alias("earlier"))
    placed = chunks.join(F.broadcast(earlier), "part").select((F.col("earlier") + F.col("before")).alias("start"), "keys", "sizes", "ids")
    keys = chunks.schema["keys"].dataType.simpleString()
    placed.mapInArrow(run, f"start bigint, keys {keys}, sizes array<bigint>, stream binary, offsets array<bigint>").write.option(
        "compression", "uncompressed").parquet(f"{path}/chunks")


def _read(spark: SparkSession, path: str, column: str, kind: pa.DataType, sql_type: str,
          value: Callable[[np.ndarray], object]) -> DataFrame:
    """Documents of token files with ``value`` of each one's ids."""
    lengths = {r["id"]: r["bits"] for r in spark.read.parquet(f"{path}/codes").collect()}
    code = spark.sparkContext.broadcast(huffman.Code(np.array([lengths.get(i, 0) for i in range(max(lengths, default=-1) + 1)])))
    chunks = spark.read.parquet(f"{path}/chunks")

    def documents(row: dict) -> Iterable[tuple]:
        sizes = np.array(row["sizes"])
        ids = code.value.decode(row["stream"], row["offsets"], int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        for key, start, size in zip(row["keys"], starts.tolist(), sizes.tolist(), strict=True):
            yield key, row["start"] + start, size, value(ids[start:start + size])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = [batch.schema.field("keys").type.value_type, pa.int64(), pa.int64(), kind]
            for i in range(batch.num_rows):
                columns = zip(*documents(batch.slice(i, 1).to_pylist()[0]), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 ["doc_id", "start", "n_tokens", column])

    key = chunks.schema["keys"].dataType.elementType.simpleString()
    return chunks.mapInArrow(run, f"doc_id {key}, start bigint, n_tokens bigint, {column} {sql_type}")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    return _read(spark, path, "ids", pa.list_(pa.int64()), "array<bigint>", lambda ids: ids)


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read``, with the CRC-32 of the ids as little-endian 32-bit numbers in place of the ids."""
    return _read(spark, path, "ids_crc32", pa.int64(), "bigint", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def round_trip(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the documents as token files in the shared work folder and return the checksums read from them."""
    path = new_work_dir(docs.sparkSession, "token-files")
    write(docs, path, tokenizer, key=key, text=text)
    return checksums(docs.sparkSession, path)
