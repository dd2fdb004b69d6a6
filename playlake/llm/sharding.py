"""Placement of documents on shards by a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime
size. The shards take turns claiming their next free slot until the table is
full, so all get nearly the same number of slots, and when a shard is added or
removed most slots keep their owner. A document's key picks its slot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the owning shard for each slot. ``size`` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, one at least")
    if size < max(2, len(shards)) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime, not below the number of shards")
    places = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        places.append([int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1])
    table, free = [-1] * size, size
    while True:
        for shard, place in enumerate(places):
            while table[place[0]] >= 0:
                place[0] = (place[0] + place[1]) % size
            table[place[0]] = shard
            free -= 1
            if not free:
                return table


def place(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """All rows and columns of ``docs`` with the column ``shard``, the name of the shard.

    Rows with equal keys, NULL keys too, go to one shard. A column that is
    already called ``shard`` is replaced.
    """
    taken = {c.lower() for c in docs.columns}
    slot, owner = (next(n for n in (name + "_" * i for i in count()) if n not in taken) for name in ("slot", "owner"))
    owners = docs.sparkSession.createDataFrame(
        [(number, shards[shard]) for number, shard in enumerate(fill_table(shards, size))], f"{slot} int, {owner} string")
    number = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int")
    # The table has ``size`` rows, however large the corpus.
    placed = docs.withColumn(slot, number).join(F.broadcast(owners), slot)
    return placed.withColumn("shard", F.col(owner)).drop(slot, owner)


def write(docs: DataFrame, path: str, shards: Sequence[str], key: str = "doc_id", files_per_shard: int = 1) -> None:
    """Write the documents to one folder per shard, each with about ``files_per_shard`` files."""
    part = F.pmod(F.xxhash64(F.lit("file"), F.col(key).cast("string")), F.lit(files_per_shard))
    place(docs, shards, key).repartition("shard", part).write.partitionBy("shard").parquet(path)
