"""Place rows on storage shards with a lookup table filled by preference lists.

Every shard has its own order of preference over the slots of a table whose size
is prime; the shards take turns, each claiming the first slot of its list that is
still free (Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load
Balancer", 2016). Shards get equal numbers of slots, give or take one, and when a
shard comes or goes few other slots change hands. A row's slot is a hash of its
key, so placing it takes one lookup in a table of fixed size, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime, large against the number of shards so that shares stay even.
SLOTS = 65537
SHARDS = 64


def shard_names(count: int = SHARDS) -> list[str]:
    return [f"shard-{i:04d}" for i in range(count)]


def fill_slots(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """Position in ``shards`` of the owner of each slot; ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must have at least one name, no name twice, and no more names than slots")
    start = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    owner = np.full(slots, -1, np.int32)
    free = slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[start[shard]] >= 0:
                start[shard] = (start[shard] + step[shard]) % slots
            owner[start[shard]] = shard
        free -= min(len(shards), free)
    return owner


def place(rows: DataFrame, key_col: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add slot and shard to ``rows``.

    Equal keys go to the same shard, and so do all rows with a NULL key. Columns named
    slot or shard are replaced; repeated rows are kept.
    """
    owners = [(slot, shards[owner]) for slot, owner in enumerate(fill_slots(shards, slots))]
    table = rows.sparkSession.createDataFrame(owners, "slot int, shard string")
    whole = rows.drop("slot", "shard")
    slotted = whole.withColumn("slot", F.pmod(F.xxhash64(key_col), F.lit(slots)).cast("int"))
    # One row a slot, whatever the size of the data.
    return slotted.join(F.broadcast(table), "slot").select(*whole.columns, "slot", "shard")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each with the shard that stores it."""
    return place(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", shard_names())
