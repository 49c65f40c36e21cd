"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard id is hashed to a permutation of the slots in a prime-sized lookup table. Shards claim
the next free slot in their permutation in round-robin order, so their slot counts differ by at most
one, and adding or removing a shard reassigns few slots among the other shards.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from segmentry.functions.columns import col
from segmentry.llm.documents import unpack_row, pack_row
from segmentry.sources.literal import literal_table
from segmentry.sources.store import write_table

DEFAULT_SLOTS = 65_537

# Caps the size of the broadcast lookup table. Allows 100 slots per shard for 10,000 shards.
MAX_SLOTS = 1_048_583


def assign_shards(
    docs: DataFrame,
    shard_ids: Iterable[int],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, in constant time per row and without a shuffle.

    Assignment depends only on the key cast to a string and on the set of shards, so duplicate rows
    go to the same shard, as do all rows with a null key. All rows and columns are preserved
    regardless of their text, except that existing ``slot`` and ``shard`` columns are overwritten.
    """
    slot_table = literal_table(
        docs.sparkSession,
        enumerate(build_slot_table(shard_ids, n_slots)),
        "slot int, shard int",
    )
    slot = pmod(xxhash64(col(key).cast("string")), lit(n_slots)).cast("int")
    assigned = docs.select(pack_row(), slot.alias("slot")).join(
        broadcast(slot_table), "slot", "left"
    )
    return unpack_row(assigned, slot=F.col("slot"), shard=F.col("shard"))


def write_shards(sharded_df: DataFrame, location: str) -> DataFrame:
    """Write rows partitioned by ``shard``, splitting large shards across multiple tasks."""
    return write_table(sharded_df.hint("rebalance", "shard"), location, ["shard"])


def build_slot_table(
    shard_ids: Iterable[int], n_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Build the lookup table that maps each slot to a shard id."""
    unique_ids = sorted(set(shard_ids))
    if n_slots > MAX_SLOTS or not _is_prime(n_slots):
        raise ValueError(
            f"The number of slots must be a prime up to {MAX_SLOTS}, not {n_slots}"
        )
    if not 0 < len(unique_ids) <= n_slots:
        raise ValueError(
            f"{n_slots} slots serve 1 to {n_slots} shards, not {len(unique_ids)}"
        )
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard_id, _slot_permutation(shard_id, n_slots)) for shard_id in unique_ids]
    )
    for shard_id, permutation in islice(round_robin, n_slots):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard_id
    return [slot_to_shard[slot] for slot in range(n_slots)]


def _slot_permutation(shard_id: int, n_slots: int) -> Iterator[int]:
    """Return a shard's slot permutation. Any stride covers all slots, as ``n_slots`` is prime."""
    hash_key = str(shard_id).encode()
    offset = xxhash.xxh64_intdigest(hash_key, seed=0) % n_slots
    stride = xxhash.xxh64_intdigest(hash_key, seed=1) % (n_slots - 1) + 1
    return ((offset + step * stride) % n_slots for step in range(n_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
