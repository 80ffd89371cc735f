"""Shared SimHash helpers: fingerprint aggregation, block masks and matching within buckets."""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    xxhash64,
)

from roadflow.functions.columns import ColumnOrName, to_column, sql_let
from roadflow.operators.skew import hint_sort_merge

N_BITS = 64
FINGERPRINTS_PER_TILE = 256


def simhash_agg(term_hash: str, weight: str | None = None) -> Column:
    """Aggregate term hashes into a SimHash by a weighted majority vote on each bit.

    A bit is 1 if the hashes with that bit set carry more than half the weight. This equals the sign
    of adding each weight for a set bit and subtracting it for a clear one. Null hashes are ignored,
    and a group without hashes yields 0. Each sum packs two bit counters into the halves of a 64-bit
    integer, so a group's weights must add up to less than 2^31.
    """
    low_bits = f"{2**32 + 1}L"
    weight_factor = f" * {weight}" if weight else ""
    sums = ", ".join(
        f"sum((shiftrightunsigned({term_hash}, {bit}) & {low_bits}){weight_factor})"
        for bit in reversed(range(32))
    )
    half_weight = f"shiftright(sum(if({term_hash} IS NULL, 0, {weight or 1})), 1)"
    # The top bit of each half shows whether subtracting its count from the threshold borrowed. The
    # lower half borrows from a guard bit, so its result is inverted.
    threshold = f"{half_weight} * {low_bits} + {2**31}L"
    merge = f"shiftleft(bits, 1) | (shiftrightunsigned(bar - votes, 31) & {low_bits})"
    top_bits = sql_let(
        "bar", threshold, f"aggregate(array({sums}), 0L, (bits, votes) -> {merge})"
    )
    return expr(f"coalesce({top_bits} ^ {2**32 - 1}L, 0L)")


def hamming_distance(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(to_column(fingerprint).bitwiseXOR(to_column(other)))


def to_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return lpad(lower(F.hex(fingerprint)), 16, "0")


def bit_blocks(n_blocks: int) -> list[range]:
    """Split the bit positions of a fingerprint into blocks of nearly equal width."""
    if not 1 <= n_blocks <= N_BITS:
        raise ValueError(f"a fingerprint has 1 to {N_BITS} blocks")
    return [
        range(*bounds)
        for bounds in pairwise(N_BITS * n // n_blocks for n in range(n_blocks + 1))
    ]


def mask_of(bits) -> int:
    """Return the signed 64-bit mask with exactly the given bits set."""
    return sum(-(2**bit) if bit == N_BITS - 1 else 2**bit for bit in bits)


def table_buckets(fingerprint: ColumnOrName, radius: int, n_blocks: int) -> Column:
    """Return a fingerprint's bucket in each permuted table.

    Each table uses all but ``radius`` of the blocks as its prefix, with one table per combination.
    Differences in ``radius`` bits affect at most that many blocks, so by the pigeonhole principle
    two fingerprints within the radius share a bucket. A join only needs the prefix blocks to be
    equal, so they are selected with a mask instead of being moved to the front.
    """
    if not 0 <= radius < n_blocks:
        raise ValueError("there must be more blocks than differing bits")
    prefixes = combinations(map(mask_of, bit_blocks(n_blocks)), n_blocks - radius)
    masks = [lit(sum(prefix)).cast("long") for prefix in prefixes]
    return array(
        *(xxhash64(mask, to_column(fingerprint).bitwiseAND(mask)) for mask in masks)
    )


def probe_buckets(
    probes: DataFrame, entries: DataFrame, radius: int, min_entries: int = 1
) -> DataFrame:
    """Return, as ``near``, the other entries in each probe's bucket within ``radius`` bits of it.

    Both inputs have ``bucket`` and ``fingerprint`` columns. Skewed buckets are split into tiles
    that go to different tasks, so a probe may yield several rows; a probe without matches yields
    none. In a self-join, ``min_entries=2`` skips single-entry buckets.

    Broadcast joins are avoided because Spark estimates table sizes from the fingerprints, ignoring
    the many buckets that each one is exploded into.
    """
    sizes = entries.groupBy("bucket").count().filter(col("count") >= min_entries)
    sizes = sizes.select(
        "bucket", ceil(col("count") / FINGERPRINTS_PER_TILE).alias("n_tiles")
    )
    tiles = (
        entries.join(hint_sort_merge(sizes), "bucket")
        .groupBy(
            xxhash64("bucket", pmod(xxhash64("fingerprint"), "n_tiles")).alias("tile")
        )
        .agg(collect_list("fingerprint").alias("entries"))
    )
    tile_probes = (
        probes.join(hint_sort_merge(sizes), "bucket")
        .withColumn("tile", expr("explode(sequence(0L, n_tiles - 1))"))
        .select("fingerprint", xxhash64("bucket", "tile").alias("tile"))
    )
    near = F.filter(
        "entries",
        lambda entry: hamming_distance(entry, "fingerprint").between(1, radius),
    )
    matches = tile_probes.join(hint_sort_merge(tiles), "tile").select(
        "fingerprint", near.alias("near")
    )
    return matches.filter("size(near) > 0")
