"""Bit operations on 64-bit fingerprints stored as Spark's signed longs."""

from itertools import combinations, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, lower, lpad

FINGERPRINT_BITS = 64


def block_masks(num_blocks: int) -> list[int]:
    """Return masks that split a fingerprint into `num_blocks` bit ranges of about equal length."""
    if not 1 <= num_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"a fingerprint has 1 to {FINGERPRINT_BITS} blocks, not {num_blocks}"
        )
    boundaries = [
        FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    return [
        (1 << high) % (1 << FINGERPRINT_BITS) - (1 << low)
        for low, high in pairwise(boundaries)
    ]


def choose_num_blocks(count: int, radius: int) -> int:
    """Return the fewest blocks that give each table a key space of at least twice `count`."""
    candidates = (
        n
        for n in range(radius + 1, FINGERPRINT_BITS)
        if FINGERPRINT_BITS * (n - radius) // n > count.bit_length()
    )
    return next(candidates, FINGERPRINT_BITS)


def table_masks(num_blocks: int, radius: int) -> list[int]:
    """Return each hash table's key mask. Fingerprints within `radius` bits share at least one key."""
    return [
        sum(masks)
        for masks in combinations(block_masks(num_blocks), num_blocks - radius)
    ]


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")
