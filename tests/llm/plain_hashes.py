"""Reference implementation of Spark's `xxhash64` for integers and strings, using `xxhash`."""

import xxhash


def spark_hash(*values: bytes | str | None) -> int:
    """Return the unsigned hash of a row. Pass integers as 4 or 8 little-endian bytes."""
    seed = 42
    for value in values:
        seed = seed if value is None else xxhash.xxh64_intdigest(value, seed)
    return seed
