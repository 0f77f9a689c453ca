"""Derived key expressions: row keys for a sorted key-value store, hash buckets and content digests."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName


def row_key(
    fields: Sequence[str],
    separator: str = "_",
    hashed_fields: Collection[str] = (),
    hash_whole: bool = False,
) -> Column:
    """Concatenate fields into a composite row key, treating nulls as empty strings.

    Hashing a leading field or the whole key avoids hotspotting on sequential IDs.
    """
    if unknown_fields := set(hashed_fields) - set(fields):
        raise ValueError(
            f"hashed fields that aren't part of the key: {sorted(unknown_fields)}"
        )
    parts = {
        field: F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields
    }
    key = F.concat_ws(
        separator,
        *[
            F.md5(parts[field]) if field in hashed_fields else parts[field]
            for field in fields
        ],
    )
    return F.md5(key) if hash_whole else key


def hash_bucket(
    key: ColumnOrName, num_buckets: int, pinned_buckets: Mapping[str, str]
) -> Column:
    """Return a four-digit bucket ID derived from the last three hex digits of the key's MD5 hash.

    Keys in ``pinned_buckets`` are matched case-insensitively and use their assigned bucket instead.
    """
    if not 1 <= num_buckets <= 4096:
        raise ValueError("three hexadecimal digits fill from 1 to 4096 buckets")
    bucket_id = F.conv(F.substring(F.md5(key), -3, 3), 16, 10).cast("int") % num_buckets
    overrides = [
        F.when(F.lower(key) == hot_key.lower(), bucket)
        for hot_key, bucket in pinned_buckets.items()
    ]
    return F.coalesce(*overrides, F.lpad(bucket_id.cast("string"), 4, "0"))


def sha256_digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of a string, so long strings can be compared without shuffling them."""
    return F.unhex(F.sha2(text, 256))
