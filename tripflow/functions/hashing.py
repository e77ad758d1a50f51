"""Repeatable, partition-independent train/test assignment by hashing a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket of a key: the first 8 hex digits of md5('<seed>:<key>') as an
    unsigned integer, modulo `buckets`.

    The same key always lands in the same bucket, whatever the partitioning
    or row order, and rows sharing a key share a bucket.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (value % F.lit(buckets)).cast("int")


def hashed_split(key: Column, seed: int = 42, train_percent: int = 80) -> Column:
    """'train' for buckets below `train_percent`, else 'test'."""
    return F.when(hash_bucket(key, seed) < train_percent, "train").otherwise("test")
