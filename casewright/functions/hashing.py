"""Deterministic hash bucketing of case ids."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring


def hash_bucket(key: Column, n_buckets: int, seed: int = 0) -> Column:
    """Hash ``key`` to a bucket from 0 to ``n_buckets - 1``, or return null for a null key.

    The bucket is the first 8 hex digits of the MD5 of '<seed>:<key>', modulo ``n_buckets``. Hashing
    the key as a string makes it independent of integer width and reproducible in any SQL engine.
    """
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % n_buckets).cast("int")
