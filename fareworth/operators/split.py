"""Repeatable training / test assignment of customers by a hash of their key.

A customer is in training when the first 8 hex digits of md5('<seed>:<key>'),
read as an unsigned 32-bit number, fall below ceil(share * 2^32). The result
depends only on the key, never on row order or partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareworth import settings


def train_threshold(share: float) -> int:
    return int(math.ceil(share * 2 ** 32))


def is_train(key: Column, seed: int = settings.SPLIT_SEED,
             share: float = settings.TRAIN_SHARE) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head < F.lit(train_threshold(share))


def split_customers(df: DataFrame, key: str = "user_id", seed: int = settings.SPLIT_SEED,
                    share: float = settings.TRAIN_SHARE) -> DataFrame:
    """One row per input row: the key and whether it is a training customer."""
    return df.select(key, is_train(F.col(key), seed, share).alias("is_train"))
