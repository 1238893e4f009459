"""Train/test splits: repeatable by key hash, or seeded random when rows have no key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeflow.operators.ranking import global_rank

TRAIN = "train"
TEST = "test"
# Salt hashed in front of the key, and the share of hash buckets (of 100) for training.
SPLIT_SALT = "42"
TRAIN_PERCENT = 80


def key_bucket(key: Column | str, salt: str = SPLIT_SALT, buckets: int = 100) -> Column:
    """``h mod buckets`` where h is the first 8 hex digits of ``md5(salt + ':' + key)`` read unsigned."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(buckets))


def key_hash_split(
    df: DataFrame, key: str, out: str = "split", salt: str = SPLIT_SALT, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add ``out`` = 'train' or 'test' from a hash of ``key``.

    A row's side depends only on its key, so repeated rows and later reruns go
    together, and no shuffle or random state is involved.
    """
    return df.withColumn(
        out, F.when(key_bucket(key, salt) < F.lit(train_percent), F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def random_split(df: DataFrame, train_weight: float = 0.8, seed: int = 42, out: str = "split") -> DataFrame:
    """Add ``out`` = 'train' with probability ``train_weight``, else 'test', seeded.

    One pass: each row draws from a seeded generator, so each row lands on exactly
    one side. The draw depends on the row's position in its input partition, so
    the same seed over the same stored input repeats the split.
    """
    return df.withColumn(out, F.when(F.rand(seed) < F.lit(train_weight), F.lit(TRAIN)).otherwise(F.lit(TEST)))


def with_folds(df: DataFrame, label: str, folds: int, out: str = "fold") -> DataFrame:
    """Add ``out``: a repeatable fold number in ``[0, folds)``, dealt out in turn within each label.

    Every fold gets a row of each label that has at least ``folds`` rows. The order in which rows
    are dealt follows from a hash of their values.
    """
    rows = df.withColumn("__deal", F.xxhash64(*df.columns))
    dealt = global_rank(rows, [F.col(label), F.col("__deal"), F.to_json(F.struct(*df.columns))], "__rank")
    return dealt.withColumn(out, (F.col("__rank") % folds).cast("int")).drop("__rank", "__deal")
