"""Reproducible train / validate / test assignment from a hash of each row's key.

``randomSplit`` depends on partitioning even when seeded, so membership here
comes only from the key: the first 15 hex digits of ``md5('seed:key')`` read as
a 60-bit integer and scaled to [0, 1). The same number can be computed by any
engine with an md5 function, and rerunning gives the same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_60 = float(2**60)


def key_hash(seed: int, keys: Sequence[Column | str]) -> Column:
    """First 15 hex digits of ``md5('seed:key1:key2...')`` as a 60-bit integer."""
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def key_uniform(seed: int, keys: Sequence[Column | str]) -> Column:
    """A number in [0, 1) that depends only on the seed and the key values."""
    return key_hash(seed, keys).cast("double") / F.lit(TWO_POW_60)


def split_column(
    keys: Sequence[Column | str],
    seed: int,
    test_share: float,
    validate_share: float,
) -> Column:
    """'test' for the lowest ``test_share`` of hash values, then 'validate', then 'train'.

    Shares are of all rows: a 20% test split followed by 30% of the rest for
    validation is ``test_share=0.2, validate_share=0.24`` (56/24/20).
    """
    u = key_uniform(seed, keys)
    return (
        F.when(u < F.lit(test_share), F.lit("test"))
        .when(u < F.lit(test_share + validate_share), F.lit("validate"))
        .otherwise(F.lit("train"))
    )


def two_stage_shares(test_fraction: float, validate_fraction: float) -> tuple[float, float]:
    """Overall (test, validate) shares of a test split followed by a validate split of the rest."""
    return test_fraction, (1.0 - test_fraction) * validate_fraction


# The two splits used by the pipelines: 56/24/20 with seed 123 and 81/9/10 with seed 13.
SPLIT_56_24_20 = {"seed": 123, "test_share": 0.2, "validate_share": 0.24}
SPLIT_81_9_10 = {"seed": 13, "test_share": 0.1, "validate_share": 0.09}
