"""Joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from modelyard.runtime.sizing import fits_broadcast

SALTS_PER_PARTITION = 4


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a lookup table with one row per key.

    A small lookup table is broadcast. Otherwise ``df`` is salted by hashing ``salt_cols``, which
    should distinguish rows with the same key, and each lookup row is replicated once per salt seen
    for its key. This spreads hot keys across all partitions without over-replicating rare keys.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    num_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = df.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(num_salts)))
    replicated_df = salted_df.select(*on, "_salt").distinct().join(lookup_df, list(on))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
