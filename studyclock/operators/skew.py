"""A salted lookup join that spreads hot keys across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock.session import shuffle_partitions

CROWDED_ROWS = 100_000
MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 20
_SALT, _MATCHED = "_salt", "_matched"


def find_hot_keys(rows: DataFrame, key: str, crowded_rows: int | None = None) -> list:
    """Return the keys estimated by sampling to have at least `crowded_rows` rows, largest first.

    Null counts as a key. Any key cut off by `MAX_HOT_KEYS` holds at most 0.1% of the rows.
    """
    crowded_rows = crowded_rows or CROWDED_ROWS
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / crowded_rows)
    counts_df = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_keys_df = counts_df.filter(F.col("count") >= fraction * crowded_rows)
    return [row[key] for row in hot_keys_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    crowded: list | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Inner, left or right join `rows` to `lookup_df`, which must have one row per key.

    AQE can split neither the nullable side of an outer join nor a join adjacent to an aggregation
    on the same key, and most joins here are one of the two. Rows with hot keys are therefore salted
    with a hash of their values and input partition id, which also spreads exact duplicates and is
    deterministic across task retries. The lookup row of each hot key is replicated for every salt.
    The result is the same as that of a plain join.

    Args:
        crowded: Precomputed hot keys from `find_hot_keys`. For a right join they must be computed
            from `rows` itself.
        tasks: The number of partitions for the join. Defaults to the session setting.
    """

    def maybe_repartition(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(tasks, *keys) if tasks else df

    if crowded is None:
        crowded = find_hot_keys(rows, key)
    if not crowded:
        return maybe_repartition(rows, key).join(
            maybe_repartition(lookup_df, key), key, how
        )

    num_salts = shuffle_partitions(rows.sparkSession)
    is_hot = (
        F.col(key)
        .isin([value for value in crowded if value is not None])
        .eqNullSafe(True)
    )
    hash_salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.lit(num_salts))
    salt = F.when(is_hot | F.col(key).isNull(), hash_salt).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))

    salted_df = rows.withColumns({_SALT: salt, _MATCHED: F.lit(True)})
    replicated_df = lookup_df.withColumn(_SALT, F.explode(all_salts))
    joined_df = maybe_repartition(salted_df, key, _SALT).join(
        maybe_repartition(replicated_df, key, _SALT), [key, _SALT], how
    )
    if how == "right":
        joined_df = joined_df.filter(F.col(_MATCHED).isNotNull() | ~is_hot)
    return joined_df.drop(_SALT, _MATCHED)
