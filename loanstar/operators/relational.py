"""Small relational helpers shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A join key holding at least this share of the rows is hot; hot keys are spread over this
# many tasks when the session does not split skewed partitions itself.
HOT_KEY_SHARE = 0.01
SKEW_SALTS = 16


def union_by_name(frames: list[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Stack frames by column name, keeping duplicates; a column missing from a frame is NULL."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def adaptive_skew_join(spark) -> bool:
    """True when the session splits skewed join partitions at run time (adaptive execution)."""
    conf = spark.conf
    return (
        conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
        and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    )


def hot_keys(df: DataFrame, key: str, min_share: float = HOT_KEY_SHARE) -> list:
    """Keys carrying at least ``min_share`` of the rows: at most ``1 / min_share`` of them.

    One partial aggregate over the key column; only the few hot keys reach the driver.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    threshold = max(1, int(total * min_share))
    return [r[key] for r in counts.where(F.col("_n") >= threshold).select(key).collect()]


def salted_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot: list, salts: int = SKEW_SALTS, how: str = "inner"
) -> DataFrame:
    """Equi-join (inner, left or left semi) that spreads each hot key over ``salts`` tasks.

    Rows of ``left`` with a hot key get a salt from a hash of the row; rows of ``right`` with a
    hot key are repeated once per salt. Cold keys keep salt 0, so only the hot keys' few
    dimension rows are copied.
    """
    if not hot:
        return left.join(right, left[left_key] == right[right_key], how)
    is_hot_left = F.col(left_key).isin(hot)
    is_hot_right = F.col(right_key).isin(hot)
    salted_left = left.withColumn(
        "_salt", F.when(is_hot_left, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts))).otherwise(F.lit(0))
    )
    salted_right = right.withColumn(
        "_salt_r", F.explode(F.when(is_hot_right, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
    )
    cond = (salted_left[left_key] == salted_right[right_key]) & (salted_left["_salt"] == salted_right["_salt_r"])
    joined = salted_left.join(salted_right, cond, how)
    return joined.drop("_salt", "_salt_r") if how != "left_semi" else joined.drop("_salt")


def skew_safe_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner", salt_hot_keys: bool | None = None
) -> DataFrame:
    """Equi-join where one key may carry a large share of ``left``'s rows.

    Adaptive execution splits skewed partitions at run time; when the session has that
    switched off (or ``salt_hot_keys`` asks for it) the hot keys are salted explicitly.
    """
    if salt_hot_keys is None:
        salt_hot_keys = not adaptive_skew_join(left.sparkSession)
    if salt_hot_keys:
        return salted_join(left, right, left_key, right_key, hot_keys(left, left_key), how=how)
    return left.join(right, left[left_key] == right[right_key], how)
