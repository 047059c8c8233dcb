"""Size-checked broadcast joins and salted joins for skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import or_zero
from vigia.session import checkpoint

BROADCAST_LIMIT_BYTES = 32 << 20

_BYTES_PER_FIELD = 32
_NUMERIC_ARRAY_TYPES = ("array<double>", "array<bigint>", "array<int>")
_MAX_HOT_KEYS = 1000
_SALT_BUCKETS = 4096
_MIN_ROWS_PER_SALT = 20


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return ``BROADCAST_LIMIT_BYTES``, or the session's broadcast threshold if it was explicitly set lower."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        return BROADCAST_LIMIT_BYTES
    return min(
        BROADCAST_LIMIT_BYTES,
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(),
    )


def fits_broadcast(df: DataFrame) -> Column:
    """Return an aggregate that checks whether a group's estimated size is within the broadcast threshold."""
    string_bytes = [
        or_zero(F.octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    array_bytes = [
        8 * or_zero(F.array_size(name))
        for name, dtype in df.dtypes
        if dtype in _NUMERIC_ARRAY_TYPES
    ]
    row_bytes = sum(
        string_bytes + array_bytes, F.lit(_BYTES_PER_FIELD * len(df.columns))
    )
    return or_zero(F.sum(row_bytes)) <= _get_broadcast_threshold(df.sparkSession)


def _is_small(checkpointed: DataFrame) -> bool:
    return checkpointed.agg(fits_broadcast(checkpointed)).first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it is small enough; otherwise leave it to a shuffle join.

    Adaptive query execution would also detect the size, but only after shuffling the other side.
    """
    checkpointed = checkpoint(df)
    return F.broadcast(checkpointed) if _is_small(checkpointed) else checkpointed


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the ``_hash`` and salt bucket count (``_salts``) of the most frequent values of ``key``.

    No other value can account for more than 0.1% of the rows. Hashing keeps the result small for any key length.
    """
    counts = df.groupBy(F.xxhash64(key).alias("_hash")).count()
    num_salts = F.least(
        F.ceil(F.col("count") / _MIN_ROWS_PER_SALT), F.lit(_SALT_BUCKETS)
    )
    return (
        counts.orderBy(F.desc("count"), "_hash")
        .limit(_MAX_HOT_KEYS)
        .select("_hash", num_salts.alias("_salts"))
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: DataFrame | None = None,
    spread: str = "numero",
) -> DataFrame:
    """Left-join ``df``, which may be skewed on ``key``, to a ``lookup`` of any size that is unique on ``key``.

    Rows with a hot key are salted by a hash of their ``spread`` column, and the matching lookup row is replicated
    once per salt. Rows with a null key are salted too; they never match anyway.
    """
    hot_keys = F.broadcast(find_hot_keys(df, key) if hot_keys is None else hot_keys)
    num_salts = F.when(F.isnull(key), _SALT_BUCKETS).otherwise(
        F.coalesce("_salts", F.lit(1))
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_hash", F.xxhash64(key)).join(
            hot_keys, "_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hash", "_salts")

    salted = with_salt(df, F.pmod(F.xxhash64(spread), num_salts))
    replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def join_skewed(
    df: DataFrame, lookup: DataFrame, key: str, spread: str = "numero"
) -> DataFrame:
    """Left-join by broadcasting ``lookup`` if it is small enough, falling back to ``join_salted``."""
    lookup = checkpoint(lookup)
    if _is_small(lookup):
        return df.join(F.broadcast(lookup), key, "left")
    return join_salted(df, lookup, key, spread=spread)
