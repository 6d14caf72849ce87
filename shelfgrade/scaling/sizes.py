"""Broadcast size limits and DataFrame size estimation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

BROADCAST_LIMIT_SETTING = "spark.shelfgrade.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
MASK_LIMIT_SETTING = "spark.shelfgrade.rowMaskLimitBytes"
DEFAULT_MASK_LIMIT = 256 * 1024 * 1024

_BYTES_PER_FIELD = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join size limit in bytes, or 0 if the session disables broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def get_mask_limit(spark: SparkSession) -> int:
    """Return the row mask size limit in bytes. It is separate because masks avoid shuffling full texts."""
    return int(spark.conf.get(MASK_LIMIT_SETTING, str(DEFAULT_MASK_LIMIT)))


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """Return whether ``df`` is small enough to broadcast, using one aggregation to estimate its size."""
    limit = get_broadcast_limit(df.sparkSession) if limit is None else limit
    return limit > 0 and estimate_size_bytes(df) <= limit


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` in bytes."""
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType | ArrayType | StructType):
            row_bytes += coalesce(octet_length(df[field.name].cast("string")), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
