"""Key salting to mitigate data skew."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64


def salt_column(spark: SparkSession, *id_cols: Column | str) -> Column:
    """Return a salt with as many values as there are shuffle partitions, stable across retries.

    Grouping by key and salt spreads a hot key across the cluster, leaving at most one row per salt
    value for the final per-key aggregation.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*id_cols), lit(num_partitions)).cast("int")
