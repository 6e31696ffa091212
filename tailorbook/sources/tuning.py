"""Sizing a job to its input: shuffle partitions, scan splits and output files.

Partition counts are derived from the bytes the input tables hold on disk
(file-system metadata only, no scan), so the same job keeps its tasks near a
target size from a laptop sample to a cluster reading the full history.
Adaptive execution then coalesces small shuffle partitions and splits skewed
join partitions at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

from tailorbook.sources.tables import STORE_TABLES, table_path

# Target bytes per shuffle partition and per scan split, and per written file.
PARTITION_BYTES = 128 * 1024 * 1024
FILE_BYTES = 512 * 1024 * 1024
# The least initial shuffle partition count.
MIN_PARTITIONS = 8


def input_bytes(spark: SparkSession, folder: str, tables=STORE_TABLES) -> int:
    """Bytes on disk of the named tables under a folder (missing tables count 0)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(table_path(folder, t))
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            total += fs.getContentSummary(p).getLength()
    return int(total)


def shuffle_partitions(nbytes: int, cores: int) -> int:
    """Enough partitions for PARTITION_BYTES each, at least two waves of the cores."""
    want = math.ceil(nbytes / PARTITION_BYTES)
    return int(max(MIN_PARTITIONS, 2 * cores, want))


def files_per_group(nbytes: int, groups: int) -> int:
    """How many files to write per output partition (such as a month) so each file
    holds about FILE_BYTES when ``nbytes`` spreads over ``groups`` partitions."""
    return max(1, math.ceil(nbytes / max(groups, 1) / FILE_BYTES))


def configure(spark: SparkSession, folder: str) -> dict[str, str]:
    """Turn on adaptive execution with skew-join splitting, and size the initial
    shuffle partitions and scan splits to the input. A setting the session
    already carries for the initial partition count is kept. Returns what was set."""
    cores = spark.sparkContext.defaultParallelism
    nbytes = input_bytes(spark, folder)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    }
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(key, None) is None:
        settings[key] = str(shuffle_partitions(nbytes, cores))
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
