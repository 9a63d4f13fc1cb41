"""Spark configuration settings for performance tuning. None of them affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden in the Spark session configuration."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if it is not set."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Tables up to this size on disk are broadcast and skip hot key detection.
SMALL_TABLE_BYTES = ConfigurableLimit(
    "spark.careloom.smallTableBytes", 10 * 1024 * 1024
)
# A key with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_ROWS = ConfigurableLimit("spark.careloom.hotKeyRows", 50_000)
# Patches are applied on every read, so this many in one tier are merged into one in the next tier.
MAX_PATCHES = ConfigurableLimit("spark.careloom.maxPatches", 8)
# Maximum size of a broadcast Bloom filter in 64-bit words; each word covers about a dozen keys.
BLOOM_FILTER_WORDS = ConfigurableLimit("spark.careloom.filterWords", 1 << 21)
# Maximum number of tables that a plan publishes concurrently.
CONCURRENT_JOBS = ConfigurableLimit("spark.careloom.concurrentJobs", 6)
