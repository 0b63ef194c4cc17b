"""SparkSession creation and configuration, tuned for the library's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Above this partition count, the overhead of tracking shuffle blocks outweighs the benefit.
_MAX_TASKS = 20_000

# File streams re-list the files of each micro-batch, by default with one task per file.
LOW_LISTING_PARALLELISM = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"
}

# Performance tuning only; the jobs run on any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Loading the ICU case mappings and capturing column call sites each cost seconds per process.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full load compiles more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **LOW_LISTING_PARALLELISM,
    # Keep streaming state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("comptoir").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        is_single_node(spark)
        and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_single_node(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share the local file system."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def small_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily use at least `tasks` shuffle partitions (up to `_MAX_TASKS`) and target a few megabytes per task.

    Intended for workloads whose rows are much larger in hash tables and sort buffers than on disk.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(_ADVISORY_PARTITION_SIZE_SETTING)
        )
    )
    settings = {
        _SHUFFLE_PARTITIONS_SETTING: max(
            min(tasks, _MAX_TASKS), get_shuffle_partitions(spark)
        ),
        _ADVISORY_PARTITION_SIZE_SETTING: min(advisory_bytes, 4 * 2**20),
        "spark.sql.files.maxPartitionBytes": min(
            sql_conf.filesMaxPartitionBytes(), 8 * 2**20
        ),
    }
    with configured(spark, {name: str(value) for name, value in settings.items()}):
        yield
