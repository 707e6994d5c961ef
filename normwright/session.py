"""Build a SparkSession tuned for these jobs. The library also works with any existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # The most skewed keys are salted. AQE handles the remaining skew, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every build-side partition fits this limit, to avoid sorting wide assignment rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM interprets larger methods, which is far slower than skipping whole-stage codegen for wide exports.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Duplicates and corrections can arrive arbitrarily late, so streaming state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and any spark-submit configuration take precedence over `SETTINGS`."""
    builder = SparkSession.builder.appName("normwright").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()

    sc, defaults = spark.sparkContext, dict(SETTINGS)
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key in (
        defaults.keys() - dict(sc.getConf().getAll()).keys() - set(settings or {})
    ):
        spark.conf.set(key, defaults[key])
    return spark
