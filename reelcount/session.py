"""Session helpers: a local session for tests and the shared work folder.

Jobs that write intermediate results (reports, stream checkpoints, lineage
cuts) put them under the folder named by ``spark.checkpoint.dir``, which a
cluster points at shared storage. Only when that setting is missing and Spark
runs in local mode does :func:`work_root` create a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like a small cluster, for tests and benches."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("reelcount")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from the session's checkpoint setting.

    A missing setting is filled with a fresh private folder only in local mode;
    on a cluster a machine-local folder would be invisible to other executors,
    so the job fails instead.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder; jobs write their "
            "checkpoints and intermediate tables there"
        )
    root = tempfile.mkdtemp(prefix="reelcount-")
    sc.setCheckpointDir(root)
    return root


#: Paths under the work folder that jobs of this process were given.
_given: list[str] = []


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of a job."""
    _given.append(f"{work_root(spark)}/{name}-{uuid.uuid4().hex}")
    return _given[-1]


def remove_work_files(spark: SparkSession) -> None:
    """Deletes all that this process's jobs left in the work folder.

    Call it once results are stored elsewhere: DataFrames that jobs returned
    may read these files, and so do streams that still run.
    """
    while _given:
        _delete(spark, _given[-1])
        _given.pop()


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as parquet under the work folder and reads it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    only once (a checkpoint computes it again to write it) and stores it
    columnar and compressed. Lost executors cannot lose the result: it lives
    in the shared folder, not in executor memory.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def remove_materialized(df: DataFrame) -> None:
    """Deletes the folder behind a DataFrame returned by ``materialize``."""
    for path in df.inputFiles()[:1]:
        _delete(df.sparkSession, path.rsplit("/", 1)[0])
