"""Session defaults and the per-run workspace that jobs write tables into.

Intermediate and output tables live under the shared folder that the cluster
names in ``spark.checkpoint.dir``.  Each run gets its own sub-folder, so a job
never overwrites or removes files that another run produced.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tideline") -> SparkSession:
    """Create (or reuse) a session with the settings the library assumes."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in _SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` or the SparkContext.  Only a local
    session without one gets a fresh temporary folder; a cluster session without a
    shared folder is a configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tideline-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


class Workspace:
    """A run-private folder under the checkpoint dir, with memoised tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/tideline-run-{uuid.uuid4().hex[:12]}"
        self._tables: dict[tuple, DataFrame] = {}
        self._values: dict[tuple, object] = {}

    def _state(self, key: tuple) -> tuple:
        """``key`` with the names, sizes and times of the files in each folder that it names,
        so that results of a folder are worked out anew once its tables change."""
        found = []
        for part in key:
            if isinstance(part, str) and "/" in part and not part.startswith(("http:", "https:")):
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(part)
                files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
                if files.exists(path):
                    found += sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(path))
        return (*key, *found)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def fresh(self, *parts: str) -> str:
        """A new, unused folder path under this run's workspace."""
        return self.path(*parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:8]}")

    def materialize(self, key: tuple, build, name: str | None = None) -> DataFrame:
        """Write ``build()`` once per key as Parquet and return the table read back.

        Writing cuts the lineage and lets later jobs of the same run share the result.
        """
        names, key = key, self._state(key)
        if key not in self._tables:
            target = self.path("tables", name or "_".join(str(k).replace("/", "_") for k in names)[-120:], uuid.uuid4().hex[:8])
            build().write.option("compression", "zstd").parquet(target)
            self._tables[key] = self.spark.read.parquet(target)
        return self._tables[key]

    def remember(self, key: tuple, build):
        """Compute ``build()`` once per key for this run and return the kept value."""
        key = self._state(key)
        if key not in self._values:
            self._values[key] = build()
        return self._values[key]

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a fresh folder of this run and return it read back."""
        target = self.path("stages", name, uuid.uuid4().hex[:8])
        df.write.option("compression", "zstd").parquet(target)
        return self.spark.read.parquet(target)


_WORKSPACES: dict[str, Workspace] = {}


def workspace(spark: SparkSession) -> Workspace:
    """The workspace of this session, created on first use."""
    key = spark.sparkContext.applicationId
    if key not in _WORKSPACES:
        _WORKSPACES[key] = Workspace(spark)
    return _WORKSPACES[key]
