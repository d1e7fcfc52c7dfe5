"""Intermediate tables of one operator call, on the session's shared checkpoint folder.

Writing a table cuts the lineage: a lost executor costs only the stage it was in.
``drop`` deletes a table that this object wrote itself, once nothing reads it any more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tideline.session import workspace


class Scratch:
    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self._space = workspace(spark)
        self._name = name
        self._made: dict[int, str] = {}

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back."""
        target = self._space.fresh("scratch", self._name)
        df.write.parquet(target)
        back = self.spark.read.schema(df.schema).parquet(target)
        self._made[id(back)] = target
        return back

    def buckets(self, df: DataFrame, key: str) -> DataFrame:
        """Write ``df`` in buckets of ``key``, so that joins on it leave these rows in place."""
        target = self._space.fresh("scratch", self._name)
        name = f"scratch_{uuid.uuid4().hex}"
        count = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.bucketBy(count, key).option("path", target).format("parquet").saveAsTable(name)
        back = self.spark.table(name)
        self._made[id(back)] = target
        return back

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``table``; others are left alone."""
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            target = self._made.pop(id(table), None)
            if target:
                path = jvm.org.apache.hadoop.fs.Path(target)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
