"""Tables an operator writes on its way to a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.plans.storage import new_run_path
from matchframe.session import checkpoint_root


class WorkTables:
    """Parquet tables of one run, below the shared folder of ``spark.checkpoint.dir``.

    A written table cuts the lineage and survives lost executors.  ``drop``
    removes a table that this run wrote and no longer needs.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_run_path(f"{checkpoint_root(spark)}/matchframe/llm/{name}")

    def write(self, df: DataFrame, label: str) -> DataFrame:
        path = f"{self.folder}/{label}"
        df.write.mode("error").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, label: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{label}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
