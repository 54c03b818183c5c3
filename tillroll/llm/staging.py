"""Intermediate tables kept in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import ensure_checkpoint_dir


#: Bytes of rows that a Python worker gets at a time.
BATCH_BYTES = "2m"


def bound_batches() -> None:
    """Bounds the rows sent to Python at a time by BATCH_BYTES, for the active session.

    Texts differ much in length, so a number of rows alone doesn't bound memory. A limit
    that the application was started with stays.
    """
    spark = SparkSession.active()
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not spark.sparkContext.getConf().contains(name):
        spark.conf.set(name, BATCH_BYTES)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the checkpoint folder and reads it back.

    Later readers see one fixed set of rows, survive the loss of executors and don't
    compute the rows again. The folder is new for every call and goes when the
    application ends.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/staged/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
