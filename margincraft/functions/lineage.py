"""Cutting lineage on a cluster's shared checkpoint folder.

Jobs that read the same intermediate result several times (a sample, a count and the final pass
of a global ranking, or each batch of an incremental load) materialize it once.  The folder is the
one the session names in ``spark.checkpoint.dir``; nothing here picks a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None when none is configured."""
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    return None


def shared_dir(spark: SparkSession) -> str:
    """The folder for tables that several jobs read: the checkpoint folder.

    A local session, whose tasks all run on one machine, may do without and uses its warehouse folder.
    """
    base = checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def materialize(df: DataFrame, together: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from the written copy.

    One job computes and writes the frame (``Dataset.checkpoint`` would compute it twice unless
    cached), and later reads are columnar and pruned.  Rows equal in ``together`` are kept in one bucket, so
    that later groupings by that column, alone or among others, need no shuffle.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/margincraft-tables/{uuid.uuid4().hex}"
    if together is None:
        df.write.mode("error").parquet(path, compression="zstd")
        return spark.read.parquet(path)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"margincraft_{uuid.uuid4().hex}"
    # only a named table tells its readers about buckets; the frame keeps them when the name is given up
    bucketed = df.repartition(buckets, together).write.bucketBy(buckets, together)
    bucketed.saveAsTable(name, format="parquet", path=path, compression="zstd")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files of a table with a path of its own stay
    return table
