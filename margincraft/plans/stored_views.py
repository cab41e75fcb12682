"""The metric and mart views, stored so that any session can query them and sees every reload.

A view's definition is a small file: its name, its report and the warehouse it reads.  A session that opens
the definitions binds them to the newest committed warehouse, and again whenever a newer one appears, so
nobody has to publish the views after a reload.  No catalog or database is needed, only the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from margincraft.plans import jobs
from margincraft.sources import storage

_DEFINITION = "view_name string, report string, warehouse string"


def store_views(spark: SparkSession, folder: str, warehouse: str) -> None:
    """Define the thirteen views over the warehouse under ``warehouse``, replacing earlier definitions in ``folder``."""
    rows = [(view, report, warehouse) for view, report in jobs.VIEW_NAMES.items()]
    definitions = f"{folder}/{storage.new_snapshot_name('views')}"
    spark.createDataFrame(rows, _DEFINITION).coalesce(1).write.json(definitions)
    storage.commit(spark, definitions)


class StoredViews:
    """The views defined in ``folder``, for one session."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        definitions = storage.current_snapshot(spark, folder, prefix="views")
        if definitions is None:
            raise FileNotFoundError(f"no stored views under {folder}")
        self.definitions = spark.read.schema(_DEFINITION).json(definitions).collect()
        self._bound: dict[str, str | None] = {}

    def refresh(self) -> None:
        """Bind the views to the newest warehouse, if there is a newer one."""
        for warehouse in {d["warehouse"] for d in self.definitions}:
            newest = storage.current_snapshot(self.spark, warehouse)
            if self._bound.get(warehouse) != newest:
                frames = jobs.mart_frames(jobs.open_warehouse(self.spark, warehouse))
                for d in self.definitions:
                    if d["warehouse"] == warehouse:
                        frames[d["report"]].createOrReplaceTempView(d["view_name"])
                self._bound[warehouse] = newest

    def table(self, view: str) -> DataFrame:
        """The rows of a view over the newest warehouse."""
        self.refresh()
        return self.spark.table(view)

    def sql(self, query: str) -> DataFrame:
        """The result of a query over the views and the newest warehouse."""
        self.refresh()
        return self.spark.sql(query)
