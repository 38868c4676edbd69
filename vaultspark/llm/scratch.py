"""Intermediate tables in the session's shared folder, which cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultspark.session import new_workspace


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written once as Parquet under the shared folder and read back.

    A lost executor costs only the tasks it was running: later stages read the files.
    """
    path = new_workspace(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
