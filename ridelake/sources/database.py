"""Publishing result tables: a JDBC database, or a folder of Parquet tables.

``JdbcTarget`` writes through Spark's JDBC data source, one connection per
partition. The password is read from an environment variable named in the
configuration, never passed on a command line and never logged; ``repr`` of a
target hides it. Overwrite empties an existing table and keeps its definition
(``truncate``); append adds rows.

``FolderTarget`` keeps each table as Parquet under ``<root>/<schema>/<table>``
on shared storage; it serves runs without a database server.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

MODES = ("overwrite", "append")


@dataclass(frozen=True)
class JdbcTarget:
    """A database reached by a complete JDBC URL, e.g. ``jdbc:postgresql://host:5432/db``."""

    url: str
    user: str | None = None
    password_env: str | None = None
    driver: str | None = None
    schema: str = "public"
    options: dict[str, str] = field(default_factory=dict)

    def __repr__(self) -> str:
        return f"JdbcTarget(url={self.url!r}, user={self.user!r}, schema={self.schema!r})"

    def properties(self) -> dict[str, str]:
        props = dict(self.options)
        if self.user:
            props["user"] = self.user
        if self.password_env:
            secret = os.environ.get(self.password_env)
            if secret is None:
                raise KeyError(f"environment variable {self.password_env} holding the database password is not set")
            props["password"] = secret
        if self.driver:
            props["driver"] = self.driver
        return props


@dataclass(frozen=True)
class FolderTarget:
    """Tables as Parquet folders under ``root`` (shared storage on a cluster)."""

    root: str
    schema: str = "public"

    def table_path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.schema}/{table}"


def publish_table(df: DataFrame, table: str, target: JdbcTarget | FolderTarget, mode: str = "overwrite") -> None:
    """Write ``df`` as ``<schema>.<table>``, creating it if absent.

    ``overwrite`` replaces the contents (for JDBC by truncating, so the table
    definition stays); ``append`` adds the rows again.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    if isinstance(target, JdbcTarget):
        writer = df.write.format("jdbc").option("url", target.url).option("dbtable", f"{target.schema}.{table}")
        for key, value in target.properties().items():
            writer = writer.option(key, value)
        writer.option("truncate", "true").mode(mode).save()
        return
    df.write.mode(mode).parquet(target.table_path(table))


def read_table(spark: SparkSession, table: str, target: JdbcTarget | FolderTarget) -> DataFrame:
    """Read ``<schema>.<table>`` back, whole."""
    if isinstance(target, JdbcTarget):
        reader = spark.read.format("jdbc").option("url", target.url).option("dbtable", f"{target.schema}.{table}")
        for key, value in target.properties().items():
            reader = reader.option(key, value)
        return reader.load()
    return spark.read.parquet(target.table_path(table))
