"""Job settings read from a YAML file.

Keys: ``kafka_brokers`` (list) or ``topic_folder`` (a folder of Parquet broker
records, optionally narrowed to file names matching ``topic_files``),
``topics`` (list), ``root`` (storage root), ``checkpoint_location``,
``output_table`` (stored trip table under ``root``), ``licences_table`` and
``zones_table`` (lookup CSVs under ``root``), ``backfill_table`` (batch
imports, kept apart from the streamed table), ``quarantine_table`` (when set,
the ingest stores only decodable messages and quarantines the rest there),
``partition_key``, ``schema``
(``[{field_name, type}]``), and for publishing either ``db_url`` (a complete
JDBC URL) with ``db_user`` and ``db_password_env`` (the name of the
environment variable holding the password), or ``metrics_folder``.

The file is parsed with ``yaml.safe_load``; secrets never appear in it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from ridelake.schema import PARTITION_KEY, TRIP_SCHEMA, schema_from_config
from ridelake.sources.database import FolderTarget, JdbcTarget
from ridelake.sources.topics import TopicSource

DEFAULT_PASSWORD_ENV = "METRICS_DB_PASSWORD"


@dataclass(frozen=True)
class Settings:
    root: str
    topics: tuple[str, ...]
    checkpoint_location: str
    output_table: str = "trips_data.parquet"
    licences_table: str = "licenses.csv"
    zones_table: str = "zones.csv"
    backfill_table: str | None = None
    quarantine_table: str | None = None
    partition_key: str = PARTITION_KEY
    kafka_brokers: tuple[str, ...] = ()
    topic_folder: str | None = None
    topic_files: str | None = None
    schema: StructType = field(default=TRIP_SCHEMA)
    db_url: str | None = None
    db_user: str | None = None
    db_password_env: str = DEFAULT_PASSWORD_ENV
    metrics_folder: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def trip_tables(self) -> list[str]:
        """Paths of the stored trip tables: the streamed one, then the backfill."""
        tables = [self.path(self.output_table)]
        if self.backfill_table:
            tables.append(self.path(self.backfill_table))
        return tables

    def topic_source(self) -> TopicSource:
        if self.kafka_brokers:
            return TopicSource(brokers=tuple(self.kafka_brokers))
        if self.topic_folder:
            return TopicSource(path=self.topic_folder, files=self.topic_files)
        raise ValueError("settings need kafka_brokers or topic_folder")

    def metrics_target(self) -> JdbcTarget | FolderTarget:
        if self.db_url:
            return JdbcTarget(url=self.db_url, user=self.db_user, password_env=self.db_password_env)
        if self.metrics_folder:
            return FolderTarget(self.metrics_folder)
        raise ValueError("settings need db_url or metrics_folder")


def load_settings(path: str) -> Settings:
    """Read settings from a YAML file (safe loader)."""
    import yaml

    with open(path, encoding="utf-8") as handle:
        return parse_settings(yaml.safe_load(handle) or {})


def parse_settings(raw: dict) -> Settings:
    """Settings from the mapping that a settings file holds; an unknown key or type name is an error."""
    known = set(Settings.__dataclass_fields__)
    unknown = sorted(set(raw) - known - {"input_table"})
    if unknown:
        raise ValueError(f"unknown settings: {unknown}")
    values = {k: v for k, v in raw.items() if k in known}
    if "schema" in values:
        values["schema"] = schema_from_config(values["schema"])
    for key in ("topics", "kafka_brokers"):
        if key in values:
            values[key] = tuple(values[key])
    return Settings(**values)
