"""Command line: ``python -m ridelake {ingest,import,refresh,replay,compact} --config settings.yaml``.

* ``ingest``: stream the trip topics into the stored table; ``--once`` drains
  what is available and stops, otherwise a micro-batch runs every 60 seconds.
* ``import``: append trips of another layout (``--source``) to the backfill table.
* ``refresh``: recompute and publish the six metric tables from the stored
  table and the two lookups (``--mode overwrite`` or ``append``).
* ``replay``: publish ``--n`` trips of a Parquet file to the first topic.
* ``compact``: copy the stored trip table to ``--target`` in files of about
  ``--rows-per-file`` rows (the source is left as it is).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from ridelake.functions.calendar import add_calendar_columns
from ridelake.operators.reshape import take
from ridelake.plans.publish_jobs import import_legacy_trips, publish_trips, refresh_metrics
from ridelake.schema import TRIP_SCHEMA, conform
from ridelake.settings import load_settings
from ridelake.sources.tables import merge_trip_files, read_lookup, read_stored_trips, rewrite_trip_table
from ridelake.streaming.ingest import start_configured_ingest

log = logging.getLogger("ridelake")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=("ingest", "import", "refresh", "replay", "compact"))
    parser.add_argument("--config", required=True)
    parser.add_argument("--once", action="store_true", help="ingest: drain available messages, then stop")
    parser.add_argument("--mode", default="overwrite", choices=("overwrite", "append"), help="refresh: table write mode")
    parser.add_argument("--source", help="import, replay: Parquet trips to import or replay")
    parser.add_argument("--n", type=int, default=20, help="replay: number of trips")
    parser.add_argument("--target", help="compact: folder for a compacted copy; without it the table's own files are merged")
    parser.add_argument("--rows-per-file", type=int, default=5_000_000, help="compact: rows per written file")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s", level=logging.INFO)
    settings = load_settings(args.config)
    spark = SparkSession.builder.appName(f"ridelake-{args.job}").getOrCreate()
    if args.job == "ingest":
        queries = start_configured_ingest(spark, settings, args.once)
        # If one of them fails, awaiting any of them raises its error at once.
        while any(query.isActive for query in queries):
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
        for query in queries:
            query.awaitTermination()
    elif args.job == "import":
        if not args.source or not settings.backfill_table:
            parser.error("import needs --source and a backfill_table setting")
        import_legacy_trips(spark.read.parquet(args.source), settings.path(settings.backfill_table))
    elif args.job == "refresh":
        trips = add_calendar_columns(read_stored_trips(spark, *settings.trip_tables()))
        zones = read_lookup(spark, settings.path(settings.zones_table))
        licenses = read_lookup(spark, settings.path(settings.licences_table))
        for row in refresh_metrics(spark, trips, zones, licenses, settings.metrics_target(), args.mode).collect():
            log.info("published %s: %d rows", row.table_name, row.row_count)
    elif args.job == "compact":
        if args.target:
            files = rewrite_trip_table(spark, settings.path(settings.output_table), args.target, args.rows_per_file)
            log.info("compacted copy written to %s in at most %d files", args.target, files)
        else:
            for row in merge_trip_files(spark, settings.path(settings.output_table)).collect():
                log.info("%s: %d files merged into %d", row.hvfhs_license_num, row.files_before, row.files_after)
    else:
        if not args.source:
            parser.error("replay needs --source")
        trips = take(conform(spark.read.parquet(args.source), TRIP_SCHEMA), args.n)
        publish_trips(trips, settings.topic_source(), settings.topics[0])
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
