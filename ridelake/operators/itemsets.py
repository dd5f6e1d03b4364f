"""Zones that are often served together, found level by level.

A set of zones can only be frequent if every smaller set in it is, so each
level extends the frequent sets of the level before. Tasks count with matrix
products over batches of base hours and send on one number per set; no pairs
or triples of a base hour's zones are written out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.calendar import floor_wall_clock
from ridelake.workspace import broadcast_if_small, new_work_dir

NAMES = ("zone_a", "zone_b", "zone_c")
SETS_AT_ONCE = 256  # sets whose extensions are counted in one matrix product
CELLS = 10_000_000  # numbers that a task holds in one matrix


def count_extensions(zones: list[int], sets: list[tuple[int, ...]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function counting each of ``sets`` together with every zone of ``zones`` above its last.

    ``zones`` are in ascending order, and so is each set. Input rows hold the
    array ``zones`` of one base hour. Counts are partial sums of one task.
    """
    known, places = np.array(zones), np.searchsorted(zones, np.array(sets))
    hours_at_once = max(CELLS // max(len(zones), SETS_AT_ONCE * places.shape[1]), 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(sets), len(zones)), np.int64)
        for lists in (b["zones"].iloc[i : i + hours_at_once] for b in batches for i in range(0, len(b), hours_at_once)):
            served = np.concatenate([np.empty(0, np.int64), *lists]).astype(np.int64)
            rows = np.repeat(np.arange(len(lists)), lists.map(len))
            columns = np.minimum(np.searchsorted(known, served), len(zones) - 1)
            frequent = known[columns] == served
            present = np.zeros((len(lists), len(zones)), np.float32)
            present[rows[frequent], columns[frequent]] = 1
            for start in range(0, len(sets), SETS_AT_ONCE):
                together = present[:, places[start : start + SETS_AT_ONCE]].min(axis=2)
                counts[start : start + SETS_AT_ONCE] += (together.T @ present).astype(np.int64)
        # Sent on in portions: as rows, the counts take many times the memory of the matrix.
        for start in range(0, len(sets), SETS_AT_ONCE):
            own, some = places[start : start + SETS_AT_ONCE], counts[start : start + SETS_AT_ONCE]
            of, added = np.nonzero(some * (np.arange(len(zones)) > own[:, -1:]))
            members = known[np.column_stack([own[of], added])]
            yield pd.DataFrame({"zones": list(members), "base_hours": some[of, added]})

    return count


def zones_served_together(trips: DataFrame, share: float = 0.005) -> DataFrame:
    """Sets of one to three pickup zones that one base serves within the same hour in at least ``share`` of all base hours.

    A base hour is a base and a clock hour with a pickup in a known zone. Gives
    the zones in ascending order (null beyond the set's size), ``base_hours``
    that serve them all, and ``lift``: how many times as often that is as if
    the zones were served independently.

    The driver holds the frequent zones and pairs. A zone is frequent only with
    its share of all base hours, so there are at most 1 / ``share`` times as
    many as a base hour serves on average.
    """
    spark, folder = trips.sparkSession, new_work_dir(trips.sparkSession, "itemsets")
    known = trips.dropna(subset=["dispatching_base_num", "pickup_datetime", "PULocationID"])
    hour = floor_wall_clock("pickup_datetime", 3600).alias("hour")
    served = known.groupBy("dispatching_base_num", hour).agg(F.collect_set("PULocationID").alias("zones"))
    served.select("zones").write.parquet(f"{folder}/served")
    served = spark.read.parquet(f"{folder}/served")
    total = served.count()

    frequent = F.col("base_hours") >= math.ceil(Decimal(str(share)) * total)
    singles = served.select(F.explode("zones").alias("zone")).groupBy("zone").agg(F.count("*").alias("base_hours")).where(frequent)
    singles.select(F.array("zone").alias("zones"), "base_hours").write.parquet(f"{folder}/size=1")
    sets = sorted((r.zone,) for r in singles.select("zone").collect())
    zones = [zone for (zone,) in sets]
    for size in range(2, len(NAMES) + 1):
        if not sets:
            break
        at_once = max(CELLS // len(zones), 1)
        for start in range(0, len(sets), at_once):
            partial = served.mapInPandas(count_extensions(zones, sets[start : start + at_once]), "zones array<int>, base_hours long")
            counted = partial.groupBy("zones").agg(F.sum("base_hours").alias("base_hours")).where(frequent)
            counted.write.mode("append").parquet(f"{folder}/size={size}")
        if size < len(NAMES):
            sets = sorted(tuple(r.zones) for r in spark.read.parquet(f"{folder}/size={size}").select("zones").collect())

    found = spark.read.schema("zones array<int>, base_hours long").parquet(f"{folder}/size=*")
    result = found.select(*(F.get("zones", i).alias(name) for i, name in enumerate(NAMES)), "base_hours")
    alone = spark.read.parquet(f"{folder}/size=1").select(F.col("zones")[0].alias("zone"), (F.col("base_hours") / total).alias("alone"))
    alone, by_chance = broadcast_if_small(alone), F.lit(1.0)
    for name in NAMES:
        result = result.join(alone.select(F.col("zone").alias(name), F.col("alone").alias(f"{name}_alone")), name, "left")
        by_chance = by_chance * F.coalesce(f"{name}_alone", F.lit(1.0))
    return result.select(*NAMES, "base_hours", (F.col("base_hours") / total / by_chance).alias("lift"))


# Reference SQL (DuckDB): all sets of up to three zones by joining each base hour with itself.
ZONES_SERVED_TOGETHER_SQL = """
WITH served AS (
  SELECT DISTINCT dispatching_base_num AS base, date_trunc('hour', pickup_datetime) AS hour, PULocationID AS zone
  FROM trip_records
  WHERE dispatching_base_num IS NOT NULL AND pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
), total AS (SELECT count(*) AS n FROM (SELECT DISTINCT base, hour FROM served)
), alone AS (SELECT zone, count(*) / (SELECT n FROM total) AS share FROM served GROUP BY zone
), sets AS (
  SELECT zone AS a, NULL AS b, NULL AS c, count(*) AS base_hours FROM served GROUP BY zone
  UNION ALL
  SELECT x.zone, y.zone, NULL, count(*) FROM served x JOIN served y USING (base, hour) WHERE x.zone < y.zone GROUP BY 1, 2
  UNION ALL
  SELECT x.zone, y.zone, z.zone, count(*) FROM served x JOIN served y USING (base, hour) JOIN served z USING (base, hour)
  WHERE x.zone < y.zone AND y.zone < z.zone GROUP BY 1, 2, 3
)
SELECT a AS zone_a, b AS zone_b, c AS zone_c, base_hours,
       base_hours / n / (sa.share * coalesce(sb.share, 1) * coalesce(sc.share, 1)) AS lift
FROM sets CROSS JOIN total JOIN alone sa ON sa.zone = a LEFT JOIN alone sb ON sb.zone = b LEFT JOIN alone sc ON sc.zone = c
WHERE 200 * base_hours >= n
"""
