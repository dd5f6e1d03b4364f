"""Zone graphs built from trips: weighted PageRank, connected components and fastest routes.

Edges are aggregated from the trip table first, so the iterations run over
(zones x zones) rows at most, whatever the trip volume. Every iteration is a
join and an aggregation; lineage is cut with reliable checkpoints on the
cluster's checkpoint directory, so a lost executor recomputes at most a few
iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.workspace import broadcast_if_small, checkpoint_root, new_work_dir

CHECKPOINT_EVERY = 10


def zone_nodes(trips: DataFrame) -> DataFrame:
    """Every non-null zone id seen as a pickup or dropoff, as ``node``."""
    ids = trips.select(F.explode(F.array("PULocationID", "DOLocationID")).alias("node"))
    return ids.where(F.col("node").isNotNull()).distinct()


def trip_edges(trips: DataFrame) -> DataFrame:
    """Directed edges pickup -> dropoff weighted by trip count (self loops kept)."""
    both = trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return both.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def zone_pagerank(trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_iterations: int = 1000) -> DataFrame:
    """Weighted PageRank of zones: ``zone_id, pagerank``; ranks sum to 1.

    A node passes rank to its successors in proportion to edge weight; nodes
    without out-edges spread theirs evenly; teleport is uniform. Iterates
    until the L1 change of the rank vector is below ``tolerance``.

    Because dangling rank is spread with the same uniform vector as the
    teleport, the ranks equal the normalized solution of the iteration in
    which dangling rank is simply dropped. That iteration needs no global sum
    per step, so ``CHECKPOINT_EVERY`` steps are planned as one job, then
    checkpointed; only the convergence test returns two numbers to the driver.
    """
    spark = trips.sparkSession
    checkpoint_root(spark)
    edges = trip_edges(trips)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = edges.join(out_weight, "src").select(
        F.col("src").alias("node"), "dst", (F.col("w") / F.col("out_w")).alias("p")
    )
    transitions = transitions.checkpoint(eager=True)
    nodes = zone_nodes(trips).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "zone_id int, pagerank double")
    teleport = (1.0 - damping) / n

    def step(ranks: DataFrame) -> DataFrame:
        contrib = (
            ranks.join(transitions, "node")
            .groupBy("dst")
            .agg(F.sum(F.col("r") * F.col("p")).alias("c"))
            .select(F.col("dst").alias("node"), "c")
        )
        return nodes.join(contrib, "node", "left").select(
            "node", (F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("r")
        )

    ranks = nodes.withColumn("r", F.lit(1.0 / n)).checkpoint(eager=True)
    done = 0
    while done < max_iterations:
        block = min(CHECKPOINT_EVERY, max_iterations - done)
        for _ in range(block - 1):
            ranks = step(ranks)
        previous = ranks.checkpoint(eager=True)
        ranks = step(previous).checkpoint(eager=True)
        done += block
        paired = ranks.join(previous.withColumnRenamed("r", "old"), "node")
        totals = paired.agg(F.sum("r").alias("total"), F.sum("old").alias("old_total")).first()
        change = paired.agg(
            F.sum(F.abs(F.col("r") / F.lit(totals["total"]) - F.col("old") / F.lit(totals["old_total"]))).alias("d")
        ).first()["d"]
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iterations} iterations")
    total = ranks.agg(F.sum("r")).first()[0]
    return ranks.select(F.col("node").cast("int").alias("zone_id"), (F.col("r") / F.lit(total)).alias("pagerank"))


def zone_components(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Connected components of zones linked by at least ``min_trips`` trips.

    Trips between two different zones count in both directions together.
    Each zone is labelled with the smallest id of its component by repeated
    min-label propagation; isolated zones are their own component.
    """
    spark = trips.sparkSession
    checkpoint_root(spark)
    pairs = trips.where(
        F.col("PULocationID").isNotNull()
        & F.col("DOLocationID").isNotNull()
        & (F.col("PULocationID") != F.col("DOLocationID"))
    ).select(
        F.least("PULocationID", "DOLocationID").alias("a"), F.greatest("PULocationID", "DOLocationID").alias("b")
    )
    links = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_trips)
    both_ways = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    both_ways = both_ways.checkpoint(eager=True)
    labels = zone_nodes(trips).select("node", F.col("node").alias("comp")).checkpoint(eager=True)
    while True:
        offers = (
            labels.join(both_ways, labels["node"] == both_ways["src"])
            .groupBy("dst")
            .agg(F.min("comp").alias("offer"))
        )
        updated = labels.join(offers, labels["node"] == offers["dst"], "left").select(
            "node",
            F.least(F.col("comp"), F.coalesce(F.col("offer"), F.col("comp"))).alias("comp"),
            F.col("comp").alias("_old"),
        )
        # Each step uses the labels twice: without a checkpoint the plan would double every time.
        updated = updated.checkpoint(eager=True)
        changed = updated.where(F.col("comp") != F.col("_old")).count()
        labels = updated.drop("_old")
        if changed == 0:
            break
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "comp").select(
        F.col("node").cast("int").alias("zone_id"), F.col("comp").cast("int").alias("component"), "size"
    )


# Reference SQL (DuckDB): reachability over links of at least five trips, each
# zone labelled with the smallest zone it reaches.
ZONE_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT PULocationID AS node FROM trip_records WHERE PULocationID IS NOT NULL
  UNION SELECT DOLocationID FROM trip_records WHERE DOLocationID IS NOT NULL
), links AS (
  SELECT least(PULocationID, DOLocationID) AS a, greatest(PULocationID, DOLocationID) AS b
  FROM trip_records
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND PULocationID <> DOLocationID
  GROUP BY 1, 2 HAVING count(*) >= 5
), edges AS (
  SELECT a AS src, b AS dst FROM links UNION ALL SELECT b, a FROM links
), reach(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node
), labelled AS (
  SELECT node, min(label) AS component FROM reach GROUP BY node
)
SELECT node AS zone_id, component, count(*) OVER (PARTITION BY component) AS size FROM labelled
"""


def zone_fastest_routes(trips: DataFrame) -> DataFrame:
    """The fastest way between any two different zones, over links timed by their median trip.

    A link leads from a pickup zone to another dropoff zone; only trips with a
    positive ``trip_time`` count. Gives ``from_zone, to_zone, seconds``,
    ``direct_seconds`` (null without a link) and ``route``, the zones passed
    with both ends, for every pair that some chain of links joins. Of equally
    fast routes one is given.

    Each step extends the routes that the last step found or shortened by one
    link, so the steps are as many as the longest fastest route has links, and
    none holds more than zones x links rows, whatever the number of trips.
    """
    spark, folder = trips.sparkSession, new_work_dir(trips.sparkSession, "routes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    ridden = trips.where((F.col("PULocationID") != F.col("DOLocationID")) & (F.col("trip_time") > 0))
    links = ridden.groupBy(F.col("PULocationID").alias("link_from"), F.col("DOLocationID").alias("link_to")).agg(
        F.median("trip_time").alias("link_seconds")
    )
    links = stored(links, "links")
    next_links = broadcast_if_small(links)
    routes = newest = links.select(
        F.col("link_from").alias("from_zone"),
        F.col("link_to").alias("to_zone"),
        F.col("link_seconds").alias("seconds"),
        F.array("link_from", "link_to").alias("route"),
    )
    pair, step = ["from_zone", "to_zone"], 0
    while not newest.isEmpty():
        step += 1
        total = F.col("seconds") + F.col("link_seconds")
        # Only numbers are aggregated; the routes themselves are joined to the few winners.
        longer = (
            newest.drop("route")
            .join(next_links, (F.col("to_zone") == F.col("link_from")) & (F.col("from_zone") != F.col("link_to")))
            .groupBy("from_zone", "link_to")
            .agg(F.min(total).alias("seconds"), F.min_by("to_zone", total).alias("via"))
            .withColumnRenamed("link_to", "to_zone")
        )
        known = routes.select(*pair, F.col("seconds").alias("known_seconds"))
        shorter = longer.join(known, pair, "left").where(F.col("known_seconds").isNull() | (F.col("seconds") < F.col("known_seconds")))
        begun = newest.select("from_zone", F.col("to_zone").alias("via"), F.col("route").alias("begun"))
        extended = shorter.join(begun, ["from_zone", "via"]).select(*pair, "seconds", F.concat("begun", F.array("to_zone")).alias("route"))
        newest = stored(extended, f"newest-{step}")
        routes = stored(routes.join(newest, pair, "left_anti").unionByName(newest), f"routes-{step}")
    direct = links.select(F.col("link_from").alias("from_zone"), F.col("link_to").alias("to_zone"), F.col("link_seconds").alias("direct_seconds"))
    return routes.join(direct, pair, "left").select(*pair, "seconds", "direct_seconds", "route")
