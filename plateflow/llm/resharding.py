"""Moving rows between shards with the fewest bytes moved.

From the sizes of the old shards and the capacities of the new ones, a minimum-cost flow decides how many bytes each
old shard keeps and how many go where. The flow is carried out in runs of consecutive rows, so that only shards that
gain or lose rows have to be rewritten.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows whose prefix sums one window task holds; sums over blocks carry them on.
BLOCK_ROWS = 4096


def min_cost_flow(edges: list[tuple[str, str, int, int]], source: str, sink: str) -> dict[tuple[str, str], int]:
    """The cheapest maximum flow over ``edges`` (from, to, capacity, cost), by successive shortest paths."""
    graph: dict[str, list[int]] = defaultdict(list)
    to, left, cost = [], [], []
    for a, b, capacity, price in edges:
        for start, end, room, value in ((a, b, capacity, price), (b, a, 0, -price)):
            graph[start].append(len(to))
            to.append(end), left.append(room), cost.append(value)
    potential: dict[str, int] = defaultdict(int)
    while True:
        distance, came, queue = {source: 0}, {}, [(0, source)]
        while queue:
            far, node = heapq.heappop(queue)
            if far > distance[node]:
                continue
            for e in graph[node]:
                reach = far + cost[e] + potential[node] - potential[to[e]]
                if left[e] and reach < distance.get(to[e], reach + 1):
                    distance[to[e]], came[to[e]] = reach, e
                    heapq.heappush(queue, (reach, to[e]))
        if sink not in distance:
            return {(a, b): left[2 * i + 1] for i, (a, b, _, _) in enumerate(edges)}
        farthest = max(distance.values())
        for node in list(graph):
            potential[node] += distance.get(node, farthest)
        path, node = [], sink
        while node != source:
            path.append(came[node])
            node = to[came[node] ^ 1]
        amount = min(left[e] for e in path)
        for e in path:
            left[e] -= amount
            left[e ^ 1] += amount


def plan_transfers(sizes: dict[int, int], capacities: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """Runs (old shard, first byte, end byte, new shard) that cover every old shard and fill ``capacities``.

    Bytes that stay in their shard cost nothing, all others one each. Old shards that are not among the new ones
    give away all they hold.
    """
    total = sum(sizes.values())
    if total != sum(capacities.values()):
        raise ValueError("the capacities must add up to the bytes that the shards hold")
    retired = sum(size for shard, size in sizes.items() if shard not in capacities)
    edges = [("source", "retired", retired, 0), ("retired", "moving", retired, 1)]
    for shard, capacity in capacities.items():
        size = sizes.get(shard, 0)
        edges += [
            ("source", f"old {shard}", size, 0), (f"old {shard}", f"new {shard}", size, 0),
            (f"old {shard}", "moving", size, 1), ("moving", f"new {shard}", total, 0),
            (f"new {shard}", "sink", capacity, 0),
        ]
    flow = min_cost_flow(edges, "source", "sink")
    wanted = [[shard, flow["moving", f"new {shard}"]] for shard in sorted(capacities)]
    runs = []
    for shard in sorted(sizes):
        at = flow.get((f"old {shard}", f"new {shard}"), 0)
        if at:
            runs.append((shard, 0, at, shard))
        while at < sizes[shard]:
            while not wanted[0][1]:
                wanted.pop(0)
            amount = min(wanted[0][1], sizes[shard] - at)
            runs.append((shard, at, at + amount, wanted[0][0]))
            wanted[0][1] -= amount
            at += amount
    return runs


def even_capacities(total: int, shards: int) -> dict[int, int]:
    """``total`` bytes over ``shards`` shards, at most one byte apart."""
    return {i: total // shards + (i < total % shards) for i in range(shards)}


def reshard(rows: DataFrame, shards: int, old: str, position: str, size: str) -> DataFrame:
    """``rows`` with their new ``shard`` (0 to ``shards`` - 1), ``slot`` (gapless from 0 in each) and ``moved``.

    ``old`` is the integer shard a row lies in now, ``position`` its unique place there and ``size`` its bytes (1
    or more); none may be null. A row goes where its middle byte goes, so a shard misses its capacity by less than
    its largest row. ``rows`` is read four times: pass a written table, or few columns. Only the old shards' sizes,
    the flow and its runs (one per old shard and two per new one) pass through the driver. An empty table stays
    empty. Existing columns of the three names are replaced.
    """
    spark = rows.sparkSession
    kept = rows.drop("shard", "slot", "moved")
    rows = kept.select(
        F.struct("*").alias("row"), F.col(old).cast("long").alias("old"), F.col(position).cast("long").alias("position"),
        F.col(size).cast("long").alias("size"), F.floor(F.col(position) / BLOCK_ROWS).alias("block"),
    )
    sizes = {r.old: r.bytes for r in rows.groupBy("old").agg(F.sum("size").alias("bytes")).collect()}
    runs = plan_transfers(sizes, even_capacities(sum(sizes.values()), shards))
    runs = spark.createDataFrame(
        [(i, *run) for i, run in enumerate(runs)], "run int, old long, first_byte long, end_byte long, shard int"
    )

    before = Window.partitionBy("old").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("old", "block").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).select(
        "old", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("old", "block").orderBy("position")
    placed = (
        rows.withColumns({"bytes_to": F.sum("size").over(inside), "rows_to": F.row_number().over(inside)})
        .join(blocks, ["old", "block"])
        .withColumn("middle", F.col("bytes_before") + F.col("bytes_to") - F.ceil(F.col("size") / 2))
        .withColumn("rank", F.col("rows_before") + F.col("rows_to"))
        .join(runs, "old")
        .where((F.col("middle") >= F.col("first_byte")) & (F.col("middle") < F.col("end_byte")))
    )
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("run", "shard").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("rows")).select(
        "run", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("rank_to_slot")
    )
    return placed.join(starts, "run").select(
        "row.*", "shard", (F.col("rank") + F.col("rank_to_slot")).alias("slot"), (F.col("shard") != F.col("old")).alias("moved")
    )


def row_runs(resharded: DataFrame, old: str, position: str) -> DataFrame:
    """The runs of rows that go to the same shard: ``old``, ``first`` and ``last`` position, ``shard`` and ``first_slot``.

    Positions must be gapless. With the few runs, wide rows find their shard and slot without being shuffled.
    """
    runs = resharded.groupBy(F.col(old).cast("int").alias("old"), "shard").agg(
        F.min(position).cast("long").alias("first"), F.max(position).cast("long").alias("last"), F.min("slot").alias("first_slot")
    )
    return resharded.sparkSession.createDataFrame(runs.collect(), "old int, shard int, first long, last long, first_slot long")


def rewrite_affected(resharded: DataFrame, old: str, folder: str, files_per_shard: int = 1) -> DataFrame:
    """Write the shards that gain or lose rows to ``folder`` (``shard=N``) and return the names of those shards.

    Shards that keep all their rows and gain none are left where they are. ``folder`` must not exist yet.
    """
    moves = resharded.where("moved")
    affected = moves.select("shard").union(moves.select(F.col(old).cast("int"))).distinct()
    shards = affected.count()
    rewritten = resharded.join(F.broadcast(affected), "shard", "left_semi")
    salt = F.pmod(F.xxhash64("slot"), F.lit(files_per_shard))
    # Twice as many tasks as files, since some of the hashed pairs meet in one task.
    rewritten.repartition(max(1, 2 * shards * files_per_shard), "shard", salt).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return affected
