"""Graph analytics over the transfer graph: accounts are nodes, transfers edges.

All algorithms are iterative DataFrame jobs: each round is a join of the
current state with the edge table plus an aggregate, and the state is
checkpointed to the shared checkpoint folder every few rounds so the lineage
stays short and a lost executor only recomputes one round.  Edge tables are
distinct (u, v) pairs, pre-aggregated before any join, so a hub account's
repeated transfers collapse to one edge per counterparty; a hub that remains
skewed is split by adaptive skew-join handling.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.keys import packed, unpacked
from ledgerflow.session import BRIEF_SHUFFLES, session_settings

# Rounds between reliable checkpoints of iterative state.
CHECKPOINT_EVERY = 4
# Out-edges of one account that a task takes in one piece (about).
LINKS_PER_PART = 100_000


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    """Checkpoint iterative state every few rounds; persist otherwise."""
    if round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.persist()


# What a job of many rounds needs: plans that pass their partitioning on, which adaptive ones do not,
# and shuffle files that go with their round instead of adding up until the driver collects garbage.
ROUND_SETTINGS = {"spark.sql.adaptive.enabled": "false", **BRIEF_SHUFFLES}


def _fixed_plans(spark: SparkSession):
    """Run what is inside with ``ROUND_SETTINGS``."""
    return session_settings(spark, ROUND_SETTINGS)


def _dealt(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """``df`` checkpointed in ``parts`` sorted partitions by ``keys``, so that joins on them neither
    shuffle nor sort it again."""
    with _fixed_plans(df.sparkSession):
        return df.repartition(parts, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)


# ----------------------------------------------------------- components ---


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected connected components by minimum-label propagation.

    ``edges`` has columns (src, dst), no NULLs.  Each round gives every node
    the smallest label among itself and its neighbours, then jumps each node
    to its label's label, which roughly halves path lengths per round.
    Returns (node, component) where component is the smallest node id
    (binary string order) in the node's component.
    """
    ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = edges.select(F.inline(ways)).distinct().checkpoint(eager=True)
    labels = both.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.first("src")).alias("label"))
    labels = labels.checkpoint(eager=True)
    for round_no in count(1):
        spread = (both.join(labels.withColumnRenamed("node", "dst"), "dst")
                  .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("nbr")))
        merged = (labels.join(spread, "node", "left")
                  .select("node", F.least("label", F.coalesce("nbr", "label")).alias("label")))
        jumped = (merged.alias("a")
                  .join(merged.alias("b"), F.col("a.label") == F.col("b.node"), "left")
                  .select(F.col("a.node").alias("node"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                          .alias("label")))
        jumped = _cut(jumped, round_no)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels.unpersist()
        labels = jumped
        if not changed:
            break
    return labels.select("node", F.col("label").alias("component"))


def laundering_components(fact: DataFrame) -> DataFrame:
    """Accounts linked by laundering transfers: component id (smallest key)
    and component size."""
    edges = (fact.filter(F.col("is_laundering") & F.col("from_account_sk").isNotNull()
                         & F.col("to_account_sk").isNotNull())
             .select(F.col("from_account_sk").alias("src"), F.col("to_account_sk").alias("dst"))
             .distinct())
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("bank_account_sk"), F.col("component").alias("component_id"),
        "component_size")


# --------------------------------------------------------------- cycles ---


def _trim_acyclic(edges: DataFrame) -> DataFrame:
    """Drop edges touching nodes without an in-edge or out-edge; such nodes
    cannot lie on a cycle.  Repeats until nothing changes."""
    current = edges.checkpoint(eager=True)
    size = current.count()
    while True:
        has_in = current.select(F.col("dst").alias("node")).distinct()
        has_out = current.select(F.col("src").alias("node")).distinct()
        trimmed = (current.join(has_in.withColumnRenamed("node", "src"), "src", "left_semi")
                   .join(has_out.withColumnRenamed("node", "dst"), "dst", "left_semi")
                   .select("src", "dst")).checkpoint(eager=True)
        new_size = trimmed.count()
        current = trimmed
        if new_size == size:
            break
        size = new_size
    return current


def _paths_from_smallest(edges: DataFrame, max_hops: int) -> list[DataFrame]:
    """Simple paths of 1 to ``max_hops`` edges whose first node is their
    smallest, one DataFrame ``(start, last, nodes)`` per number of edges."""
    step = edges.select(F.col("src").alias("x_src"), F.col("dst").alias("x_dst"))
    paths = [edges.filter(F.col("src") < F.col("dst")).select(
        F.col("src").alias("start"), F.col("dst").alias("last"), F.array("src", "dst").alias("nodes"))]
    while len(paths) < max_hops:
        longer = (paths[-1].join(step, F.col("last") == F.col("x_src"))
                  .filter((F.col("x_dst") > F.col("start")) & ~F.array_contains("nodes", F.col("x_dst")))
                  .select("start", F.col("x_dst").alias("last"), F.array_append("nodes", F.col("x_dst")).alias("nodes")))
        paths.append(longer.checkpoint(eager=True))
    return paths


def directed_cycles(edges: DataFrame, min_len: int = 2, max_len: int = 6) -> DataFrame:
    """Simple directed cycles of ``min_len`` to ``max_len`` distinct nodes.

    A cycle is the one way of joining two paths that leave its smallest node,
    one along the edges and one against them, and meet half way.  So no path
    is longer than half a cycle, which keeps their number low around hubs.
    Returns (accounts array, length), listed from the smallest node in edge
    direction.
    """
    e = _trim_acyclic(edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    along = _paths_from_smallest(e, (max_len + 1) // 2)
    against = _paths_from_smallest(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")), max_len // 2)
    inner = lambda nodes: F.slice(nodes, F.lit(2), F.size(nodes) - 2)
    out = None
    for length in range(min_len, max_len + 1):
        back = against[length // 2 - 1].withColumnRenamed("nodes", "back")
        found = (along[(length + 1) // 2 - 1].join(back, ["start", "last"])
                 .filter(~F.arrays_overlap(inner("nodes"), inner("back")))
                 .select(F.concat("nodes", F.reverse(inner("back"))).alias("accounts"), F.lit(length).alias("length")))
        out = found if out is None else out.unionByName(found)
    return out


def transfer_cycles(fact: DataFrame, max_len: int = 6) -> DataFrame:
    """Directed cycles of 2 to ``max_len`` accounts among laundering transfers."""
    edges = (fact.filter(F.col("is_laundering") & F.col("from_account_sk").isNotNull()
                         & F.col("to_account_sk").isNotNull())
             .select(F.col("from_account_sk").alias("src"), F.col("to_account_sk").alias("dst")))
    return directed_cycles(edges, 2, max_len).select(
        "accounts", F.col("length").cast("int").alias("length"))


# ----------------------------------------------------------------- taint ---


def reachable_within(seeds: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Breadth-first search: every node at directed distance 0..max_hops from
    any seed, with its shortest distance.  ``seeds`` has (node); ``edges``
    has (src, dst).

    Edges are dealt by source once and stored that way, so a hop shuffles only its nodes."""
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    e = _dealt(edges.select("src", "dst").where("src is not null"), parts, "src")
    visited = seeds.select("node").distinct().withColumn("hops", F.lit(0))
    visited = visited.checkpoint(eager=True)
    frontier = visited.select("node")
    for hop in range(1, max_hops + 1):
        nxt = (frontier.repartition(parts, "node").join(e, F.col("node") == F.col("src")).select(F.col("dst").alias("node"))
               .distinct().join(visited.select("node"), "node", "left_anti"))
        nxt = nxt.checkpoint(eager=True)
        visited = visited.unionByName(nxt.withColumn("hops", F.lit(hop))).checkpoint(eager=True)
        frontier = nxt
    return visited


def taint_propagation(fact: DataFrame, max_hops: int = 3) -> DataFrame:
    """Accounts money could reach within ``max_hops`` transfers from any
    account that sent a laundering transfer; hops is the shortest distance."""
    pairs = (fact.filter(F.col("from_account_sk").isNotNull())
             .groupBy(packed(F.col("from_account_sk")).alias("src"), packed(F.col("to_account_sk")).alias("dst"))
             .agg(F.max("is_laundering").alias("labelled")).checkpoint(eager=True))
    seeds = pairs.filter("labelled").select(F.col("src").alias("node"))
    edges = pairs.filter("dst is not null")
    return reachable_within(seeds, edges, max_hops).select(
        unpacked(F.col("node")).alias("bank_account_sk"), F.col("hops").cast("int").alias("hops"))


# ------------------------------------------------------------- pagerank ---


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-10, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """Weighted PageRank by power iteration.

    ``nodes`` has (node); ``edges`` has (src, dst, weight) without self
    loops.  Rank of nodes without out-edges is spread uniformly; teleport is
    uniform; ranks sum to 1.  Stops when the L1 change is below ``tol``.
    The link table is hash-partitioned by source once and checkpointed with that
    partitioning, and so is the rank table by node.  A round shuffles the ranks
    (one row per node) to meet the links, and their sums back to the nodes, never
    the edges.  The out-edges of a hub are dealt to several parts, and only its
    rank is repeated for each of them.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_w"),
                                   F.ceil(F.count(F.lit(1)) / links_per_part).cast("int").alias("src_parts"))
    links = (edges.join(out, "src")
             .select("src", F.pmod(F.hash("dst"), F.col("src_parts")).alias("part"), "dst",
                     (F.col("weight") / F.col("out_w")).alias("p"))
             .transform(_dealt, parts, "src", "part"))
    base = (nodes.select("node").distinct()
            .join(out.select(F.col("src").alias("node"), "src_parts"), "node", "left")
            .select("node", "src_parts", F.col("src_parts").isNull().alias("dangling"))
            .transform(_dealt, parts, "node"))
    n = base.count()
    if n == 0:
        return base.select("node", F.lit(0.0).alias("rank"))
    ranks = base.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = ranks.filter("dangling").agg(F.sum("rank")).first()[0] or 0.0
    with _fixed_plans(spark):
        for round_no in count(1):
            teleport = (1.0 - damping) / n + damping * dangling_mass / n
            new = _cut(_next_ranks(ranks, links, parts, damping, teleport), round_no)
            stats = new.agg(F.sum("change").alias("delta"), F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dm")).first()
            ranks.unpersist()
            ranks = new
            dangling_mass = stats["dm"] or 0.0
            if stats["delta"] < tol:
                break
    return ranks.select("node", "rank")


def _next_ranks(ranks: DataFrame, links: DataFrame, parts: int, damping: float, teleport: float) -> DataFrame:
    """``ranks`` after one more round, with the change of each."""
    by_src = (ranks.filter(~F.col("dangling"))
              .select(F.col("node").alias("src"), "rank", F.explode(F.sequence(F.lit(0), F.col("src_parts") - 1)).alias("part"))
              .repartition(parts, "src", "part"))
    contrib = (links.join(by_src, ["src", "part"]).groupBy(F.col("dst").alias("node"))
               .agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
    new = F.lit(teleport) + F.lit(damping) * F.coalesce("c", F.lit(0.0))
    return (ranks.join(contrib, "node", "left")
            .select("node", "src_parts", "dangling", new.alias("rank"), F.abs(new - F.col("rank")).alias("change")))


def account_pagerank(fact: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of accounts over transfers weighted by row count."""
    keyed = fact.groupBy(packed(F.col("from_account_sk")).alias("from_account_sk"), packed(F.col("to_account_sk")).alias("to_account_sk")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")).checkpoint(eager=True)
    nodes = (keyed.select(F.col("from_account_sk").alias("node"))
             .unionByName(keyed.select(F.col("to_account_sk").alias("node")))
             .filter(F.col("node").isNotNull()).distinct())
    edges = (keyed.filter(F.col("from_account_sk").isNotNull() & F.col("to_account_sk").isNotNull()
                          & (F.col("from_account_sk") != F.col("to_account_sk")))
             .select(F.col("from_account_sk").alias("src"), F.col("to_account_sk").alias("dst"), "weight"))
    return pagerank(nodes, edges, damping).select(
        unpacked(F.col("node")).alias("bank_account_sk"), F.col("rank").alias("pagerank"))


# ---------------------------------------------------------- shape check ---


def _shape_rule(kind: Column) -> Column:
    """Whether an attempt's degree profile fits the shape its type names."""
    src, snk, mid = F.col("sources"), F.col("sinks"), F.col("intermediaries")
    edges, acc = F.col("distinct_edges"), F.col("accounts")
    one_comp = F.col("components") == 1
    return (
        F.when(kind == "FAN-OUT", (src == 1) & (mid == 0) & (F.col("max_out_degree") == edges))
        .when(kind == "FAN-IN", (snk == 1) & (mid == 0) & (F.col("max_in_degree") == edges))
        .when(kind == "CYCLE", one_comp & (acc >= 2) & (edges == acc)
              & (F.col("in1_out1") == acc))
        .when(kind == "SCATTER-GATHER", (src == 1) & (snk == 1) & (mid >= 1)
              & (F.col("in1_out1") == mid) & (edges == mid * 2))
        .when(kind == "GATHER-SCATTER", (mid == 1) & (src >= 1) & (snk >= 1)
              & (edges == src + snk))
        .when(kind == "BIPARTITE", (mid == 0) & (src >= 1) & (snk >= 1))
        .when(kind == "STACK", (mid >= 1) & (F.col("layered_edges") == edges)
              & (F.col("src_mid_edges") > 0) & (F.col("mid_sink_edges") > 0))
        .when(kind == "RANDOM", one_comp)
        .otherwise(F.lit(False))
    )


def pattern_shape_check(patterns: DataFrame) -> DataFrame:
    """Per labelled attempt: the degree profile of its transfer graph and
    whether it fits the shape its type names (fan-out, fan-in, cycle,
    scatter-gather, gather-scatter, bipartite, stack, random).

    Degrees come from distinct (attempt, sender, receiver) edges; weak
    connectivity comes from :func:`connected_components` over nodes scoped
    to their attempt.  Everything is grouped by attempt; no attempt's rows
    are collected in one place.
    """
    keyed = patterns.filter(F.col("from_bank_account_sk").isNotNull()
                            & F.col("to_bank_account_sk").isNotNull())
    e = keyed.select(F.col("pattern_group_id").alias("g"), F.col("from_bank_account_sk").alias("u"),
                     F.col("to_bank_account_sk").alias("v")).distinct()
    legs = (e.select("g", F.col("u").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i"))
            .unionByName(e.select("g", F.col("v").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i"))))
    deg = legs.groupBy("g", "node").agg(F.sum("o").alias("out_d"), F.sum("i").alias("in_d"))
    role = (F.when((F.col("in_d") == 0) & (F.col("out_d") > 0), "source")
            .when((F.col("out_d") == 0) & (F.col("in_d") > 0), "sink").otherwise("middle"))
    deg = deg.withColumn("role", role)
    node_stats = deg.groupBy("g").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("role") == "source").alias("sources"),
        F.count_if(F.col("role") == "sink").alias("sinks"),
        F.count_if(F.col("role") == "middle").alias("intermediaries"),
        F.max("out_d").alias("max_out_degree"), F.max("in_d").alias("max_in_degree"),
        F.count_if((F.col("in_d") == 1) & (F.col("out_d") == 1)).alias("in1_out1"))
    roles = deg.select("g", "node", "role")
    typed_edges = (e.join(roles.select("g", F.col("node").alias("u"), F.col("role").alias("ru")), ["g", "u"])
                   .join(roles.select("g", F.col("node").alias("v"), F.col("role").alias("rv")), ["g", "v"]))
    edge_stats = typed_edges.groupBy("g").agg(
        F.count(F.lit(1)).alias("distinct_edges"),
        F.count_if((F.col("ru") == "source") & (F.col("rv") == "middle")).alias("src_mid_edges"),
        F.count_if((F.col("ru") == "middle") & (F.col("rv") == "sink")).alias("mid_sink_edges"))
    edge_stats = edge_stats.withColumn(
        "layered_edges", F.col("src_mid_edges") + F.col("mid_sink_edges"))
    scoped = e.select(F.concat_ws("|", F.col("g").cast("string"), "u").alias("src"),
                      F.concat_ws("|", F.col("g").cast("string"), "v").alias("dst"))
    comps = (connected_components(scoped)
             .select(F.split("node", r"\|").getItem(0).cast("bigint").alias("g"), "component")
             .groupBy("g").agg(F.count_distinct("component").alias("components")))
    attempts = patterns.groupBy(F.col("pattern_group_id").alias("g")).agg(
        F.first("pattern_type", ignorenulls=True).alias("pattern_type"),
        F.count(F.lit(1)).alias("transfers"))
    j = (attempts.join(node_stats, "g", "left").join(edge_stats, "g", "left")
         .join(comps, "g", "left").na.fill(0, ["accounts", "sources", "sinks", "intermediaries",
                                               "max_out_degree", "max_in_degree", "in1_out1",
                                               "distinct_edges", "src_mid_edges", "mid_sink_edges",
                                               "layered_edges", "components"]))
    kind = F.upper(F.col("pattern_type"))
    return j.select(
        F.col("g").alias("pattern_group_id"), "pattern_type", "transfers", "accounts",
        "distinct_edges", "sources", "sinks", "intermediaries", "max_out_degree",
        "max_in_degree", "components", F.coalesce(_shape_rule(kind), F.lit(False)).alias("shape_matches"))


# Equivalent SQL (DuckDB), checked against the DataFrame code by the tests.
# It covers reachability and cycles, with recursive CTEs over the full fact.
def _marts(select: str) -> str:
    from ledgerflow.operators.marts import marts_sql
    return marts_sql(select)


TAINT_PROPAGATION_SQL = _marts("""
, taint_edges AS (
    SELECT DISTINCT from_account_sk AS s, to_account_sk AS d FROM fact
    WHERE from_account_sk IS NOT NULL AND to_account_sk IS NOT NULL
), taint_seeds AS (
    SELECT DISTINCT from_account_sk AS n FROM fact WHERE is_laundering AND from_account_sk IS NOT NULL
), walk AS (
    WITH RECURSIVE w(n, h) AS (
        SELECT n, 0 FROM taint_seeds
        UNION
        SELECT e.d, w.h + 1 FROM w JOIN taint_edges e ON e.s = w.n WHERE w.h < 3
    ) SELECT * FROM w
)
SELECT n AS bank_account_sk, CAST(min(h) AS INTEGER) AS hops FROM walk GROUP BY n""")

TRANSFER_CYCLES_SQL = _marts("""
, cyc_edges AS (
    SELECT DISTINCT from_account_sk AS s, to_account_sk AS d FROM fact
    WHERE is_laundering AND from_account_sk IS NOT NULL AND to_account_sk IS NOT NULL
      AND from_account_sk <> to_account_sk
), cyc_paths AS (
    WITH RECURSIVE p(start, last, nodes) AS (
        SELECT s, d, [s, d] FROM cyc_edges WHERE s < d
        UNION ALL
        SELECT p.start, e.d, list_append(p.nodes, e.d) FROM p JOIN cyc_edges e ON e.s = p.last
        WHERE e.d > p.start AND NOT list_contains(p.nodes, e.d) AND len(p.nodes) < 6
    ) SELECT * FROM p
)
SELECT p.nodes AS accounts, CAST(len(p.nodes) AS INTEGER) AS length
FROM cyc_paths p JOIN cyc_edges e ON e.s = p.last AND e.d = p.start""")

LAUNDERING_COMPONENTS_SQL = _marts("""
, comp_edges AS (
    SELECT DISTINCT from_account_sk AS s, to_account_sk AS d FROM fact
    WHERE is_laundering AND from_account_sk IS NOT NULL AND to_account_sk IS NOT NULL
), comp_links AS (
    SELECT s, d FROM comp_edges UNION SELECT d, s FROM comp_edges UNION SELECT s, s FROM comp_edges
    UNION SELECT d, d FROM comp_edges
), comp_reach AS (
    WITH RECURSIVE r(n, m) AS (
        SELECT s, d FROM comp_links
        UNION
        SELECT r.n, l.d FROM r JOIN comp_links l ON l.s = r.m
    ) SELECT * FROM r
)
SELECT n AS bank_account_sk, min(m) AS component_id, CAST(count(DISTINCT m) AS BIGINT) AS component_size
FROM comp_reach GROUP BY n""")
