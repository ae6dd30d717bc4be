"""Graph grouping: vertex sets and connected components.

Components are found with alternating *large-star* and *small-star* steps
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).
Each step is a grouped minimum and an equi-join over the edge list, so the
work is spread by vertex; the number of rounds grows with the logarithm of
the component size rather than with its diameter, so long chains are cheap.

Both steps keep every component connected and orient each edge from its
smaller id, and a star (a root whose leaves touch nothing else) is their
fixpoint.  On request, after rounds 1, 4, 16 and 64,
the edges of stars that are whole components are set aside: their labels are final, and later rounds shuffle only the
components still being merged.  On a graph of many small groups and a few
large ones, most edges leave after the first rounds.

Towards the end, all edges of a large component meet at its root, so every
large component has a hub whatever the graph was like.  Hubs' edges are not
shuffled by vertex; see ``_with_least``.

Every round's edges are checkpointed to the shared checkpoint folder,
which cuts the lineage and lets a lost executor resume from the last
round; the loop stops at the first star forest.  On pruning rounds the
edges are written there split by whether they are still open, and only
the open ones are read back.  Vertex ids only need
to be orderable: numbers and strings both work.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.session import scratch_dir
from bidlens.sources.sinks import path_exists
from bidlens.tables import stored

MAX_ROUNDS = 200
# A vertex with more edges than this is a hub; the limit rises where there would be more than MOST_HUBS.
HUB_EDGES, MOST_HUBS = 100_000, 100_000


class ComponentsDidNotConverge(RuntimeError):
    pass


def graph_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """All vertices: the given rows plus ids seen only in edges (null attributes)."""
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    extra = ends.join(vertices.select("id"), "id", "left_anti")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in vertices.schema.fields if f.name != "id"]
    return vertices.unionByName(extra.select("id", *nulls))


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as (u, v) with u < v, self-loops dropped, de-duplicated."""
    return (
        edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _with_least(e: DataFrame, key: str, least: DataFrame, hub_edges: int, busiest: int) -> DataFrame:
    """``e`` with ``m`` of the vertex in its column ``key``, from ``least`` (``x, m, edges``).

    No vertex has more than ``busiest`` edges in that column.  Those with more
    than ``hub_edges`` are hubs: their edges are not shuffled to one task but
    stay where they are and get ``m`` from a broadcast table.  It has at most
    the number of edges divided by ``hub_edges`` rows.
    """
    if busiest <= hub_edges:
        return e.join(least, e[key] == least["x"])
    least = stored(least, "least-neighbours")
    hubs, others = least.filter(F.col("edges") > hub_edges), least.filter(F.col("edges") <= hub_edges)
    of_others = e.join(F.broadcast(hubs.select("x")), F.col(key) == F.col("x"), "left_anti")
    return e.join(F.broadcast(hubs), F.col(key) == F.col("x")).unionByName(of_others.join(others, F.col(key) == F.col("x")))


def _large_star(e: DataFrame, hub_edges: int, busiest: int) -> DataFrame:
    # Each vertex links its larger neighbours to the smallest of itself and its neighbours.
    sym = e.select(F.col("u").alias("x"), F.col("v").alias("b")).union(e.select(F.col("v").alias("x"), F.col("u").alias("b")))
    larger = F.sum((F.col("b") > F.col("x")).cast("long")).alias("edges")
    least = sym.groupBy("x").agg(F.least(F.min("b"), F.col("x")).alias("m"), larger)
    out = _with_least(e, "u", least, hub_edges, busiest).select(F.least("v", "m").alias("u"), F.greatest("v", "m").alias("v"))
    # Repeated edges are harmless here: the small-star step de-duplicates.
    return out.filter(F.col("u") != F.col("v"))


def _small_star(e: DataFrame, hub_edges: int, busiest: int) -> DataFrame:
    # Each vertex links itself and its smaller neighbours to the smallest of them.
    least = e.groupBy(F.col("v").alias("x")).agg(F.min("u").alias("m"), F.count("*").alias("edges"))
    linked = _with_least(e, "v", least, hub_edges, busiest).select("u", "m")
    out = linked.union(least.select("x", "m")).select(F.least("u", "m").alias("u"), F.greatest("u", "m").alias("v"))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _mark_open(e: DataFrame) -> DataFrame:
    """``e`` with ``open``: false for the edges of stars that are whole components.

    A vertex is unsettled when it has two parents or is both a root and a
    leaf.  A star whose root and leaves are all settled touches no other
    edge, so it is a whole component, its root is the component's smallest
    id, and no later step changes it.  Every other edge stays open.
    """
    ends = e.select(F.col("u").alias("x"), F.lit(0).alias("leaf")).unionByName(
        e.select(F.col("v").alias("x"), F.lit(1).alias("leaf"))
    )
    per_vertex = ends.groupBy("x").agg(F.sum("leaf").alias("parents"), F.min("leaf").alias("as_root"))
    unsettled = per_vertex.filter(
        (F.col("parents") > 1) | ((F.col("parents") == 1) & (F.col("as_root") == 0))
    ).select("x")
    # A star stays open when its root is unsettled or one of its leaves is.
    open_roots = (
        unsettled.select(F.col("x").alias("u"))
        .union(e.join(unsettled, e["v"] == unsettled["x"], "left_semi").select("u"))
        .distinct()
        .select("u", F.lit(True).alias("open"))
    )
    return e.join(open_roots, "u", "left").select("u", "v", F.coalesce("open", F.lit(False)).alias("open"))


class _Shape(NamedTuple):
    """What a round needs to know of the edges before it."""

    star_forest: bool
    edges: int
    most_larger: int
    most_smaller: int


def _shape(e: DataFrame) -> _Shape:
    """Whether the edges are a star forest, their number, and the most that one vertex has to larger and to smaller ones.

    In a star forest no leaf has two roots and no root is a leaf.  Then each
    star is a whole component whose root is its smallest id.  One job.
    """
    ends = e.select(F.col("u").alias("x"), F.lit(0).alias("leaf")).unionByName(
        e.select(F.col("v").alias("x"), F.lit(1).alias("leaf"))
    )
    per_vertex = ends.groupBy("x").agg(F.sum("leaf").alias("smaller"), F.count("*").alias("all"))
    larger = F.col("all") - F.col("smaller")
    bad = (F.col("smaller") > 1) | ((F.col("smaller") == 1) & (larger > 0))
    found = per_vertex.agg(F.coalesce(F.max(bad), F.lit(False)), *[F.coalesce(x, F.lit(0)) for x in (F.sum("smaller"), F.max(larger), F.max("smaller"))]).first()
    return _Shape(not found[0], *found[1:])


def _prunes_after(round_no: int) -> bool:
    # Rounds 1, 4, 16, 64: small components finish in the first rounds, so
    # early pruning removes most edges while costing a few jobs in all.
    return round_no in (1, 4, 16, 64)


def connected_components(
    vertex_ids: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS, set_aside: bool = False, hub_edges: int = HUB_EDGES
) -> DataFrame:
    """``(id, component)`` for every id of ``vertex_ids`` and of ``edges``.

    ``component`` is the smallest id in the vertex's component, ignoring edge
    direction; an isolated vertex labels itself.  ``set_aside`` takes finished
    components out after some rounds: it costs a few jobs and pays on graphs of
    very many small groups and a few large ones.  The edges of a vertex with
    more than ``hub_edges`` are spread over tasks.  The labels are the same.
    Raises ``ComponentsDidNotConverge`` if ``max_rounds`` is reached.
    """
    spark = edges.sparkSession
    work = scratch_dir(spark, "components")
    e = _undirected(edges).checkpoint()
    schema = e.schema
    finished: list[DataFrame] = []
    for r in range(max_rounds + 1):
        shape = _shape(e)
        if shape.star_forest:
            finished.append(e)
            break
        if r == max_rounds:
            raise ComponentsDidNotConverge(f"no fixpoint after {max_rounds} rounds")
        if set_aside and _prunes_after(r):
            round_dir = f"{work}/round-{r:04d}"
            _mark_open(e).write.mode("errorifexists").partitionBy("open").parquet(round_dir)
            if path_exists(spark, f"{round_dir}/open=false"):
                finished.append(spark.read.schema(schema).parquet(f"{round_dir}/open=false"))
            # Not a star forest, so some edge is still open.
            e = spark.read.schema(schema).parquet(f"{round_dir}/open=true")
        # A large-star step moves edges to other smaller ends only, so the larger ends keep their numbers.
        hubs = max(hub_edges, shape.edges // MOST_HUBS)
        e = _small_star(_large_star(e, hubs, shape.most_larger), hubs, shape.most_smaller).checkpoint()
    stars = finished[0]
    for part in finished[1:]:
        stars = stars.unionByName(part)
    labels = stars.select(F.col("v").alias("id"), F.col("u").alias("component")).union(
        stars.select(F.col("u").alias("id"), F.col("u").alias("component"))
    ).distinct()
    ids = (
        vertex_ids.select("id")
        .union(edges.select(F.col("src").alias("id")))
        .union(edges.select(F.col("dst").alias("id")))
        .distinct()
    )
    return ids.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def merge_components(components: DataFrame, vertex_ids: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``components`` (``id, component``) after more vertices and edges, and the labels that this replaced.

    New edges are contracted: their ends stand for the components that they are
    in.  Only those are grouped anew, so the work in rounds grows with the new
    edges and not with the graph.  The labels equal those of a full run over
    all edges so far.  Replaced labels come as ``old, new``, one row each.
    Adding the same edges again changes nothing.
    """
    new_ids = vertex_ids.select("id").union(edges.select("src")).union(edges.select("dst")).distinct()
    new_ids = new_ids.join(components, "id", "left_anti")
    ends = edges.select("src", "dst").distinct()
    for end in ("src", "dst"):
        own = components.select(F.col("id").alias("_id"), F.col("component").alias("_component"))
        ends = ends.join(own, F.col(end) == F.col("_id"), "left").withColumn(end, F.coalesce("_component", end)).drop("_id", "_component")
    between = stored(ends.filter("src <> dst").distinct(), "contracted-edges")
    moved = connected_components(between.select(F.col("src").alias("id")).limit(0), between)
    moved = stored(moved.filter("id <> component").select(F.col("id").alias("old"), F.col("component").alias("new")), "moved-components")
    every = components.select("id", "component").unionByName(new_ids.select("id", F.col("id").alias("component")))
    merged = every.join(moved, F.col("component") == F.col("old"), "left").select("id", F.coalesce("new", "component").alias("component"))
    # A component is labelled by one of its own vertices, so a label that stood before is found by its id.
    return merged, moved.join(components, F.col("old") == F.col("id"), "left_semi")


def attach_components(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """Vertex rows with their ``component``; ids found only in edges drop out."""
    return vertices.join(components, "id", "inner")


def component_members(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """Per component with at least one listed vertex: its ``(name, age)`` members.

    Members are sorted by name, then age with nulls first; ids found only in
    edges are not members (inner join on the vertex rows).  The list is one
    value per component, so a giant component makes one large row; the long
    form (``attach_components``) is the scalable shape for further work.
    """
    joined = attach_components(vertices, components)
    return joined.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("name", "age"))).alias("members")
    )


def component_sizes(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Per component: its vertex count and the number of edge rows inside it."""
    sizes = components.groupBy("component").agg(F.count("*").alias("vertices"))
    # Counted by source first, so a hub is one row of the join.
    per_source = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n"))
    edge_rows = per_source.join(components, "id").groupBy("component").agg(F.sum("n").alias("edge_rows"))
    return sizes.join(edge_rows, "component", "left").select(
        "component", "vertices", F.coalesce("edge_rows", F.lit(0)).cast("long").alias("edge_rows")
    )
