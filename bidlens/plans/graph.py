"""Graph jobs over ``graph_vertices`` and ``graph_edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens import tables
from bidlens.operators import graph as g


def _vertices(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.GRAPH_VERTICES).select("id", "name", "age")


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.GRAPH_EDGES).select("src", "dst")


def graph_vertex_set(spark: SparkSession, folder: str) -> DataFrame:
    return g.graph_vertices(_vertices(spark, folder), _edges(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return g.connected_components(_vertices(spark, folder), _edges(spark, folder))


def graph_component_members(spark: SparkSession, folder: str) -> DataFrame:
    v = _vertices(spark, folder)
    return g.component_members(v, g.connected_components(v, _edges(spark, folder)))


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    v, e = _vertices(spark, folder), _edges(spark, folder)
    return g.component_sizes(g.connected_components(v, e), e)


# DuckDB statements of what each job returns, over views named like the input tables.
GRAPH_VERTEX_SET_SQL = (
    "SELECT id, name, age FROM graph_vertices UNION ALL "
    "SELECT id, NULL AS name, NULL AS age FROM (SELECT src AS id FROM graph_edges UNION SELECT dst FROM graph_edges) "
    "WHERE id NOT IN (SELECT id FROM graph_vertices)"
)
_COMPONENTS = (
    "_ids AS (SELECT id FROM graph_vertices UNION SELECT src FROM graph_edges UNION SELECT dst FROM graph_edges),\n"
    "_sym AS (SELECT src AS a, dst AS b FROM graph_edges UNION SELECT dst, src FROM graph_edges),\n"
    "_walk(id, root) AS (SELECT id, id FROM _ids UNION SELECT s.b, w.root FROM _walk w JOIN _sym s ON s.a = w.id),\n"
    "components AS (SELECT id, min(root) AS component FROM _walk GROUP BY id)"
)
CONNECTED_COMPONENTS_SQL = f"WITH RECURSIVE {_COMPONENTS}\nSELECT id, component FROM components"
COMPONENT_SIZES_SQL = (
    f"WITH RECURSIVE {_COMPONENTS}\nSELECT c.component, c.vertices, coalesce(e.edge_rows, 0) AS edge_rows FROM "
    "(SELECT component, count(*) AS vertices FROM components GROUP BY component) c LEFT JOIN "
    "(SELECT k.component, count(*) AS edge_rows FROM graph_edges g JOIN components k ON g.src = k.id "
    "GROUP BY k.component) e ON c.component = e.component"
)
GRAPH_COMPONENT_MEMBERS_SQL = (
    f"WITH RECURSIVE {_COMPONENTS}\nSELECT c.component, list(struct_pack(name := v.name, age := v.age) "
    "ORDER BY v.name, v.age NULLS FIRST) AS members FROM graph_vertices v JOIN components c ON v.id = c.id "
    "GROUP BY c.component"
)
