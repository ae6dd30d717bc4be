"""Exact top-k by integer inner product, with MaxScore pruning.

Each signed dimension is a *term*: its postings are the vectors with a
component of that sign, and a query's bound for the term is its weight times
the largest such component of the block.  A query's terms are split by these
bounds.  The weakest ones, whose bounds together stay below the k-th best
score so far, are non-essential: a vector found in their postings alone
cannot reach the top k.  The postings of the others are traversed, strongest
term first, and a vector is dropped as soon as its score so far plus all
remaining bounds falls short.  Vectors that stay competitive get their exact
product.

Vectors and queries are packed into blocks; every block of queries meets
every block of vectors once, and the best k of each block are merged.  Tasks
fetch the blocks they compare from the shuffled ones, so each block is written
once and none passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_IN_BLOCK = 4096
QUERIES_IN_BLOCK = 256
QUERY_BLOCKS_IN_TASK = 64
FIRST_LOOK = 64


def quantised(vectors: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vectors`` with each component turned into ``floor(scale * x)``.

    Rows whose vector is null or holds a null, NaN or infinity are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vectors.filter(F.col(vector).isNotNull() & F.forall(vector, finite)).withColumn(
        vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    )


def max_score(queries: np.ndarray, query_ids, rows: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query, row id, score) of each query's ``k`` best rows, other than itself; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    columns = np.ascontiguousarray(rows.T)
    high, low = np.maximum(columns.max(1), 0), np.minimum(columns.min(1), 0)
    out = []
    for q, own in zip(queries, query_ids):
        bounds = np.where(q > 0, q * high, q * low)
        terms = np.argsort(-bounds, kind="stable")
        rest = np.concatenate([np.cumsum(bounds[terms][::-1])[::-1], [0]])  # of a term and all weaker ones
        # Any k rows give a first threshold.
        first = np.flatnonzero(ids != own)[:FIRST_LOOK]
        sure = np.sort(rows[first] @ q)[::-1]
        least = sure[k - 1] if len(sure) >= k else None
        essential = len(terms) if least is None else int(np.count_nonzero(rest[:-1] >= least))
        score = np.zeros(len(ids), np.int64)
        found = np.zeros(len(ids), bool)
        for t in terms[:essential]:
            if q[t]:
                gain = columns[t] * q[t]
                found |= gain > 0
                score += np.maximum(gain, 0)
        if least is None or least <= 0:
            found[:] = True  # a row without any gain may still do
        found &= ids != own
        at = np.flatnonzero(found)
        if least is not None:
            at = at[score[at] + rest[essential] >= least]
            for n in range(essential, len(terms)):  # probe the weak terms while rows are competitive
                if not len(at) or not bounds[terms[n]]:
                    break
                score[at] += np.maximum(columns[terms[n], at] * q[terms[n]], 0)
                at = at[score[at] + rest[n + 1] >= least]
        exact = rows[at] @ q
        best = np.argsort(-exact, kind="stable")[:k]
        out += [(int(own), int(ids[at[b]]), int(exact[b])) for b in best]
    return out


def top_k(vectors: DataFrame, is_query, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best rows for each row where ``is_query`` holds.

    ``vectors`` holds integer components.  A query is compared with every row
    of another id and of its length; fewer than ``k`` such rows are all
    returned.  Rows with a null id take no part.  Of rows that share an id,
    each counts as a candidate and one as the query.
    """
    rows = vectors.filter(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("v"), F.size(vector).alias("dim"))
    packed = lambda df, n, name: df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).groupBy("dim", "block").agg(
        F.collect_list(F.struct("id", "v")).alias(name)
    )
    queries = rows.filter(is_query(F.col("id"))).dropDuplicates(["id"])
    n_rows, n_queries = rows.agg(F.count("*"), F.sum(is_query(F.col("id")).cast("int"))).first()
    blocks, query_blocks = -(-n_rows // VECTORS_IN_BLOCK) or 1, -(-(n_queries or 0) // QUERIES_IN_BLOCK) or 1
    # Without the hint, Spark may broadcast one side, which grows with the table.
    # There is a task for each pair of partitions, so the queries get only as many as their size asks for.
    asked = packed(queries, query_blocks, "queries").drop("block").coalesce(-(-query_blocks // QUERY_BLOCKS_IN_TASK)).hint("shuffle_replicate_nl")
    pairs = packed(rows, blocks, "rows").join(asked, "dim").select("rows", "queries")

    def search(batches):
        for batch in batches:
            for some, asked in zip(batch["rows"], batch["queries"]):
                part = lambda xs: (np.array([x["id"] for x in xs]), np.array([x["v"] for x in xs], np.int64))
                (ids, m), (query_ids, q) = part(some), part(asked)
                if m.shape[1]:
                    yield pd.DataFrame(max_score(q, query_ids, m, ids, k), columns=["query_id", "vec_id", "score"])

    best = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
