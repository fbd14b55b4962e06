"""Approximate nearest neighbours by collision counting over single projections.

Every shard of vectors keeps, for each of many random directions, its vectors
sorted by their projection.  A query looks at a window around its own
projection in each direction and widens all windows step by step; a vector
that falls into enough windows is compared with the query exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.storage import stored

PROJECTIONS = 64
# Share of the directions whose window must hold a vector before it is compared.
COLLISIONS = 0.55
# A query stops widening once this share of the shard (and k at least) has been compared.
COMPARED = 0.35
_WIDTHS = (0.1, 0.2, 0.35, 0.5, 0.7, 1.0)
SHARD_ROWS = 20_000
QUERY_ROWS = 2_000


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query the ``k`` vectors of largest cosine among those found, itself excluded.

    Returns ``query_id, rank, vec_id, score``; the score is the cosine in double
    precision, ties go to the smaller id.  Null or zero vectors and those with
    null or non-finite components take no part, neither do vectors of another
    length than a query's.  Equal vectors are indexed once and compared as one;
    of each, the ``k + 1`` smallest ids can appear in a result and are kept.
    """
    usable = lambda df: df.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    )
    row = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = usable(vectors).withColumn("copy", row).where(F.col("copy") <= k + 1)
    distinct = copies.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = stored(distinct.withColumn("size", F.size("vector")), "vectors")
    asked = stored(usable(queries).withColumn("size", F.size("vector")), "queries")

    # Every shard meets every block of queries; both have a bounded number of rows.
    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards))
    indexed = distinct.withColumn("shard", shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    spread = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(key: tuple, own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(asking):
            points = np.stack(own["vector"].to_numpy())
            index = ProjectionIndex(points, np.random.default_rng(points.shape[1]))
            ids = own["ids"].to_numpy()
            for query_id, vector in zip(asking["vec_id"], asking["vector"]):
                at, scores = index.search(vector, k + 1)
                found += [(query_id, i, s) for a, s in zip(at, scores) for i in ids[a] if i != query_id]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["size", "shard", "block"]
    found = indexed.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class ProjectionIndex:
    """Sorted projections of a shard's vectors, scaled to length one for the search."""

    def __init__(self, points: np.ndarray, random: np.random.Generator):
        self.points, self.norms = points, np.sqrt(np.einsum("ij,ij->i", points, points))
        self.directions = random.standard_normal((points.shape[1], PROJECTIONS))
        projections = (points / self.norms[:, None]) @ self.directions
        self.order = np.argsort(projections, axis=0, kind="stable")
        self.sorted = np.take_along_axis(projections, self.order, axis=0)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the ``k`` nearest vectors found, and their cosines; all of them in a small shard."""
        n, norm = len(self.points), np.sqrt(query @ query)
        centre = query / norm @ self.directions
        enough = min(n, max(10 * k, int(COMPARED * n)))
        chosen = np.arange(n)
        if enough < n:
            counts = np.zeros(n, np.int64)
            low = high = np.array([np.searchsorted(self.sorted[:, j], centre[j]) for j in range(PROJECTIONS)])
            for width in _WIDTHS:
                left = np.array([np.searchsorted(self.sorted[:, j], centre[j] - width) for j in range(PROJECTIONS)])
                right = np.array([np.searchsorted(self.sorted[:, j], centre[j] + width, side="right") for j in range(PROJECTIONS)])
                new = [self.order[a:b, j] for j in range(PROJECTIONS) for a, b in ((left[j], low[j]), (high[j], right[j]))]
                counts += np.bincount(np.concatenate(new), minlength=n)
                low, high = left, right
                chosen = np.flatnonzero(counts >= COLLISIONS * PROJECTIONS)
                if len(chosen) >= enough:
                    break
            else:
                chosen = np.argsort(-counts, kind="stable")[:enough]
        scores = self.points[chosen] @ query / (self.norms[chosen] * norm)
        best = np.argsort(-scores, kind="stable")
        # Ties at the end stay in, so that the smaller ids can be told later.
        cut = min(k, len(best))
        while cut < len(best) and scores[best[cut]] == scores[best[cut - 1]]:
            cut += 1
        return chosen[best[:cut]], scores[best[:cut]]
