"""Audience segments: users grouped by similar tag weights.

A user's lifetime profile becomes a sparse vector with a component for every
tag, so no two tags are ever mixed up.  A component is the logarithm of the
tag's weight times its rarity, so tags that nearly everyone has count little.
Vectors have unit length: heavy and light users with the same interests land
together.  Distributed k-means (MLlib, k-means|| initialisation, fixed seed)
then assigns each user a segment.

Tags are numbered by a distributed sort.  What Spark's driver holds are the
k-means centres, ``k`` numbers for each tag that at least ``min_users`` have.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.operators.ordering import numbered
from bidlens.session import scratch_dir

VECTORS = T.StructType([T.StructField("user_key", T.StringType()), T.StructField("features", VectorUDT())])


def profile_vectors(store: DataFrame, min_users: int = 2) -> DataFrame:
    """``(user_key, features)``: each user's rarity-weighted, log-scaled tag weights as a vector of unit length.

    A tag that fewer than ``min_users`` users have makes nobody alike and gets
    no component; a user without any other tag has a vector of zeros.
    """
    per_tag = store.groupBy("user_key", "tag").agg(F.sum("weight").alias("weight"))
    users = store.agg(F.count_distinct("user_key")).first()[0]
    tags = numbered(per_tag.groupBy("tag").agg(F.count("*").alias("users")).filter(F.col("users") >= min_users), ["tag"])
    tags = tags.select(F.col("tag").alias("_tag"), F.col("position").cast("int").alias("at"), F.log1p(users / F.col("users")).alias("rarity"), "total")
    size = tags.agg(F.coalesce(F.max("total"), F.lit(1))).first()[0]
    part = F.when(F.col("at").isNotNull(), F.struct("at", (F.log1p(F.col("weight").cast("double")) * F.col("rarity")).alias("value")))
    rows = per_tag.join(tags, F.col("tag") == F.col("_tag"), "left").groupBy("user_key").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    values = F.col("parts.value")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    # The stored form of a sparse vector, read back as one.
    sparse = F.struct(
        F.lit(0).cast("byte").alias("type"), F.lit(size).cast("int").alias("size"), F.col("parts.at").alias("indices"),
        F.transform(values, lambda x: x / norm).alias("values"),
    )
    path = scratch_dir(store.sparkSession, "profile-vectors")
    rows.select("user_key", sparse.alias("features")).write.parquet(path)
    return store.sparkSession.read.schema(VECTORS).parquet(path)


def tag_segments(store: DataFrame, k: int = 8, min_users: int = 2, seed: int = 7, max_iter: int = 30, starts: int = 3) -> DataFrame:
    """``(user_key, segment)``: each user's k-means segment of the tag-weight vectors.

    k-means can end with two groups in one segment and another cut in two.  So
    first centres are chosen from many candidates, and of several ``starts`` the
    one with the tightest segments is kept.
    """
    vectors = profile_vectors(store, min_users)
    k = max(1, min(k, vectors.count()))
    kmeans = KMeans(k=k, initSteps=30, maxIter=max_iter, featuresCol="features", predictionCol="segment")
    models = [kmeans.setSeed(seed + n).fit(vectors) for n in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(vectors).select("user_key", F.col("segment").cast("int").alias("segment"))
