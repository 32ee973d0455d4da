"""Learned views of lane use: hero clusters and a declared-lane predictor (Spark ML).

Both train on one row per hero (or per day and hero), so the training sets are
bounded by the number of heroes; Spark ML still fits them on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanedrift.spec import DEFAULT_SPEC, AuditSpec


def _share_features(spec: AuditSpec) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{lane}_lane_pct" for lane in spec.lane_order], outputCol="features")


def hero_lane_clusters(pooled: DataFrame, k: int = 5, seed: int = 7, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Clusters heroes by their five lane shares with k-means.

    ``pooled`` has one row per hero with the five shares and ``plays``. Each
    cluster is named by the lane its center uses most; ``distance`` is the
    hero's Euclidean distance to its center.
    """
    features = _share_features(spec).transform(pooled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    lanes = [spec.label(lane) for lane in spec.lane_order]
    names = F.create_map(*[x for i, c in enumerate(centers) for x in (F.lit(i), F.lit(lanes[max(range(len(c)), key=c.__getitem__)]))])
    center_arr = F.create_map(*[x for i, c in enumerate(centers) for x in (F.lit(i), F.array(*[F.lit(v) for v in c]))])
    clustered = model.transform(features).withColumn("_v", vector_to_array("features"))
    center = F.element_at(center_arr, F.col("cluster"))
    distance = F.sqrt(F.aggregate(F.zip_with("_v", center, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    return clustered.select(
        "heroid", "plays", *[f"{lane}_lane_pct" for lane in spec.lane_order],
        F.col("cluster").cast("int").alias("cluster"), F.element_at(names, F.col("cluster")).alias("cluster_lane"),
        distance.alias("distance"),
    )


def declared_lane_predictor(observed: DataFrame, labelled: DataFrame, spec: AuditSpec = DEFAULT_SPEC, trees: int = 50,
                            depth: int = 5, seed: int = 3) -> DataFrame:
    """Learns the declared primary lane from observed shares and predicts it for every share row.

    ``labelled`` holds ``logymd, heroid, config_primary_route`` for share rows of
    configured heroes. A random forest on the five shares is fitted (trees
    learn the "largest share wins" rule despite mislabelled heroes, which are
    exactly what the audit reports); ``confidence`` is the forest's probability
    of the predicted lane.
    """
    labels = [spec.label(lane) for lane in spec.lane_order]
    index_of = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(float(i)))])
    rows = _share_features(spec).transform(observed)
    train = rows.join(labelled.select("logymd", "heroid", "config_primary_route"), ["logymd", "heroid"]).where(
        F.col("config_primary_route").isNotNull()
    ).withColumn("label", F.element_at(index_of, F.col("config_primary_route")))
    if train.limit(1).count() == 0:
        # Nothing to learn from: every row gets no prediction.
        return observed.select("logymd", "heroid", F.lit(None).cast("string").alias("predicted"),
                               F.lit(None).cast("double").alias("confidence"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features", labelCol="label")
    model = forest.fit(train)
    scored = model.transform(rows).withColumn("_p", vector_to_array("probability"))
    name_of = F.array(*[F.lit(lab) for lab in labels])
    return scored.select(
        "logymd", "heroid",
        F.get(name_of, F.col("prediction").cast("int")).alias("predicted"),
        F.array_max("_p").alias("confidence"),
    )
