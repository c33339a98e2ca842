"""Customer segmentation: z-scored spending and order count, clustered with
MLlib k-means, segments numbered by ascending mean spending."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURE_COLUMNS = [("TotalSpending", "z_spending"), ("OrderCount", "z_orders")]
DEFAULT_SEGMENTS = 3
DEFAULT_SEED = 42
# k-means keeps the old centre of a cluster that empties; such a run is re-seeded at most this often.
MAX_RESEEDS = 4


def _all_segments_used(labelled: DataFrame, vectors: DataFrame, k: int) -> bool:
    """True when k clusters hold customers, or when there are fewer than k distinct points anyway."""
    used = labelled.select("_cluster").distinct().limit(k).count()
    if used >= k:
        return True
    return vectors.select("_features").distinct().limit(k).count() < k


def _one_segment_per_point(scored: DataFrame, points: DataFrame) -> DataFrame:
    """With at most k distinct points, each point is its own segment (a trivial fixed point).

    Equal z_spending means equal spending, so ordering the points by it numbers
    the segments by spending; the numbering table has at most k rows.
    """
    keys = [t for _, t in FEATURE_COLUMNS]
    numbering = points.select(*keys, (F.dense_rank().over(Window.orderBy(*keys)) - 1).cast("int").alias("Segment"))
    return scored.join(F.broadcast(numbering), keys).select("UserId", "TotalSpending", "OrderCount", "Segment")


def _nearest(centres: list[tuple[float, ...]]) -> Column:
    """The number of the centre nearest to a customer's z-scores."""
    targets = [target for _, target in FEATURE_COLUMNS]
    distance = lambda centre: sum((F.col(target) - x) * (F.col(target) - x) for target, x in zip(targets, centre))
    return F.array_min(F.array(*[F.struct(distance(centre).alias("d"), F.lit(i).alias("i")) for i, centre in enumerate(centres)]))["i"]


def settle(scored: DataFrame, centres: list[tuple[float, ...]]) -> list[tuple[float, ...]]:
    """Move the centres to the means of their customers until no customer changes to another centre.

    Each round is one aggregation that returns a row per centre. Every change
    brings customers nearer to their centres, so the rounds come to an end.
    """
    while True:
        means = scored.groupBy(_nearest(centres).alias("i")).agg(*[F.avg(target) for _, target in FEATURE_COLUMNS]).collect()
        moved = list(centres)
        for i, *mean in means:
            moved[i] = tuple(mean)
        if scored.where(_nearest(moved) != _nearest(centres)).isEmpty():
            return moved
        centres = moved


def standardize_features(features: DataFrame) -> DataFrame:
    """Add ``z_spending`` and ``z_orders``: (x - mean) / population standard deviation.

    Customers with a null or NaN TotalSpending are left out first. A column
    with zero deviation gives 0. The four statistics come from one aggregation
    over the customers, a one-row scalar subquery; nothing is joined or
    collected.
    """
    kept = features.filter(F.col("TotalSpending").isNotNull() & ~F.isnan("TotalSpending"))
    moments = []
    for source, target in FEATURE_COLUMNS:
        x = F.col(source).cast("double")
        moments += [F.avg(x).alias(f"{target}_mean"), F.stddev_pop(x).alias(f"{target}_sd")]
    stats = kept.agg(F.struct(*moments)).scalar()
    scored = []
    for source, target in FEATURE_COLUMNS:
        x = F.col(source).cast("double")
        mean, deviation = stats.getField(f"{target}_mean"), stats.getField(f"{target}_sd")
        z = F.when(deviation > F.lit(0.0), (x - mean) / deviation).otherwise(F.lit(0.0))
        scored.append(z.alias(target))
    return kept.select("UserId", "TotalSpending", "OrderCount", *scored)


def segment_customers(
    features: DataFrame, k: int = DEFAULT_SEGMENTS, seed: int = DEFAULT_SEED, max_iter: int = 300
) -> DataFrame:
    """``UserId, TotalSpending, OrderCount, Segment`` with segments 0..k-1.

    k-means runs distributed on the z-scores until the centres stop moving
    (tolerance 0), so each customer ends nearest its own segment's centroid
    and each centroid is the mean of its members. A run that leaves a
    cluster empty although there are k distinct points is re-seeded. Segments
    are renumbered by ascending mean TotalSpending; the renumbering table has
    k rows. With at most k distinct customers (none included), each distinct
    point is a segment of its own and k-means is not run. A run that hasn't
    settled after ``max_iter`` rounds goes on from its last centres. If every seed
    tried leaves a cluster empty, that is a ``RuntimeError``.

    The scored customers are written to the checkpoint folder once; every step
    reads them from there.
    """
    scored = standardize_features(features).checkpoint()
    points = scored.select(*[t for _, t in FEATURE_COLUMNS]).distinct()
    if points.limit(k + 1).count() <= k:
        return _one_segment_per_point(scored, points)
    vectors = VectorAssembler(inputCols=[t for _, t in FEATURE_COLUMNS], outputCol="_features").transform(scored)
    labelled = None
    for attempt in range(MAX_RESEEDS + 1):
        # KMeans persists its own input rows, taken from the adaptive plan with its coalesced partitions.
        model = KMeans(
            k=k, seed=seed + attempt, maxIter=max_iter, tol=0.0, featuresCol="_features", predictionCol="_cluster"
        ).fit(vectors)
        labelled = model.transform(vectors)
        if model.summary.numIter >= max_iter:
            centres = settle(scored, [tuple(map(float, centre)) for centre in model.clusterCenters()])
            labelled = scored.withColumn("_cluster", _nearest(centres))
        labelled = labelled.select("UserId", "TotalSpending", "OrderCount", "_cluster")
        if _all_segments_used(labelled, vectors, k):
            break
    else:
        raise RuntimeError(f"a segment stays empty for {MAX_RESEEDS + 1} seeds")
    means = labelled.groupBy("_cluster").agg(F.avg("TotalSpending").alias("_mean"))
    numbering = means.select(
        "_cluster", (F.dense_rank().over(Window.orderBy("_mean", "_cluster")) - 1).cast("int").alias("Segment")
    )
    return labelled.join(F.broadcast(numbering), "_cluster").select("UserId", "TotalSpending", "OrderCount", "Segment")
