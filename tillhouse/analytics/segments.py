"""Segment customers with k-means on recency, frequency and monetary (RFM) features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, datediff

from tillhouse.sources.schemas import Field, TableSpec
from tillhouse.sources.scratch import Scratch, materialize
from tillhouse.sources.tables import Warehouse, create_literal_df

FEATURES = ("recency_days", "purchases", "total_spent")
CENTRES = TableSpec(
    "segment_centres",
    (Field("segment"), *(Field(feature, "double") for feature in FEATURES)),
)

SEGMENTS = 5
MAX_ITERATIONS = 100
TOLERANCE = 0.005
MAX_STARTS = 10
POINTS_PER_TASK = 50_000
MAX_TASKS = 20_000

# Round fitted values so that floating-point differences caused by task completion order don't affect the results.
DIGITS = 9


def compute_customer_features(sales: DataFrame) -> DataFrame:
    """Compute days since the last purchase, purchase count and total spend for each customer with a dated sale."""
    totals = materialize(
        sales.dropna(subset=["customer_id", "sale_date"])
        .groupBy("customer_id")
        .agg(
            F.expr("max(sale_date) as last_purchase"),
            F.expr("count(*) as purchases"),
            F.expr("coalesce(sum(total_amount), 0) as total_spent"),
        )
    )
    recency = datediff(
        totals.agg(F.max("last_purchase")).scalar(), "last_purchase"
    ).cast("bigint")
    return totals.withColumn("recency_days", recency).select("customer_id", *FEATURES)


def segment_customers(
    sales: DataFrame, warehouse: Warehouse, k: int = SEGMENTS
) -> DataFrame:
    """Return each customer's features and segment, with segments numbered from 0 in ascending order of spend.

    Features are log-transformed and standardized. Centroids are fitted on all distinct points, weighted by customer
    count. The model is persisted to the `segment_scaling` and `segment_centres` tables.
    """
    features = compute_customer_features(sales)
    scaling_stats = warehouse.replace(
        "segment_scaling", _compute_scaling_stats(features)
    ).first()
    feature_exprs = _scaled_features_sql(scaling_stats)
    points = features.selectExpr(
        *(f"{expr} as {name}" for name, expr in zip(FEATURES, feature_exprs))
    )
    with Scratch(warehouse.spark) as scratch:
        centroids = _learn_centres(scratch.keep(points.groupBy(*FEATURES).count()), k)
    centroid_rows = [(segment, *centroid) for segment, centroid in enumerate(centroids)]
    warehouse.table(CENTRES.name).replace(
        create_literal_df(warehouse.spark, CENTRES, centroid_rows)
    )
    return features.withColumn("segment", _nearest_centroid(feature_exprs, centroids))


def _log_transform_sql(feature: str) -> str:
    return f"log1p(greatest(double({feature}), 0))"


def _compute_scaling_stats(features: DataFrame) -> DataFrame:
    agg_exprs = []
    for feature in FEATURES:
        log_expr = _log_transform_sql(feature)
        agg_exprs.append(
            f"coalesce(round(avg({log_expr}), {DIGITS}), 0) as {feature}_mean"
        )
        agg_exprs.append(
            f"coalesce(round(stddev_pop({log_expr}), {DIGITS}), 0) as {feature}_deviation"
        )
    return features.selectExpr(*agg_exprs)


def _scaled_features_sql(stats: Row) -> list[str]:
    """Return SQL expressions that log-transform and standardize each feature. Zero-variance features map to 0."""
    return [
        f"coalesce(try_divide({_log_transform_sql(name)} - {stats[f'{name}_mean']}d, {stats[f'{name}_deviation']}d), 0)"
        for name in FEATURES
    ]


def _learn_centres(points: DataFrame, k: int) -> list[tuple[float, ...]]:
    """Fit centroids on distinct points weighted by `count`, and return them sorted by spend."""
    num_points = points.count()
    if num_points <= k:
        centroids = [tuple(point) for point in points.select(*FEATURES).collect()]
    else:
        # MLlib's initialization depends on partitioning, so derive the partitioning from the data, not the cluster size.
        num_partitions = min(MAX_TASKS, 4 + num_points // POINTS_PER_TASK)
        partitioned_df = points.repartition(
            num_partitions, *FEATURES
        ).sortWithinPartitions(*FEATURES)
        training_df = partitioned_df.select(
            array_to_vector(array(*FEATURES)).alias("features"), "count"
        )
        for attempt in range(MAX_STARTS):
            kmeans = KMeans(
                k=k,
                seed=attempt,
                initSteps=2 + attempt,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
            )
            model = kmeans.setWeightCol("count").fit(training_df)
            if sum(size > 0 for size in model.summary.clusterSizes) == k:
                break
        else:
            raise RuntimeError(
                f"k-means left a segment empty in each of {MAX_STARTS} starts"
            )
        centroids = [
            tuple(round(float(value), DIGITS) for value in centroid)
            for centroid in model.clusterCenters()
        ]
    return sorted(centroids, key=lambda centroid: centroid[::-1])


def _nearest_centroid(
    feature_exprs: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    squared_distances = ", ".join(
        " + ".join(
            f"pow({expr} - ({coordinate}d), 2)"
            for expr, coordinate in zip(feature_exprs, centroid)
        )
        for centroid in centroids
    )
    distance_array = f"cast(array({squared_distances}) as array<double>)"
    return F.expr(f"array_position({distance_array}, array_min({distance_array})) - 1")
