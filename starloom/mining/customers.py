"""Customer behaviour models based on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, count_if, exp, lit

from starloom.functions.dates import DateRange, sql_literal
from starloom.functions.labels import SEGMENTS, customer_segment
from starloom.functions.money import cast_amount
from starloom.sources.order_system import Sources
from starloom.sources.scratch import Scratch
from starloom.warehouse.extracts import DEFAULT_CALENDAR, get_order_values

RFM_COLUMNS = ("recencia_dias", "total_pedidos", "valor_total")

# Order count and value span several orders of magnitude, so they are log-transformed.
FEATURES = {
    "recency": "double(recencia_dias)",
    "frequency": "log1p(total_pedidos)",
    "value": "log1p(greatest(valor_total, 0))",
}

Point = tuple[float, ...]


def compute_rfm_as_of(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute RFM metrics as of ``as_of_date`` for each customer with orders before that date.

    ``bought_again`` indicates whether the customer ordered in the year starting on that date.
    """
    cutoff = sql_literal(as_of_date)
    before_cutoff = f"FILTER (WHERE data_venda < {cutoff})"
    in_next_year = f"data_venda >= {cutoff} AND data_venda < add_months({cutoff}, 12)"
    customers = orders.groupBy("nk_cliente").agg(
        F.expr(f"datediff({cutoff}, max(data_venda) {before_cutoff}) AS recencia_dias"),
        F.expr(f"count(*) {before_cutoff} AS total_pedidos"),
        cast_amount(f"sum(order_value) {before_cutoff}").alias("valor_total"),
        F.expr(f"bool_or({in_next_year}) AS bought_again"),
    )
    return customers.where("total_pedidos > 0")


def _standardise_features(customers: DataFrame) -> DataFrame:
    """Add feature columns scaled to zero mean and unit variance. A constant feature becomes 0."""
    stats = customers.selectExpr(
        *(
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for expr in FEATURES.values()
        )
    ).first()
    scaled_features = {
        name: F.expr(f"({expr} - {mean!r}D) / {stddev!r}D" if has_variance else "0D")
        for (name, expr), (mean, stddev, has_variance) in zip(
            FEATURES.items(), stats, strict=True
        )
    }
    return customers.withColumns(scaled_features)


def _squared_distances_sql(centroids: list[Point]) -> str:
    """Build a SQL array expression of a row's squared distance to each centroid."""
    distances = (
        " + ".join(
            f"pow({name} - {x!r}D, 2)"
            for name, x in zip(FEATURES, centroid, strict=True)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distances)})"


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances_sql(centroids)
    return F.expr(f"int(array_position({distances}, array_min({distances}))) - 1")


def _update_centroids(
    points: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[list[Point], float]:
    """Return each cluster's centroid and the fraction of points whose assignment changed."""
    cluster_stats = points.groupBy(cluster.alias("cluster")).agg(
        array(*map(avg, FEATURES)).alias("mean"),
        count_if(cluster != previous_cluster).alias("moved"),
        F.expr("count(*) AS size"),
    )
    rows = sorted(cluster_stats.collect())
    reassigned_fraction = sum(row.moved for row in rows) / max(
        sum(row.size for row in rows), 1
    )
    return [tuple(row.mean) for row in rows], reassigned_fraction


def _reseed_empty_clusters(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    while len(centroids) < len(SEGMENTS):
        min_distance = f"array_min({_squared_distances_sql(centroids)})"
        distance, *point = points.selectExpr(
            f"max(array({min_distance}, {', '.join(FEATURES)}))"
        ).first()[0]
        if not distance:
            break
        centroids = [*centroids, tuple(point)]
    return centroids


def fit_rfm_clusters(
    sources: Sources,
    as_of_date: date,
    calendar: DateRange = DEFAULT_CALENDAR,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign customers to three clusters using k-means on the standardised RFM features.

    Clusters are initialised from the rule-based segments, so they are reproducible and never fit
    worse than those segments. Iteration stops once the fraction of customers that would be
    reassigned is at most ``tolerance``. Convergence is guaranteed because every iteration reduces
    the sum of squared distances.
    """
    rfm = compute_rfm_as_of(get_order_values(sources, calendar), as_of_date).drop(
        "bought_again"
    )
    points = _standardise_features(Scratch(sources.spark).keep(rfm))
    cluster = (
        array_position(lit(list(SEGMENTS)), customer_segment(*RFM_COLUMNS)) - 1
    ).cast("int")
    centroids, _ = _update_centroids(points, cluster, cluster)
    while centroids:
        nearest_cluster = _nearest_centroid(_reseed_empty_clusters(points, centroids))
        centroids, reassigned_fraction = _update_centroids(
            points, nearest_cluster, cluster
        )
        if reassigned_fraction <= tolerance:
            break
        cluster = nearest_cluster
    return points.select("nk_cliente", *RFM_COLUMNS, cluster.alias("cluster_id"))


def predict_repeat_purchase(
    sources: Sources,
    training_date: date,
    scoring_date: date,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> DataFrame:
    """Predict each customer's ``probability`` of ordering again within a year of ``scoring_date``.

    A logistic regression is trained on features as of ``training_date``, with labels from the
    following year, which must end by ``scoring_date``. The output includes the scored customers'
    actual ``bought_again`` outcome for model evaluation.
    """
    if (
        training_date.year + 1,
        training_date.month,
        training_date.day,
    ) > scoring_date.timetuple()[:3]:
        raise ValueError("the training year must end by the day of scoring")
    scratch = Scratch(sources.spark)
    orders = get_order_values(sources, calendar).select(
        "nk_cliente", "data_venda", "order_value"
    )
    orders = scratch.keep(orders)
    features = {name: F.expr(expr) for name, expr in FEATURES.items()}
    training_df = compute_rfm_as_of(orders, training_date).withColumns(features)
    training_df = scratch.keep(
        training_df.withColumn("label", F.expr("double(bought_again)"))
    )
    scoring_df = compute_rfm_as_of(orders, scoring_date)

    repeat_rate = training_df.agg(avg("label")).first()[0]
    if repeat_rate in (None, 0, 1):
        # Fitting requires both classes, so fall back to a constant probability.
        fallback_probability = 0.5 if repeat_rate is None else repeat_rate
        return scoring_df.withColumn("probability", lit(fallback_probability))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        assembler.transform(training_df)
    )
    terms = zip(model.coefficients.toArray().tolist(), features.values(), strict=True)
    log_odds = sum(
        (weight * feature for weight, feature in terms), lit(model.intercept)
    )
    return scoring_df.withColumn("probability", 1 / (1 + exp(-log_odds)))
