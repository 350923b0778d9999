"""Behavioural vendor segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from duebook.functions.expressions import derive, aliased_columns
from duebook.sources.scratch import materialize

_MEAN_AMOUNT = (
    "try_divide(double(sum(abs(invoice_amount_usd))), count(invoice_amount_usd))"
)

FEATURES = {
    "log_invoices": "ln(count(*))",
    "log_amount": f"coalesce(log1p({_MEAN_AMOUNT}), 0)",
    "late_share": "count_if(late_payment_flag) / count(*)",
    "overdue_share": "count_if(is_overdue) / count(*)",
}


def vendor_segments(
    invoices: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each vendor's volume, invoice size, late share, overdue share and k-means ``segment``.

    Features are standardised before clustering so that they carry equal weight.
    """
    vendors = materialize(
        invoices.where("vendor_num IS NOT NULL")
        .groupBy("vendor_num")
        .agg(*aliased_columns(**FEATURES))
    )
    stat_exprs = {
        name: f"struct(avg({name}) AS mean, stddev_pop({name}) AS spread)"
        for name in FEATURES
    }
    stats = vendors.agg(*aliased_columns(vendors="count(*)", **stat_exprs)).first()
    if not stats.vendors:
        return derive(vendors, segment="0")

    scaled_columns = [
        (col(name) - stats[name].mean) / (stats[name].spread or 1.0)
        for name in FEATURES
    ]
    feature_vectors = vendors.withColumn(
        "features", array_to_vector(array(*scaled_columns))
    )
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        feature_vectors
    )
    return model.transform(feature_vectors).drop("features")
