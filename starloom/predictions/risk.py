"""Risk scores for customer churn and late shipments."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import folded
from starloom.model import views
from starloom.model.shops import MUSIC, ShopTables
from starloom.reports.orders import get_shipments
from starloom.sources.scratch import materialize

# Customer features as of the start of a year; ``age`` is an invoice's age in days.
CHURN_FEATURES = {
    "recency": "log1p(min(age))",
    "years_silent": "least(min(age) / 365, 3)",
    "tenure": "log1p(least(max(age), 3650))",
    "invoices_ever": "log1p(count(age))",
    "invoices_last_year": "log1p(count_if(age <= 365))",
    "invoices_last_quarter": "log1p(count_if(age <= 91))",
    "invoices_overdue": "log1p(min(age) * count(age) / (max(age) - min(age) + 180))",
}

# Lead time beyond this many days does not further reduce the risk of a late shipment.
MAX_LEAD_TIME_DAYS = 60


def customer_churn_scores(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return the churn probability and actual outcome for each existing music customer.

    Churn means no purchases in ``year``. The model is trained on the previous year's snapshot,
    so no invoice from ``year`` or later leaks into its features or training labels.
    """
    tables = ShopTables.open(spark, data_dir)
    invoices = views.deduplicate_with_counts(
        views.headers(tables, MUSIC), "document_id"
    )
    with_age = invoices.selectExpr(
        "*", f"explode(array({year - 1}, {year})) AS year"
    ).selectExpr(
        "*", "if(year(date) < year, datediff(make_date(year, 1, 1), date), NULL) AS age"
    )
    snapshots = with_age.groupBy("customerid", "year").agg(
        F.count("age").alias("invoices_before"),
        F.expr("count_if(year(date) = year) = 0 AS churned"),
        *(F.expr(feature).alias(name) for name, feature in CHURN_FEATURES.items()),
    )
    buyers = snapshots.filter("invoices_before > 0")
    dataset = materialize(buyers.join(views.customers(tables, MUSIC), "customerid"))

    train_df = dataset.filter(F.col("year") < year).selectExpr(
        "*", "churned AS label", "1 AS weight"
    )
    assembler = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="features")
    scored = with_predicted_probability(
        dataset.filter(F.col("year") == year), train_df, assembler
    )
    return scored.selectExpr(
        "customer_id", "invoices_before", "churned", "probability AS churn_probability"
    )


def late_shipment_scores(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return the late-shipment probability and actual outcome for each order from ``year`` on.

    The model is trained on earlier orders and uses only features available at order time.
    Identical examples are aggregated into weighted rows, so duplicates add no training cost.
    """
    orders = get_shipments(ShopTables.open(spark, data_dir)).filter("due IS NOT NULL")
    lead_time = f"greatest(-1, least(datediff(due, date), {MAX_LEAD_TIME_DAYS}))"
    features = {
        "carrier": F.expr("coalesce(string(shipvia), '')"),
        "country": folded("shipcountry"),
        "month": F.expr("string(month(date))"),
        "allowance": F.expr(f"string({lead_time})"),
        "log_allowance": F.expr(f"ln({lead_time} + 2)"),
    }
    dataset = materialize(
        orders.withColumns(features).select(
            F.col("document_id").alias("orderid"),
            F.expr("shipped > due AS late"),
            (F.col("date") >= date(year, 1, 1)).alias("is_new"),
            *features,
        )
    )
    labelled = dataset.filter("NOT is_new AND late IS NOT NULL").withColumnRenamed(
        "late", "label"
    )
    train_df = labelled.groupBy("label", *features).agg(F.count("*").alias("weight"))
    hasher = FeatureHasher(
        numFeatures=4096, inputCols=list(features), outputCol="features"
    )
    scored = with_predicted_probability(
        dataset.filter("is_new"), materialize(train_df), hasher
    )
    return scored.selectExpr("orderid", "late", "probability AS late_probability")


def with_predicted_probability(
    df: DataFrame, train_df: DataFrame, transformer: Transformer
) -> DataFrame:
    """Fit a weighted logistic regression on ``train_df`` and add its ``probability`` to ``df``.

    If either class is missing from the training data, all rows get the smoothed positive rate.
    """
    positive, total = train_df.selectExpr(
        "coalesce(sum(if(label, weight, 0)), 0)", "coalesce(sum(weight), 0)"
    ).first()
    if positive in (0, total):
        return df.withColumn("probability", F.lit((positive + 1) / (total + 2)))
    lr = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50, tol=1e-4)
    model = lr.fit(
        transformer.transform(train_df.withColumn("label", F.expr("double(label)")))
    )
    # Clear the training summary: it references the session, which Spark 4.1 cannot serialise
    # for executors once that session has observed metrics.
    model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    scored = model.transform(transformer.transform(df))
    probability = F.round(vector_to_array("probability")[1], 6)
    return scored.select(*df.columns, probability.alias("probability"))
