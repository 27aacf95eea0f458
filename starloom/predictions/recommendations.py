"""Track recommendations based on popularity overall and within each customer's genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.model import views
from starloom.model.shops import MUSIC, ShopTables
from starloom.operators.ranking import top_k, with_group_position
from starloom.sources.scratch import materialize

# Pseudo-count added to a customer's purchase count to weight overall popularity.
PRIOR_PURCHASES = 5
# Page size for retrieving candidates from a popularity ranking. Does not affect the result.
PAGE = 4


def track_recommendations(
    spark: SparkSession, data_dir: str, before_year: int = 2024, k: int = 10
) -> DataFrame:
    """Recommend ``k`` new tracks per known customer, based on purchases before ``before_year``."""
    tables = ShopTables.open(spark, data_dir)
    invoices = views.headers(tables, MUSIC).filter(F.year("date") < before_year)
    matched_invoices = invoices.join(tables[MUSIC.customers], "customerid", "left_semi")
    invoice_lines = views.lines(tables, MUSIC).join(matched_invoices, "document_id")
    purchases = invoice_lines.selectExpr("customerid", "productid AS trackid")
    return recommend_tracks(
        purchases, tables[MUSIC.products].select("trackid", "genreid"), k
    )


def recommend_tracks(purchases: DataFrame, tracks: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` unpurchased tracks per ``customerid``: ``rank``, ``trackid``, ``score``.

    Tracks are ranked by buyer count, overall and per genre; ``chart`` identifies the ranking.
    Each ranking a customer has bought from gets a weight, and a track's score is the weighted sum
    of its shares of those rankings. If a customer owns n tracks in a ranking, its top n + k contain
    k candidates that beat the rest. Only those are scored, so the cost scales with purchases
    rather than with customers times tracks.

    Candidates are scored on retrieval, so only ids and scores are shuffled. The genre ranking
    yields the full score, and the overall ranking only the overall component. This is sufficient:
    a track below the cutoff in one of the customer's genres has k better candidates in that genre.
    """
    track_genres = tracks.selectExpr("trackid", "string(genreid) AS genre")
    purchased = materialize(purchases.distinct().join(track_genres, "trackid"))
    chart_expr = "explode(array_compact(array('all', genre))) AS chart"

    buyer_counts = purchased.groupBy("trackid").agg(F.count("*").alias("buyers"))
    popularity = track_genres.join(buyer_counts, "trackid", "left").fillna(
        {"buyers": 0}
    )
    entries = popularity.selectExpr("trackid", "buyers", chart_expr)
    ranked = with_group_position(
        entries, ["chart"], [F.desc("buyers"), "trackid"], "buyers"
    )
    share = F.expr("buyers / greatest(group_total, 1)")
    is_overall = F.col("chart") == "all"
    rankings = ranked.select(
        "chart",
        F.expr(f"(position - 1) div {PAGE} AS page"),
        "trackid",
        F.max(F.when(is_overall, share))
        .over(Window.partitionBy("trackid"))
        .alias("overall_share"),
        F.when(is_overall, 0.0).otherwise(share).alias("genre_share"),
    )

    counts = (
        purchased.selectExpr("customerid", chart_expr)
        .groupBy("customerid", "chart")
        .count()
    )
    total_purchases = F.max("count").over(Window.partitionBy("customerid"))
    affinity = materialize(counts.withColumn("purchases", total_purchases))
    pages = affinity.selectExpr(
        "*", f"explode(sequence(0, (count + {k - 1}) div {PAGE})) AS page"
    )
    score = f"(purchases + {PRIOR_PURCHASES}) * overall_share + (count - 0.5D) * genre_share"
    candidates = pages.join(materialize(rankings), ["chart", "page"]).selectExpr(
        "customerid", "trackid", f"{score} AS score"
    )
    unpurchased = candidates.join(purchased, ["customerid", "trackid"], "left_anti")
    scored = unpurchased.groupBy("customerid", "trackid").agg(
        F.max("score").alias("score")
    )
    recommendations = top_k(scored, ["customerid"], [F.desc("score"), "trackid"], k)
    return recommendations.select("customerid", "rank", "trackid", "score")
