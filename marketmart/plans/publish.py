"""Publish the business reports of both layers and compare their results."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, to_json, when

from marketmart.concurrency import map_concurrently
from marketmart.operators.frames import create_literal_df, union_all
from marketmart.operators.sharing import sharing
from marketmart.reports import from_base, from_star
from marketmart.schema import Tables, TableSpec
from marketmart.sources.warehouse import Warehouse

Report = Callable[[Tables], DataFrame]

# Maps each business question to its (base layer, star layer) report builders.
REPORT_BUILDERS: dict[str, tuple[Report, Report]] = {
    "monthly_gmv": (from_base.monthly_gmv, from_star.monthly_gmv),
    "top_categories": (from_base.top_categories, from_star.top_categories),
    "freight_ratio": (from_base.freight_ratio, from_star.freight_ratio),
    "seller_state_sla": (from_base.seller_state_sla, from_star.seller_state_sla),
    "top_routes": (from_base.top_routes, from_star.top_routes),
    "seller_share": (from_base.seller_share, from_star.seller_share),
    "review_by_lateness": (from_base.review_by_lateness, from_star.review_by_lateness),
    "cancel_rate": (from_base.cancel_rate, from_star.cancel_rate),
    "payment_mix": (from_base.payment_mix, from_star.payment_mix),
    "state_reviews": (from_base.state_reviews, from_star.state_reviews),
}


def publish_reports(base: Tables, star: Tables, target: Warehouse) -> DataFrame:
    """Overwrite the twenty reports, ``<question>_base`` and ``<question>_star``, in ``target``.

    Returns one row per question: the row count of each report, the number of its rows missing from
    the other layer, and whether the layers ``agree``.
    """

    def publish_report(job: tuple[str, str, Report, Tables]) -> DataFrame:
        question, layer, build_report, tables = job
        report_df = build_report(tables)
        published_df = target.replace(
            TableSpec.of(f"{question}_{layer}", report_df), report_df
        )
        return published_df.select(
            lit(question).alias("question"),
            lit(layer).alias("layer"),
            to_json(struct(*published_df.columns)).alias("content"),
        )

    with (
        sharing(target.spark, base, from_base.SHARED_STEPS) as base,
        sharing(target.spark, star, from_star.SHARED_STEPS) as star,
    ):
        jobs = []
        for question, (base_builder, star_builder) in REPORT_BUILDERS.items():
            jobs += [
                (question, "base", base_builder, base),
                (question, "star", star_builder, star),
            ]
        return _compare_layers(
            union_all(map_concurrently(target.spark, publish_report, jobs))
        )


def _compare_layers(reports_df: DataFrame) -> DataFrame:
    base_count = col("in_base")
    star_count = col("in_star")
    comparison_df = (
        reports_df.groupBy("question", "content")
        .agg(
            count_if(col("layer") == "base").alias("in_base"),
            count_if(col("layer") == "star").alias("in_star"),
        )
        .groupBy("question")
        .agg(
            F.sum(base_count).alias("base_rows"),
            F.sum(star_count).alias("star_rows"),
            F.sum(when(star_count == 0, base_count)).alias("only_base"),
            F.sum(when(base_count == 0, star_count)).alias("only_star"),
        )
    )
    questions = create_literal_df(
        reports_df.sparkSession,
        ({"question": name} for name in REPORT_BUILDERS),
        "question string",
    )
    return (
        questions.join(comparison_df, "question", "left")
        .fillna(0)
        .withColumn("agree", col("only_base") + col("only_star") == 0)
    )
