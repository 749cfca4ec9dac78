"""Employer entity resolution and market concentration metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import prefix_with_label, non_empty, non_null_array
from hirescope.marts.market import MARKET_GROUPS
from hirescope.operators.cards import union_by_name
from hirescope.operators.graph import find_connected_components
from hirescope.operators.lookups import skew_aware_join
from hirescope.sources.scratch import materialize

IDENTIFIER_PREFIXES = {
    "company_inn": "inn:",
    "company_code": "code:",
    "company_id": "id:",
}


def group_company_identifiers(versions: DataFrame) -> DataFrame:
    """Group company identifiers into connected components by co-occurrence in a version."""
    identifiers = [
        prefix_with_label(p, non_empty(F.trim(name)))
        for name, p in IDENTIFIER_PREFIXES.items()
    ]
    # A version's identifiers all share one component, so use the smallest as its representative.
    mentions = materialize(
        versions.select("vacancy_id", *IDENTIFIER_PREFIXES)
        .distinct()
        .select(
            "vacancy_id",
            F.least(*identifiers).alias("a"),
            non_null_array(*identifiers).alias("named"),
        )
        .filter(F.col("a").isNotNull())
    )
    edges = mentions.select("a", F.explode("named").alias("b"))
    components = find_connected_components(edges)

    def with_group(df: DataFrame) -> DataFrame:
        joined = skew_aware_join(df, components, "node", "left")
        return joined.withColumn("group", F.coalesce("group", "node"))

    members = materialize(with_group(edges.select(F.col("b").alias("node")).distinct()))
    vacancies = with_group(mentions.withColumnRenamed("a", "node")).select(
        "group", "vacancy_id"
    )
    group_sizes = materialize(
        union_by_name(members, vacancies.distinct())
        .groupBy("group")
        .agg(
            F.count("node").alias("group_size"),
            F.count("vacancy_id").alias("group_vacancies"),
        )
    )
    return skew_aware_join(members, group_sizes, "group").selectExpr(
        "node as identifier", "group as group_id", "group_size", "group_vacancies"
    )


def compute_employer_concentration(daily_snapshot: DataFrame) -> DataFrame:
    """Compute the HHI and top employer's share of active vacancies per region and profession."""
    employer_vacancies = F.col("count")
    market_vacancies = F.sum("count")
    return (
        daily_snapshot.filter("is_active")
        .groupBy(*MARKET_GROUPS, "employer_key")
        .count()
        .groupBy(*MARKET_GROUPS)
        .agg(
            market_vacancies.alias("active_vacancies"),
            F.count("*").alias("employer_count"),
            F.min_by(
                "employer_key", F.struct(-employer_vacancies, "employer_key")
            ).alias("top_employer_key"),
            (F.max(employer_vacancies) / market_vacancies).alias("top_share"),
            (F.sum(F.pow(employer_vacancies, 2)) / F.pow(market_vacancies, 2)).alias(
                "hhi"
            ),
        )
    )
