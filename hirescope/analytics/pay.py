"""Salary benchmarking by employer and skill, and salary outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.json_fields import extract_string_elements
from hirescope.functions.numbers import MONEY_TYPE, percent
from hirescope.functions.salary import ROUBLE
from hirescope.functions.text import folded
from hirescope.marts.market import MARKET_GROUPS
from hirescope.operators.broadcasts import broadcast_if_small
from hirescope.operators.ordered import find_hot_keys
from hirescope.operators.percentiles import count_by_values, weighted_percentiles
from hirescope.operators.ranking import top_per_group
from hirescope.sources.scratch import materialize

MIN_PEERS = 20
OUTLIER_FACTOR = 5
TOP_SKILLS = 10


def compare_salaries_to_market(state: DataFrame) -> DataFrame:
    """Compare the rouble salaries of each employer's active vacancies with their market medians."""
    salary = F.col("salary_mid")
    median = F.col("market_median")
    frequency = F.col("copies")
    salaried = state.filter(
        F.col("is_active") & (F.col("currency") == ROUBLE) & (salary > 0)
    )
    salary_counts = materialize(
        count_by_values(salaried, ["employer_key", *MARKET_GROUPS, "salary_mid"])
    )
    market_salary_counts = salary_counts.groupBy(*MARKET_GROUPS, salary).agg(
        F.sum(frequency).alias("copies")
    )
    medians = materialize(
        weighted_percentiles(
            market_salary_counts,
            MARKET_GROUPS,
            "salary_mid",
            "copies",
            {"market_median": 50},
        )
    )
    ratios = salary_counts.join(
        broadcast_if_small(medians), list(MARKET_GROUPS)
    ).withColumn("ratio", salary.cast("double") / median.cast("double"))
    return weighted_percentiles(
        ratios,
        ["employer_key"],
        "ratio",
        "copies",
        {"median_pay_ratio": 50},
        also=[
            F.count_distinct(*MARKET_GROUPS).alias("market_count"),
            F.sum(F.when(salary > median, frequency).otherwise(0)).alias(
                "above_market_count"
            ),
        ],
        hot=find_hot_keys(salary_counts, ["employer_key"]),
    ).selectExpr(
        "employer_key",
        "value_count as vacancy_count",
        "market_count",
        "above_market_count",
        "median_pay_ratio",
    )


def find_salary_outliers(state: DataFrame) -> DataFrame:
    """Find vacancies paying far above or below the median for their profession and currency."""
    peer_cols = ["profession_norm", "currency"]
    salary = F.col("salary_mid")
    median = F.col("peer_median")
    salaried = materialize(
        state.filter(salary.isNotNull()).select("vacancy_id", *peer_cols, salary)
    )
    salary_counts = count_by_values(salaried, [*peer_cols, "salary_mid"])
    medians = materialize(
        weighted_percentiles(
            salary_counts, peer_cols, "salary_mid", "copies", {"peer_median": 50}
        )
        .select(
            *peer_cols,
            F.col("value_count").alias("peer_count"),
            median.cast(MONEY_TYPE)
        )
        .filter(F.col("peer_count") >= MIN_PEERS)
    )
    is_high = salary > median * OUTLIER_FACTOR
    is_low = salary * OUTLIER_FACTOR < median
    direction = F.when(is_high, "high").otherwise("low").alias("direction")
    return (
        salaried.join(broadcast_if_small(medians), peer_cols)
        .filter(is_high | is_low)
        .select(*salaried.columns, "peer_count", median, direction)
    )


def get_top_skills(state: DataFrame, top_n: int = TOP_SKILLS) -> DataFrame:
    """Return each profession's top skills by active vacancy count, with share and median salary."""
    skills = F.transform(extract_string_elements(F.col("skills")), folded)
    # Give every vacancy exactly one empty-string sentinel skill to count the profession total.
    skill = F.explode(F.array_union(skills, F.array(F.lit("")))).alias("skill")
    salary_rub = F.when(F.col("currency") == ROUBLE, F.col("salary_mid")).alias("pay")
    group_cols = ["profession_norm", "skill"]
    vacancy_skills = state.filter("is_active").select(
        "profession_norm", skill, salary_rub
    )
    salary_counts = materialize(count_by_values(vacancy_skills, [*group_cols, "pay"]))
    is_total = F.col("skill") == ""
    totals = (
        salary_counts.filter(is_total)
        .groupBy("profession_norm")
        .agg(F.sum("copies").alias("active"))
    )
    skill_metrics = weighted_percentiles(
        salary_counts.filter(~is_total),
        group_cols,
        "pay",
        "copies",
        {"median_pay": 50},
        also=[F.sum("copies").alias("vacancy_count")],
    )
    return (
        top_per_group(
            skill_metrics, ["profession_norm"], "vacancy_count", "skill", top_n
        )
        .join(totals, "profession_norm")
        .select(
            "profession_norm",
            "rank_no",
            "skill",
            "vacancy_count",
            percent(F.col("vacancy_count"), F.col("active")).alias("share_pct"),
            F.col("median_pay").cast(MONEY_TYPE).alias("median_salary_rub"),
        )
    )
