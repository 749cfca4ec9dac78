"""Pay indices by region and profession, each controlling for the other.

Log salary is modelled as the global mean plus a region effect and a profession effect, with a
ridge penalty per vacancy. Vacancies are aggregated to sufficient statistics: a count and a sum
per region-profession pair. Region effects have a closed form given the profession effects, which
are solved for by preconditioned conjugate gradients. Each iteration joins the pairs with one
materialized table and collects three scalars to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.salary import has_plausible_rouble_salary
from hirescope.operators.cards import union_by_name
from hirescope.sources.scratch import materialize

RIDGE_PENALTY = 0.01
DIMENSIONS = ("region", "profession")

# The penalty keeps the condition number near 50, so the worst case needs about 100 iterations.
_MAX_ITERATIONS = 500


def compute_pay_indices(state_df: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Compute each region's and profession's `pay_index` and count of active rouble vacancies.

    The solver converges when no member's mean residual, including the penalty, exceeds `tolerance`.
    """
    pairs_df = materialize(
        state_df.filter(F.col("is_active") & has_plausible_rouble_salary())
        .groupBy(
            *(F.col(f"{dimension}_norm").alias(dimension) for dimension in DIMENSIONS)
        )
        .agg(
            F.count("*").alias("vacancies"), F.sum(F.log("salary_mid")).alias("log_pay")
        )
    )
    (mean_log_pay,) = pairs_df.agg(F.sum("log_pay") / F.sum("vacancies")).first()
    centred_log_pay = F.col("log_pay") - F.col("vacancies") * (mean_log_pay or 0.0)
    profession_effects_df = _fit_profession_effects(
        pairs_df, centred_log_pay, tolerance
    )
    residual = centred_log_pay - F.col("vacancies") * F.col("effect")
    region_effects_df = _fit_region_effects(
        pairs_df.join(profession_effects_df, "profession"), residual
    )
    return union_by_name(
        *(
            effects_df.select(
                F.lit(dimension).alias("dimension"),
                F.col(dimension).alias("member"),
                "vacancy_count",
                F.exp("effect").alias("pay_index"),
            )
            for dimension, effects_df in zip(
                DIMENSIONS, (region_effects_df, profession_effects_df)
            )
        )
    )


def _fit_region_effects(pairs_df: DataFrame, log_pay_sum: Column) -> DataFrame:
    """Compute each region's closed-form ridge `effect` from per-pair sums of log pay."""
    return pairs_df.groupBy("region").agg(
        F.sum("vacancies").alias("vacancy_count"),
        (F.sum(log_pay_sum) / F.sum("vacancies") / (1 + RIDGE_PENALTY)).alias("effect"),
    )


def _fit_profession_effects(
    pairs_df: DataFrame, centred_log_pay: Column, tolerance: float
) -> DataFrame:
    """Fit profession effects by Chronopoulos-Gear conjugate gradients (one reduction per step)."""
    pair_vacancies = F.col("vacancies")
    residual = F.col("residual")
    region_contribution = pair_vacancies * F.col("effect")
    # The update to one profession's effect if all other effects were held fixed.
    precond_residual = residual / F.col("vacancy_count") / (1 + RIDGE_PENALTY)
    professions_df = (
        pairs_df.join(_fit_region_effects(pairs_df, centred_log_pay), "region")
        .groupBy("profession")
        .agg(
            F.sum(pair_vacancies).alias("vacancy_count"),
            F.sum(centred_log_pay - region_contribution).alias("residual"),
        )
        .withColumns(
            dict.fromkeys(("effect", "direction", "direction_response"), F.lit(0.0))
        )
    )
    prev_sq_norm, step_size = float("inf"), 1.0
    for _ in range(_MAX_ITERATIONS):
        region_effects_df = _fit_region_effects(
            pairs_df.join(professions_df, "profession"),
            pair_vacancies * precond_residual,
        )
        region_contributions_df = (
            pairs_df.join(region_effects_df, "region")
            .groupBy("profession")
            .agg(F.sum(region_contribution).alias("absorbed"))
        )
        professions_df = materialize(
            professions_df.join(region_contributions_df, "profession")
        )
        matvec = residual - F.col("absorbed")
        max_residual, sq_norm, curvature = professions_df.agg(
            F.zeroifnull(F.max(F.abs(precond_residual))),
            F.sum(precond_residual * residual),
            F.sum(precond_residual * matvec),
        ).first()
        if max_residual <= tolerance:
            return professions_df.select("profession", "vacancy_count", "effect")
        beta = sq_norm / prev_sq_norm
        step_size = sq_norm / (curvature - beta * sq_norm / step_size)
        prev_sq_norm = sq_norm
        direction_updates = {
            "direction": precond_residual + beta * F.col("direction"),
            "direction_response": matvec + beta * F.col("direction_response"),
        }
        solution_updates = {
            "effect": F.col("effect") + step_size * F.col("direction"),
            "residual": residual - step_size * F.col("direction_response"),
        }
        professions_df = (
            professions_df.withColumns(direction_updates)
            .withColumns(solution_updates)
            .drop("absorbed")
        )
    raise ArithmeticError(f"the pay indices did not settle to within {tolerance}")
