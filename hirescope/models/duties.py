"""Term profiles for groups of job titles, built from their vacancies' duty descriptions.

Profiles use shares of vacancies rather than counts, so they are independent of market size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.operators.broadcasts import broadcast_if_small
from hirescope.sources.scratch import materialize

# A term is fully supported when the ratio of its target rate to its source rate reaches this value.
FULL_SUPPORT_RATIO = 0.25
# Minimum weighted share of a group's distinctive terms that the target must support for a merge.
MIN_SUPPORT = 0.5


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase words, keeping hyphens and replacing 'ё' with 'е'."""
    normalised_text = F.translate(F.lower(F.coalesce(text, F.lit(""))), "ё", "е")
    return F.regexp_extract_all(
        normalised_text, F.lit(r"\p{L}[\p{L}+#]*(?:-\p{L}++)*+"), 0
    )


@dataclass(frozen=True)
class Duties:
    """Document frequencies of each `term`: counts per `title_id` and `field`, and overall rates.

    Every vacancy with duties also gets an empty sentinel term, used to count those vacancies.
    """

    usage: DataFrame
    overall: DataFrame

    @classmethod
    def of(cls, vacancies_df: DataFrame) -> "Duties":
        """Compute document frequencies from the vacancies' `duty` column."""
        terms = F.array_union(tokenize_words(F.col("duty")), F.array(F.lit("")))
        usage_df = materialize(
            vacancies_df.filter(F.col("duty").rlike(r"\p{L}"))
            .select("title_id", "field", F.explode(terms).alias("term"))
            .groupBy("title_id", "field", "term")
            .count()
        )
        total_vacancies = usage_df.filter("term = ''").select(F.sum("count")).scalar()
        overall_df = usage_df.groupBy("term").agg(F.sum("count").alias("count"))
        rate = (F.col("count") / total_vacancies).alias("overall_rate")
        return cls(usage_df, materialize(overall_df.select("term", rate)))

    def profiles(self, unit_col: str, titles_df: DataFrame | None = None) -> DataFrame:
        """Compute the document frequency `rate` and distinctiveness `weight` per `unit` and `term`.

        `unit_col` is either "field" or a column of `titles_df` that groups the titles.
        """
        usage_df = self.usage
        if titles_df is not None:
            usage_df = usage_df.join(
                titles_df.select("title_id", unit_col).distinct(), "title_id"
            )
        counts_df = usage_df.groupBy(F.col(unit_col).alias("unit"), "term").agg(
            F.sum("count").alias("count")
        )
        unit_sizes_df = counts_df.filter("term = ''").selectExpr(
            "unit", "count as vacancies"
        )
        rate = F.col("count") / F.col("vacancies")
        weight = rate * F.greatest(F.log(rate / F.col("overall_rate")), F.lit(0.0))
        return materialize(
            counts_df.join(unit_sizes_df, "unit")
            .join(broadcast_if_small(self.overall), "term")
            .select("unit", "term", rate.alias("rate"), weight.alias("weight"))
        )

    def without_conflicts(
        self, merges_df: DataFrame, unit_col: str, titles_df: DataFrame
    ) -> DataFrame:
        """Filter out merges whose `target` has too little support for the unit's duty terms.

        A merge is kept if either side has no duties or the unit has no distinctive terms.
        """
        merges_df = materialize(merges_df.select(unit_col, "target"))
        if merges_df.isEmpty():
            return merges_df
        merge_units_df = merges_df.select(
            F.explode(F.array(unit_col, "target")).alias(unit_col)
        )
        profiles_df = self.profiles(
            unit_col, titles_df.join(merge_units_df, unit_col, "left_semi")
        )
        ratio = F.zeroifnull("target_rate") / F.col("rate")
        support = F.least(ratio / FULL_SUPPORT_RATIO, F.lit(1))
        has_low_support = (
            F.sum(F.col("weight") * support) < F.sum("weight") * MIN_SUPPORT
        )
        conflicts_df = (
            _join_profile_terms(
                merges_df.withColumnRenamed(unit_col, "unit"), profiles_df, profiles_df
            )
            .groupBy(F.col("unit").alias(unit_col))
            .agg((has_low_support & (F.count("target_rate") > 0)).alias("is_conflict"))
        )
        return materialize(
            merges_df.join(conflicts_df.filter("is_conflict"), unit_col, "left_anti")
        )


def compute_cosine_similarities(
    pairs_df: DataFrame, unit_profiles_df: DataFrame, target_profiles_df: DataFrame
) -> DataFrame:
    """Compute the cosine `similarity` of the full term profiles of each (`unit`, `target`) pair."""

    def compute_norms(profiles_df: DataFrame, key_col: str) -> DataFrame:
        norm = F.sqrt(F.sum(F.pow("weight", 2))).alias(f"{key_col}_norm")
        return profiles_df.groupBy(F.col("unit").alias(key_col)).agg(norm)

    cosine = F.try_divide("product", F.col("unit_norm") * F.col("target_norm"))
    return (
        _join_profile_terms(pairs_df, unit_profiles_df, target_profiles_df)
        .groupBy("unit", "target")
        .agg(F.sum(F.col("weight") * F.col("target_weight")).alias("product"))
        .join(compute_norms(unit_profiles_df, "unit"), "unit")
        .join(compute_norms(target_profiles_df, "target"), "target")
        # Round so that floating-point summation order does not break ties.
        .select("unit", "target", F.round(F.zeroifnull(cosine), 9).alias("similarity"))
    )


def _join_profile_terms(
    pairs_df: DataFrame, unit_profiles_df: DataFrame, target_profiles_df: DataFrame
) -> DataFrame:
    target_terms_df = target_profiles_df.toDF(
        "target", "term", "target_rate", "target_weight"
    )
    return pairs_df.join(unit_profiles_df, "unit").join(
        target_terms_df, ["target", "term"], "left"
    )
