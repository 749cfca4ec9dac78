"""Seven-day forecast of new vacancies per region."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numbers import flag
from hirescope.sources.scratch import materialize
from hirescope.state.attributes import REGION
from hirescope.state.versions import get_latest_versions, with_event_time

HORIZON_DAYS = 7
BASELINE_DAYS = 28

# Exponential decay factor: the weight of a day relative to the same weekday one week later.
_WEEKLY_DECAY = 0.6
# Regional shares drift slowly and are noisy, so they are smoothed over a longer history.
_SHARE_DECAY = 0.9


def count_new_vacancies(journal_df: DataFrame) -> DataFrame:
    """Count `new` vacancies per region and first-seen date (`dt`)."""
    # Use the latest version from each vacancy's first day.
    events_df = with_event_time(journal_df).withColumn(
        "earliness", -F.unix_date("event_dt")
    )
    first_day_df = get_latest_versions(
        events_df, [REGION], ["earliness", "event_at", "raw_id"]
    )
    first_seen_dt = F.col("event_dt").alias("dt")
    return first_day_df.groupBy("region_norm", first_seen_dt).agg(
        F.count("*").alias("new")
    )


def forecast_new_vacancies(counts_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return daily forecast, baseline and actual counts by region for the week after `cutoff_date`.

    Individual regions are too small to show weekly seasonality, so the market-wide level is
    estimated per weekday as an exponentially weighted mean, then allocated to regions by share.
    """
    counts_df = materialize(
        counts_df.filter(F.col("dt") <= cutoff_date + timedelta(days=HORIZON_DAYS))
    )
    new_count = F.col("new")
    age_days = F.date_diff(F.lit(cutoff_date), "dt")
    history_df = counts_df.filter(age_days >= 0)

    def decayed_sum(decay: float) -> Column:
        return F.sum(new_count * F.pow(decay, F.floor(age_days / 7)))

    regions_df = history_df.groupBy("region_norm").agg(
        (F.sum(new_count * flag(age_days < BASELINE_DAYS)) / BASELINE_DAYS).alias(
            "baseline_new"
        ),
        decayed_sum(_SHARE_DECAY).alias("volume"),
    )
    weekday = F.weekday("dt").alias("weekday")
    weekday_levels_df = history_df.groupBy(weekday).agg(
        decayed_sum(_WEEKLY_DECAY).alias("level")
    )
    region_share = F.try_divide(
        "volume", history_df.select(decayed_sum(_SHARE_DECAY)).scalar()
    )
    # Missing days count as 0, so sum the weights over all weeks since the first observed day.
    num_weeks = F.floor(F.date_diff("dt", history_df.select(F.min("dt")).scalar()) / 7)
    total_weight = (1 - F.pow(_WEEKLY_DECAY, num_weeks)) / (1 - _WEEKLY_DECAY)
    forecast_dates = [
        cutoff_date + timedelta(days=offset + 1) for offset in range(HORIZON_DAYS)
    ]
    return (
        regions_df.withColumn("dt", F.explode(F.lit(forecast_dates)))
        .join(weekday_levels_df, F.weekday("dt") == F.col("weekday"), "left")
        .join(counts_df, ["region_norm", "dt"], "left")
        .select(
            "region_norm",
            "dt",
            F.zeroifnull(new_count).alias("actual_new"),
            "baseline_new",
            F.zeroifnull(region_share * F.try_divide("level", total_weight)).alias(
                "forecast_new"
            ),
        )
    )
