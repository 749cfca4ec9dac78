"""Detection of vacancies that were closed and reposted under a new id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import folded
from hirescope.functions.times import within_hours
from hirescope.operators.cards import union_by_name
from hirescope.operators.graph import find_forest_roots
from hirescope.operators.lookups import skew_aware_join
from hirescope.operators.ordered import find_hot_keys, prefix_min, ordered_scan
from hirescope.sources.scratch import materialize

REPOST_WITHIN_HOURS = 336


def find_repost_links(
    state: DataFrame, first_seen: DataFrame, max_hours: int = REPOST_WITHIN_HOURS
) -> DataFrame:
    """Link each vacancy to the latest one closed within `max_hours` before it was first seen.

    This is an as-of join on employer, region and title. Closure and first-seen events are unioned
    and scanned in time order per key, which avoids generating vacancy pairs.
    """
    match_cols = ["employer_key", "region_norm", "title"]
    closed_at = F.when(~F.col("is_active"), F.col("source_modified_at")).alias(
        "closed_at"
    )
    vacancies = materialize(
        state.withColumn("title", folded(F.col("title")))
        .filter(F.col("title") != "")
        .select("vacancy_id", *match_cols, closed_at)
        .join(first_seen, "vacancy_id")
    )
    first_seen_events = vacancies.select(
        *match_cols, "vacancy_id", F.col("first_seen_at").alias("at")
    )
    # The minimum struct is the latest closure, with ties broken by lowest id. First-seen events
    # have a null struct and sort first at equal timestamps, so only strictly earlier closures match.
    closure = F.struct(
        (-F.unix_micros("closed_at")).alias("age"), "vacancy_id", "closed_at"
    )
    closure_events = vacancies.filter(F.col("closed_at").isNotNull()).select(
        *match_cols,
        "vacancy_id",
        F.col("closed_at").alias("at"),
        closure.alias("closing")
    )
    timeline = ordered_scan(
        union_by_name(first_seen_events, closure_events),
        match_cols,
        ["at", "closing", "vacancy_id"],
        find_hot_keys(vacancies, match_cols),
        latest=prefix_min(F.col("closing")),
    )
    is_recent = within_hours(F.col("latest.closed_at"), F.col("at"), max_hours)
    return timeline.filter(F.col("closing").isNull() & is_recent).select(
        "vacancy_id",
        "employer_key",
        F.col("at").alias("first_seen_at"),
        F.col("latest.vacancy_id").alias("previous_vacancy_id"),
        F.col("latest.closed_at").alias("previous_closed_at"),
    )


def resolve_repost_chains(links: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Resolve each linked vacancy to the root posting of its repost chain, at any depth."""
    reposts = find_forest_roots(
        links.selectExpr("vacancy_id as node", "previous_vacancy_id as parent")
    )
    root_stats = materialize(
        reposts.groupBy("root")
        .agg((F.count("*") + 1).alias("family_size"))
        .join(first_seen.withColumnRenamed("vacancy_id", "root"), "root")
    )
    root_nodes = root_stats.withColumns({"node": F.col("root"), "depth": F.lit(0)})
    return union_by_name(
        skew_aware_join(reposts, root_stats, "root"), root_nodes
    ).select(
        F.col("node").alias("vacancy_id"),
        F.col("root").alias("root_vacancy_id"),
        F.col("depth").cast("int"),
        "family_size",
        F.col("first_seen_at").alias("root_first_seen_at"),
    )
