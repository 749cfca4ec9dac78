"""Normalise journal rows into vacancy versions, the input to every mart and analysis.

Each payload is parsed at most once, in the task that scans it, and is never shuffled.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.json_fields import with_json_fields
from hirescope.functions.text import UNKNOWN
from hirescope.functions.times import business_day
from hirescope.operators.broadcasts import broadcast_if_small, try_prefilter_by_keys
from hirescope.operators.latest import latest_per_key
from hirescope.state.attributes import STANDARD_ATTRIBUTES, Attribute

# Chronological sort order for a vacancy's versions. `raw_id` is unique, so there are no ties.
VERSION_ORDER = ("event_at", "ingested_at", "raw_id")


def with_event_time(journal: DataFrame) -> DataFrame:
    """Add `event_at` and `event_dt` from the modification time, falling back to ingest time."""
    event_at = F.coalesce("source_modified_at", "ingested_at")
    return journal.withColumns(
        {"event_at": event_at, "event_dt": business_day(event_at)}
    )


def get_all_versions(
    journal: DataFrame, attributes: Sequence[Attribute] = STANDARD_ATTRIBUTES
) -> DataFrame:
    """Return all journal rows with event times, replacing the payload with attribute columns."""
    return with_derived_columns(
        with_payload_fields(with_event_time(journal), attributes), attributes
    )


def get_latest_versions(
    journal: DataFrame,
    attributes: Sequence[Attribute] = STANDARD_ATTRIBUTES,
    order_by: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the latest version of each vacancy, normalised as in `get_all_versions`.

    Nulls are never filled from older versions.

    Version ordering does not depend on the payload. If the journal is small enough to broadcast
    the latest versions' ids, only those rows are parsed; otherwise all rows are parsed and only
    the required fields are shuffled.
    """
    events = with_event_time(journal)
    latest_events = latest_per_key(events, ["vacancy_id"], order_by)
    prefiltered = try_prefilter_by_keys(
        events, F.col("raw_id"), latest_events, bounded_by=journal
    )
    if prefiltered is None:
        latest = latest_per_key(
            with_payload_fields(events, attributes), ["vacancy_id"], order_by
        )
    else:
        latest = with_payload_fields(prefiltered, attributes)
    return with_derived_columns(latest, attributes)


def prune_superseded_versions(
    journal: DataFrame, since: date, *, keep_first: bool = True
) -> DataFrame:
    """Drop versions that cannot affect results from `since` onwards, if pruning is cheap.

    The pruned journal yields the same state, and the same snapshots from the day before `since`
    onwards. With `keep_first=False`, older vacancies may get a later first-seen time.
    """
    date_bucket = F.greatest("event_dt", F.lit(since - timedelta(days=1)))
    bounds = (
        [F.max("event_at"), F.min("event_at")] if keep_first else [F.max("event_at")]
    )
    events = with_event_time(journal)
    retained_keys = (
        events.groupBy("vacancy_id", date_bucket)
        .agg(F.array_distinct(F.array(*bounds)).alias("ends"))
        .withColumn("event_at", F.explode("ends"))
    )
    pruned = try_prefilter_by_keys(
        events, F.xxhash64("vacancy_id", "event_at"), retained_keys, bounded_by=journal
    )
    return journal if pruned is None else pruned


def with_status(versions: DataFrame, status_map: DataFrame) -> DataFrame:
    """Look up each row's `status_key`. An unmapped status is 'UNKNOWN' with a null `is_active`."""
    lookup = broadcast_if_small(status_map).withColumnRenamed(
        "status_raw_norm", "status_key"
    )
    status = F.coalesce("status_norm", F.lit(UNKNOWN))
    return versions.join(lookup, "status_key", "left").withColumn("status_norm", status)


def get_first_seen(journal: DataFrame) -> DataFrame:
    """Return each vacancy's earliest event time as `first_seen_at`, without reading payloads."""
    events = with_event_time(journal)
    return events.groupBy("vacancy_id").agg(F.min("event_at").alias("first_seen_at"))


def with_payload_fields(
    journal: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Extract the JSON fields required by the attributes and drop the payload."""
    paths = {name: path for attr in attributes for name, path in attr.fields.items()}
    types = {
        name: data_type for attr in attributes for name, data_type in attr.types.items()
    }
    return with_json_fields(journal, "payload", paths, types).drop("payload")


def with_derived_columns(
    parsed: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Add the columns that the attributes derive from their fields."""
    for attribute in attributes:
        parsed = attribute.derive(parsed)
    return parsed
