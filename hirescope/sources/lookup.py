"""Fetching versions from the stored journal without reading all of it.

The journal is filed by the day that a version key names, so keys lead straight to their folders.
The other conditions reach the files' statistics, which skip most of the rest: a file holds one day
of modification from one append, and so few runs and ingest times, and is sorted by region.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.sources.schemas import JOURNAL, VERSION_KEY
from hirescope.sources.scratch import materialize
from hirescope.sources.warehouse import Release


def find_versions(
    release: Release,
    *,
    run_id: str | None = None,
    ingested: tuple[datetime, datetime] | None = None,
    modified: tuple[datetime, datetime] | None = None,
    region_code: str | None = None,
    version_keys: DataFrame | None = None,
) -> DataFrame:
    """The journal rows that meet all the given conditions.

    A time range includes its start and not its end, and the region code is the one that was sent.
    A key that is asked for twice gives its version once.
    """
    if version_keys is None:
        versions = release.read(JOURNAL)
    else:
        # Written down, the keys have a known size, so they are broadcast only if they are few.
        keys = materialize(version_keys.select(*VERSION_KEY).distinct())
        versions = release.read_key_days(JOURNAL, keys).join(
            keys, list(VERSION_KEY), "left_semi"
        )
    for column, value in (("run_id", run_id), ("region_code_raw", region_code)):
        if value is not None:
            versions = versions.filter(F.col(column) == value)
    for column, span in (("ingested_at", ingested), ("source_modified_at", modified)):
        if span is not None:
            versions = versions.filter(
                (F.col(column) >= span[0]) & (F.col(column) < span[1])
            )
    return versions.selectExpr(*JOURNAL.columns)
