"""Derived input DataFrames shared by the named datasets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.jobs.versions import read_stored_versions
from hirescope.marts.snapshot import (
    SNAPSHOT_ORDER,
    build_snapshot_as_of,
    to_snapshot_versions,
    build_vacancy_spans,
)
from hirescope.monitoring.runs import apply_writes
from hirescope.operators.latest import latest_per_key
from hirescope.sources.schemas import (
    JOURNAL,
    RUN_WRITES,
    PIPELINE_RUNS,
    STATUS_MAP,
    VACANCY_VERSIONS,
)
from hirescope.sources.tables import TableReader
from hirescope.state.attributes import STANDARD_ATTRIBUTES, STATUS, Attribute
from hirescope.state.current import with_state_timestamps
from hirescope.state.versions import (
    VERSION_ORDER,
    get_all_versions,
    get_latest_versions,
    with_status,
    prune_superseded_versions,
)


class Inputs(TableReader):
    """Reader for a directory of input tables and the layers derived from them on demand.

    Each layer contains the columns of the requested attributes. In a warehouse, standard attributes
    are read from the stored versions, which omit the payload fields they were derived from.
    """

    def versions(self, *attributes: Attribute, since: date | None = None) -> DataFrame:
        """Return normalised journal rows. Versions superseded before `since` may be pruned."""
        if self._are_stored(attributes):
            return self._mapped(read_stored_versions(self.release), attributes)
        journal = self.read(JOURNAL)
        if since:
            journal = prune_superseded_versions(journal, since, keep_first=False)
        return self._mapped(get_all_versions(journal, attributes), attributes)

    def state(self, *attributes: Attribute) -> DataFrame:
        """Return the latest state of each vacancy."""
        if self._are_stored(attributes):
            latest = latest_per_key(
                read_stored_versions(self.release), ["vacancy_id"], VERSION_ORDER
            )
        else:
            latest = get_latest_versions(self.read(JOURNAL), attributes)
        return with_state_timestamps(self._mapped(latest, attributes))

    def spans(
        self, date_to: date, *attributes: Attribute, since: date | None = None
    ) -> DataFrame:
        """Return the snapshot as date spans.

        `since` is only an optimisation and does not affect daily counts.
        """
        versions = to_snapshot_versions(self.versions(*attributes, since=since))
        return build_vacancy_spans(versions, date_to, since, look_back=True)

    def snapshot_day(self, day: date, *attributes: Attribute) -> DataFrame:
        """Return the snapshot as of the given day."""
        if self._are_stored(attributes):
            versions_to_date = self.versions(*attributes).filter(
                F.col("event_dt") <= day
            )
            latest = latest_per_key(
                to_snapshot_versions(versions_to_date), ["vacancy_id"], SNAPSHOT_ORDER
            )
            return latest.withColumn("dt", F.lit(day))
        return self._mapped(
            build_snapshot_as_of(self.read(JOURNAL), day, attributes), attributes
        )

    def runs(self) -> DataFrame:
        """Return the stored run records with any pending writes applied."""
        return apply_writes(
            self.read(RUN_WRITES),
            self.read(PIPELINE_RUNS) if self.stores(PIPELINE_RUNS) else None,
        )

    def _are_stored(self, attributes: Sequence[Attribute]) -> bool:
        return self.stores(VACANCY_VERSIONS) and set(attributes) <= set(
            STANDARD_ATTRIBUTES
        )

    def _mapped(
        self, versions: DataFrame, attributes: tuple[Attribute, ...]
    ) -> DataFrame:
        return (
            with_status(versions, self.read(STATUS_MAP))
            if STATUS in attributes
            else versions
        )
