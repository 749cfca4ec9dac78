"""Dashboard views over a single warehouse release."""

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.times import business_date
from hirescope.marts import business
from hirescope.marts.snapshot import snapshot_as_spans
from hirescope.monitoring import health
from hirescope.monitoring.runs import build_run_log
from hirescope.operators.checks import count_violations
from hirescope.sources.schemas import (
    EMPLOYER_ACTIVITY,
    JOURNAL,
    MARKET_DAILY_KPIS,
    PIPELINE_RUNS,
    DAILY_SNAPSHOT,
    VACANCY_STATE,
    TABLES,
    TableSpec,
)
from hirescope.sources.warehouse import Release
from hirescope.state.current import quality_rules


class Views:
    """Business and health views as of `now`. Single-day views read only that day's partition."""

    NAMES = (
        "market_dynamics_daily",
        "salary_daily",
        "kpi_cards",
        "period_view",
        "top_regions",
        "top_professions",
        "top_employers",
        "layer_volumes_daily",
        "dq_daily",
        "dq_current",
        "state_dq_summary",
        "freshness_current",
        "status_cards",
        "last_runs",
    )

    def __init__(self, release: Release, now: datetime):
        self.release = release
        self.now = now
        self.today = business_date(now)
        self.data_day = max(release.days(MARKET_DAILY_KPIS), default=None)

    def register(self, *view_names: str) -> None:
        """Register the stored tables and the named views as Spark SQL temporary views."""
        for table in filter(self.release.holds, TABLES.values()):
            self.release.read(table).createOrReplaceTempView(table.name)
        for name in view_names:
            getattr(self, name)().createOrReplaceTempView(name)

    def market_dynamics_daily(self) -> DataFrame:
        """Return market counts and the drop signal for each stored day."""
        return business.build_market_dynamics(self.release.read(MARKET_DAILY_KPIS))

    def salary_daily(self) -> DataFrame:
        """Return salary coverage and quartiles for each stored day."""
        return self._salary_trend(self.release.read(DAILY_SNAPSHOT))

    def kpi_cards(self) -> DataFrame:
        """Return a single-row KPI summary for the latest stored day."""
        salaries = self._salary_trend(
            self._newest(DAILY_SNAPSHOT, as_in=MARKET_DAILY_KPIS)
        )
        return business.build_kpi_card(
            self.market_dynamics_daily(), salaries, self.today
        )

    def period_view(self, days: int = business.DEFAULT_PERIOD_DAYS) -> DataFrame:
        """Return market and salary trends for the last `days` days."""
        is_recent = F.col("dt") > F.date_sub(F.lit(self.today), days)
        recent_snapshot = self.release.read(DAILY_SNAPSHOT).filter(is_recent)
        trends = self.market_dynamics_daily(), self._salary_trend(recent_snapshot)
        return business.period_view(*trends, self.today, [days])

    def top_regions(self) -> DataFrame:
        """Return the top ten regions by active vacancies on the latest day."""
        return business.top_groups(self._newest(MARKET_DAILY_KPIS), "region_norm")

    def top_professions(self) -> DataFrame:
        """Return the top ten professions by active vacancies on the latest day."""
        return business.top_groups(self._newest(MARKET_DAILY_KPIS), "profession_norm")

    def top_employers(self) -> DataFrame:
        """Return the top ten employer-region pairs by active vacancies on the latest day."""
        return business.top_employer_regions(self._newest(EMPLOYER_ACTIVITY))

    def layer_volumes_daily(self) -> DataFrame:
        """Return row counts per layer and calendar day."""
        return health.compute_layer_volumes(
            *map(self.release.read, (JOURNAL, MARKET_DAILY_KPIS, DAILY_SNAPSHOT))
        )

    def dq_daily(self) -> DataFrame:
        """Return snapshot data quality metrics for each stored day."""
        return self._quality(self.release.read(DAILY_SNAPSHOT))

    def dq_current(self) -> DataFrame:
        """Return today's snapshot data quality metrics and the state table's rule violations."""
        quality = self._quality(
            self.release.read(DAILY_SNAPSHOT).filter(F.col("dt") == self.today)
        )
        return health.compute_current_quality(
            quality, self.release.read(VACANCY_STATE), self.now
        )

    def state_dq_summary(self) -> DataFrame:
        """Count data quality rule violations in the state table."""
        return count_violations(
            self.release.read(VACANCY_STATE), quality_rules(self.now)
        )

    def freshness_current(self) -> DataFrame:
        """Return the latest mart run and the ingest lag."""
        return health.compute_freshness(
            self.release.read(JOURNAL), self.release.read(PIPELINE_RUNS), self.now
        )

    def status_cards(self) -> DataFrame:
        """Return a single-row summary of today's pipeline health."""
        health_views = (
            self.freshness_current(),
            self.layer_volumes_daily(),
            self.dq_current(),
        )
        return health.build_status_card(*health_views, self.today)

    def last_runs(self) -> DataFrame:
        """Return the run log for region loops and mart runs."""
        return build_run_log(self.release.read(PIPELINE_RUNS))

    @cached_property
    def _last_snapshot_day(self) -> date:
        return max(self.release.days(DAILY_SNAPSHOT), default=self.today)

    def _newest(self, table: TableSpec, as_in: TableSpec | None = None) -> DataFrame:
        latest_dt = max(self.release.days(as_in or table), default=self.today)
        return self.release.read(table).filter(F.col("dt") == latest_dt)

    def _salary_trend(self, snapshot: DataFrame) -> DataFrame:
        spans = snapshot_as_spans(snapshot, with_day_before=False)
        return business.build_salary_trend(
            business.compute_market_metrics(spans, self._last_snapshot_day)
        )

    def _quality(self, snapshot: DataFrame) -> DataFrame:
        spans = snapshot_as_spans(snapshot, with_day_before=False)
        return health.compute_snapshot_quality(spans, self._last_snapshot_day)
