"""Study selection for the reports, and the intermediate DataFrames that the reports share."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock.functions.labels import study_link
from studyclock.functions.text import contains_ignore_case
from studyclock.functions.times import in_date_range
from studyclock.operators.keyset import KeySet
from studyclock.operators.skew import find_hot_keys, skew_join
from studyclock.plans import facts
from studyclock.session import cached
from studyclock.settings import Settings
from studyclock.sources import Sources

# Filters the output of `facts.load_studies` and adds `client_name`.
StudySelector = Callable[[Sources, Settings], DataFrame]


def month_to_date(tables: Sources, settings: Settings) -> DataFrame:
    """Return studies from all sites created from the first of the month through `as_of`."""
    in_period = in_date_range(F.col("created_at"), settings.month_start, settings.as_of)
    return facts.load_studies(tables, settings.month_start).filter(in_period)


def group_studies(tables: Sources, settings: Settings) -> DataFrame:
    """Return the hospital group's month-to-date studies with their `client_name`."""
    in_group = contains_ignore_case(F.col("client_name"), settings.client_text)
    sites = facts.load_sites(tables).filter(in_group)
    return month_to_date(tables, settings).join(sites, "client_id")


def network_studies(tables: Sources, settings: Settings) -> DataFrame:
    """Return month-to-date studies for all sites. `client_name` is null for unknown sites."""
    return month_to_date(tables, settings).join(
        facts.load_sites(tables), "client_id", "left"
    )


def all_studies(tables: Sources, settings: Settings) -> DataFrame:
    """Return studies for all sites and months. `client_name` is null for unknown sites."""
    return facts.load_studies(tables).join(
        facts.load_sites(tables), "client_id", "left"
    )


def filter_pending(studies: DataFrame, tables: Sources) -> DataFrame:
    """Return the studies that were never completed, merged or deleted."""
    statuses = KeySet(studies, "study_id").narrow(tables["study_statuses"], "study_fk")
    return studies.join(facts.first_closure_times(statuses), "study_id", "left_anti")


class Cases(AbstractContextManager):
    """A selection of studies and their related rows in the other source tables.

    The logs hold the full history of all sites, so each is prefiltered to these studies before it
    is parsed or shuffled. Sources are loaded lazily, so a broken source only fails the reports that
    depend on it. DataFrames shared by several reports are cached until the `with` block exits.

    Args:
        selector: Selects the studies. Defaults to the hospital group's month-to-date studies.
    """

    def __init__(
        self,
        tables: Sources,
        settings: Settings,
        selector: StudySelector = group_studies,
    ):
        self.tables = tables
        self.settings = settings
        self._select = selector
        self._caches = ExitStack()

    def __exit__(self, *error: object) -> None:
        self._caches.close()

    @cached_property
    def studies(self) -> DataFrame:
        """The labelled studies, repartitioned once by `study_id` for all downstream joins."""
        selected = self._select(self.tables, self.settings)
        labelled = (
            facts.with_labels(selected).drop("study_count").repartition("study_id")
        )
        link = study_link(F.col("study_id"), self.settings)
        return self._keep(labelled).withColumn("study_link", link)

    @cached_property
    def milestones(self) -> DataFrame:
        """The milestones used by the four reports, computed in one pass over the status log."""
        time_cols = (
            "first_status_at",
            "first_assigned_at",
            "first_closed_at",
            "last_completed_at",
        )
        reporter = F.col("last_reporter.value").alias("last_reporter_id")
        milestones = facts.status_milestones(self.rows_of("study_statuses"))
        return self._keep(milestones.select("study_id", *time_cols, reporter))

    @cached_property
    def reporters(self) -> DataFrame:
        return self.milestones.select("study_id", "last_reporter_id")

    @cached_property
    def reports(self) -> DataFrame:
        return self._keep(self.study_ids.matching(self.tables["reports"], "study_fk"))

    @cached_property
    def latest_reports(self) -> DataFrame:
        """Each study's latest report and latest non-null reader."""
        return self._keep(facts.latest_reports(self.reports))

    @cached_property
    def labelled_reports(self) -> DataFrame:
        """The latest reports with the model's `label`."""
        labels = facts.report_labels(self.rows_of_reports("ai_model_responses"))
        return self._keep(self.latest_reports.join(labels, "report_id", "left"))

    def rows_of(self, table: str, column: str = "study_fk") -> DataFrame:
        """Prefilter `table` to the selected studies. The result may include unrelated rows."""
        return self.study_ids.narrow(self.tables[table], column)

    def rows_of_reports(self, table: str) -> DataFrame:
        """Prefilter `table` to the studies' reports. The result may include unrelated rows."""
        return self._report_ids.narrow(self.tables[table], "report_fk")

    def per_metrics_row(self, df: DataFrame) -> DataFrame:
        """Join turnaround metrics, giving one row per metrics row and keeping unmatched studies."""
        return skew_join(
            self._metrics, df, "study_id", "right", self._crowded_in_metrics
        )

    @cached_property
    def study_ids(self) -> KeySet:
        return KeySet(self.studies, "study_id")

    @cached_property
    def _report_ids(self) -> KeySet:
        return KeySet(self.reports, "id")

    @cached_property
    def _metrics(self) -> DataFrame:
        return self._keep(self.rows_of("client_tat_metrics", "study_id"))

    @cached_property
    def _crowded_in_metrics(self) -> list:
        return find_hot_keys(self._metrics, "study_id")

    def _keep(self, df: DataFrame) -> DataFrame:
        return self._caches.enter_context(cached(df))


class AllCases(Cases):
    """All studies from all sites, for use by a single report, without prefiltering or caching."""

    def __init__(self, tables: Sources, settings: Settings):
        super().__init__(tables, settings, all_studies)

    @cached_property
    def reports(self) -> DataFrame:
        return self.tables["reports"]

    @cached_property
    def reporters(self) -> DataFrame:
        return facts.last_reporters(self.tables["study_statuses"])

    def rows_of(self, table: str, column: str = "study_fk") -> DataFrame:
        return self.tables[table]

    def rows_of_reports(self, table: str) -> DataFrame:
        return self.tables[table]

    def _keep(self, df: DataFrame) -> DataFrame:
        return df
