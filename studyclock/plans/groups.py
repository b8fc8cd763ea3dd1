"""Hospital groups, their member sites and their agreed turnaround limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyclock.plans import facts
from studyclock.plans.cases import month_to_date
from studyclock.settings import Settings
from studyclock.sources import Sources
from studyclock.vocabulary import MAIN_MODALITIES


def load_groups(tables: Sources) -> DataFrame:
    """Load each `group_id` with an `agreed` struct of limits by modality code, null where unset."""
    agreed = F.struct(
        *(F.col(f"{code.lower()}_limit_min").alias(code) for code in MAIN_MODALITIES)
    )
    return tables["hospital_groups"].select(
        F.col("id").alias("group_id"), agreed.alias("agreed")
    )


def load_group_memberships(tables: Sources) -> DataFrame:
    """Load one row per group and known member `client_id`, with the columns of `load_groups`."""
    memberships = tables["group_sites"].toDF("group_id", "client_id").distinct()
    valid_memberships = memberships.join(
        facts.load_sites(tables), "client_id", "left_semi"
    )
    return valid_memberships.join(load_groups(tables), "group_id")


def member_studies(tables: Sources, settings: Settings) -> DataFrame:
    """Return one row per month-to-date study whose site belongs to at least one group."""
    sites = facts.load_sites(tables).join(
        load_group_memberships(tables), "client_id", "left_semi"
    )
    return month_to_date(tables, settings).join(sites, "client_id")


def agreed_limit(modality: Column, settings: Settings) -> Column:
    """Return the lowest limit for the codes in `modality`. `agreed` limits override defaults."""
    limits = {code: F.lit(minutes) for code, minutes in settings.tat_limits}
    for code in MAIN_MODALITIES:
        limits[code] = F.coalesce(F.col("agreed")[code], limits.get(code, F.lit(None)))
    return F.least(
        *(F.when(modality.contains(code), limit) for code, limit in limits.items())
    )
