"""Location-to-site lookups. A site, identified by ``SiteCode``, has one or more locations."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.codes import TRANSIT_VISIT_TYPES
from careloom.functions.literals import sql_list
from careloom.operators.sizing import broadcast_if_small

# Summary columns required by ``attribute_home_site``.
HOME_SITE_INPUTS = ("visit_type", "location_id", "last_non_transit_location_id")


def attach_site(
    df: DataFrame, site_location: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``SiteCode``, ``FacilityName`` and ``Region`` for each row's ``location_id``.

    Rows whose location has no site are dropped, or get nulls if ``how`` is ``left``.
    """
    site_lookup = site_location.where("mfl_code IS NOT NULL").selectExpr(
        "location_id",
        "mfl_code AS SiteCode",
        "facility AS FacilityName",
        "state_province AS Region",
    )
    return df.join(broadcast_if_small(site_lookup), "location_id", how)


def attribute_home_site(visits: DataFrame, site_location: DataFrame) -> DataFrame:
    """Like ``attach_site``, but attribute transit visits to the patient's home site.

    The visited location must have a site, and the home location must exist in ``site_location``.
    If the home location has no site, a transit patient's ``SiteCode`` is null.
    """
    home_site_lookup = site_location.selectExpr(
        "location_id AS last_non_transit_location_id",
        "mfl_code AS home_site",
        "facility AS home_facility",
    )
    in_transit = f"visit_type IN {sql_list(TRANSIT_VISIT_TYPES)}"
    return (
        attach_site(visits, site_location)
        .join(broadcast_if_small(home_site_lookup), "last_non_transit_location_id")
        .withColumns(
            {
                "SiteCode": F.expr(f"if({in_transit}, home_site, SiteCode)"),
                "FacilityName": F.expr(
                    f"if({in_transit}, home_facility, FacilityName)"
                ),
            }
        )
        .drop("home_site", "home_facility")
    )


def all_sites(site_location: DataFrame) -> DataFrame:
    """Return the distinct non-null ``SiteCode`` values."""
    return (
        site_location.where("mfl_code IS NOT NULL")
        .selectExpr("mfl_code AS SiteCode")
        .distinct()
    )


def filter_to_batch_sites(
    df: DataFrame, site_location: DataFrame, batches: Collection[int]
) -> DataFrame:
    """Keep rows for sites in the given upload batches, once per batch, and add ``export_batch``."""
    batch_sites = (
        site_location.where(f"export_batch IN {sql_list(batches)}")
        .selectExpr("mfl_code AS SiteCode", "export_batch")
        .distinct()
    )
    return df.join(broadcast_if_small(batch_sites), "SiteCode")
