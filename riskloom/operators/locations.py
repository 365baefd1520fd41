"""Customer location profiles and detection of payments at new locations.

The profile has one row per customer and location, so neither storage nor lookups need to collect
all of a customer's locations into a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.expressions import add_columns, alias_expressions
from riskloom.operators.skew import LookupTable

LOCATION_KEYS = ["customer_id", "location"]


def known_locations(history: DataFrame) -> DataFrame:
    """Return distinct customer-location pairs, dropping rows where either is null."""
    return history.select(*LOCATION_KEYS).dropna().distinct()


def collect_customer_locations(profile: DataFrame) -> DataFrame:
    """Aggregate the profile for display: one row per customer, locations in code point order."""
    group_keys = [name for name in profile.columns if name != "location"]
    agg_exprs = {
        "locations": "sort_array(collect_list(location))",
        "location_count": "count(*)",
    }
    return profile.groupBy(*group_keys).agg(*alias_expressions(agg_exprs))


def upsert_location_profile(profile: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` by customer; ``outcome`` is ``inserted``, ``replaced`` or ``kept``."""
    existing_customers = _distinct_customers(profile).selectExpr("*", "true AS _stored")
    upserted = updates.join(existing_customers, "customer_id", "left").selectExpr(
        *LOCATION_KEYS, "IF(_stored, 'replaced', 'inserted') AS outcome"
    )
    unchanged = profile.join(_distinct_customers(updates), "customer_id", "anti")
    return upserted.unionByName(
        unchanged.selectExpr(*LOCATION_KEYS, "'kept' AS outcome")
    )


def latest_fits(places: DataFrame) -> DataFrame:
    """Return the location rows with the highest ``fit_no`` for each customer."""
    latest = places.groupBy("customer_id").agg(
        *alias_expressions({"fit_no": "max(fit_no)"})
    )
    return places.join(latest, ["customer_id", "fit_no"], "semi")


def find_new_locations(payments: DataFrame, profile: DataFrame) -> LookupTable:
    """Find unseen customer-location pairs in ``payments``, for customers already in the profile.

    Only distinct pairs are joined to the profile, which avoids shuffling the payments. The profile
    is first filtered to the batch's customers, so for a small batch it is scanned but not shuffled.
    """
    batch_locations = known_locations(payments)
    filtered_profile = profile.join(
        _distinct_customers(batch_locations), "customer_id", "semi"
    )
    unseen = batch_locations.join(filtered_profile, LOCATION_KEYS, "anti")
    return LookupTable.build(
        unseen.join(_distinct_customers(filtered_profile), "customer_id", "semi")
    )


def with_new_location_flag(
    payments: DataFrame, places: LookupTable, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add ``is_new_location`` using the result of :func:`find_new_locations` for these payments."""
    joined = places.part("true", *LOCATION_KEYS, "1 AS _new").attach(
        payments, LOCATION_KEYS, keys_from
    )
    return add_columns(joined, {"is_new_location": "coalesce(_new, 0)"}).drop("_new")


def _distinct_customers(profile: DataFrame) -> DataFrame:
    return profile.select("customer_id").distinct()
