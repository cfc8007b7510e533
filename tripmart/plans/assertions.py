"""Data quality assertions run against the trip models after every build.

Staging does not filter on vendor or payment type, and does not deduplicate on `trip_id`, so real
data fails some of these checks. Assertions only report failures; they never drop rows.
"""

from collections.abc import Sequence
from dataclasses import replace

from tripmart.quality.suite import Assertion

KNOWN_VENDORS = (1, 2)
KNOWN_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)

TRIP_ASSERTIONS = (
    Assertion("stg_trips", "unique", "trip_id"),
    Assertion("stg_trips", "not_null", "trip_id"),
    Assertion("stg_trips", "not_null", "vendor_id"),
    Assertion("stg_trips", "accepted_values", "vendor_id", {"values": KNOWN_VENDORS}),
    Assertion(
        "stg_trips", "accepted_values", "payment_type", {"values": KNOWN_PAYMENT_TYPES}
    ),
    Assertion("stg_trips", "not_null", "pickup_datetime"),
    Assertion("fact_trips", "unique", "trip_id"),
    Assertion("fact_trips", "not_null", "trip_id"),
    Assertion("daily_summary", "unique", "trip_date"),
    Assertion("daily_summary", "not_null", "trip_date"),
    Assertion("zone_analysis", "unique", "pickup_zone"),
    Assertion("zone_analysis", "not_null", "pickup_zone"),
    Assertion("hourly_patterns", "not_null", "pickup_hour"),
    Assertion(
        "hourly_patterns", "accepted_values", "pickup_hour", {"values": range(24)}
    ),
)


def lenient(assertions: Sequence[Assertion]) -> list[Assertion]:
    """Return the assertions with every check except `not_null` downgraded to a warning."""
    return [
        rule if rule.check == "not_null" else replace(rule, severity="warn")
        for rule in assertions
    ]


# Maps each policy to a function that adjusts assertion severities. "strict" keeps them as declared.
POLICIES = {"strict": list, "lenient": lenient}
