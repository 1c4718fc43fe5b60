"""Data quality rules for events and users.

Cleaning, drop counts and quarantine share these rules to stay consistent. A rule set maps each
rejection reason to its predicate, in evaluation order. A null result counts as a failure.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, when

from clickmill.functions.times import instant

Rules = dict[str, Column]

# Event types accepted by validation. Values must match exactly.
VALID_EVENT_TYPES = (
    "page_view",
    "click",
    "purchase",
    "add_to_cart",
    "search",
    "login",
    "logout",
    "signup",
)
MIN_AGE, MAX_AGE = 0, 100


def has_valid_type(allowed: Collection[str] = VALID_EVENT_TYPES) -> Column:
    """Check that the event type is in ``allowed``, without trimming or case folding."""
    return col("event_type").isNotNull() & col("event_type").isin(*allowed)


def has_positive_price() -> Column:
    """Check that the price is positive and not NaN, which Spark orders above every number."""
    return (col("price") > 0) & ~isnan("price")


def is_not_future(as_of: datetime | None) -> Column:
    """Check that the event time is at or before ``as_of`` (the current time if None)."""
    return col("event_time") <= instant(as_of)


def has_session() -> Column:
    """Check that the session ID is neither null nor empty. Whitespace-only values pass."""
    return col("user_session").isNotNull() & (col("user_session") != "")


def has_user_id() -> Column:
    """Check that the profile ID is not null."""
    return col("id").isNotNull()


def has_plausible_age(min_age: int = MIN_AGE, max_age: int = MAX_AGE) -> Column:
    """Check that the age is between ``min_age`` and ``max_age``, inclusive."""
    return col("age").between(min_age, max_age)


def ingestion_rules(as_of: datetime) -> Rules:
    """Return the rules an event must pass to be ingested into the lake."""
    return {"price": has_positive_price(), "event_time": is_not_future(as_of)}


def validation_rules(
    as_of: datetime, allowed: Collection[str] = VALID_EVENT_TYPES
) -> Rules:
    """Return the rules a stored event must pass to be included in the validated clickstream."""
    return {
        "event_type": has_valid_type(allowed),
        **ingestion_rules(as_of),
        "user_session": has_session(),
    }


def user_rules() -> Rules:
    """Return the rules a profile must pass to be included in the validated user table."""
    return {"id": has_user_id(), "age": has_plausible_age()}


def first_failed_rule(rules: Rules) -> Column:
    """Return the rejection reason for the first rule a row fails, or null if all pass."""
    reasons = [
        when(predicate, None).otherwise(reason) for reason, predicate in rules.items()
    ]
    return coalesce(*reasons)
