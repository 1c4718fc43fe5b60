"""Normalise and weight categorical values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, when

from clickmill.functions.rules import VALID_EVENT_TYPES

UNKNOWN = "unknown"

# Normalised event types for each stage of the purchase funnel.
VIEW_TYPES = ("page_view", "view")
CART_TYPES = ("add_to_cart", "cart")
PURCHASE = "purchase"

# Purchase-intent weights by event type. Unlisted types default to 1.
EVENT_WEIGHTS = {"add_to_cart": 2, "cart": 2, "purchase": 3}

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_event_type(event_type: Column) -> Column:
    """Trim Unicode whitespace and lowercase the event type, preserving nulls."""
    # Most values are already normalised, and checking that is much cheaper than trimming.
    normalized = lower(btrim(event_type, lit(WHITESPACE)))
    return when(event_type.isin(*VALID_EVENT_TYPES), event_type).otherwise(normalized)


def event_weight(
    event_type: Column, weights: Mapping[str, int] = EVENT_WEIGHTS, default: int = 1
) -> Column:
    """Map a normalised event type to its intent weight, or ``default`` if null or unlisted."""
    cases = [when(event_type == name, weight) for name, weight in weights.items()]
    return coalesce(*cases, lit(default)).cast("tinyint")


def fill_unknown(label: Column) -> Column:
    """Replace null labels with "unknown". Empty strings are unchanged."""
    return coalesce(label, lit(UNKNOWN))


def extract_city(address: Column) -> Column:
    """Return the city field unchanged, or "unknown" if the address struct itself is null."""
    return when(address.isNull(), UNKNOWN).otherwise(address["city"])
