"""Generate synthetic demographic profiles for the users seen in the events.

The shop has no profile service, so every value except the id is synthetic. Profiles depend only on
the seed, the id and the reference date for ages, so they are deterministic across reruns and streams.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_sub,
    floor,
    lit,
    lower,
    lpad,
    struct,
    substring,
    transform,
)

from clickmill.functions.draws import Draws
from clickmill.operators import vocabulary as words
from clickmill.operators.frames import repartition_by_cost
from clickmill.operators.parsing import conform_to_schema
from clickmill.schemas import LONG, USER_COLUMNS, build_schema, require_columns

DAYS_PER_YEAR = 365
YOUNGEST, OLDEST = 18, 80

_PROFILES_PER_TASK = 50_000
_THREE_DIGITS = (100, 999)


def distinct_user_ids(events: DataFrame) -> DataFrame:
    """Return distinct parseable user ids from raw or typed events as ``id``. "07" equals "7"."""
    ids = conform_to_schema(
        require_columns(events, ["user_id"], "events"), build_schema(user_id=LONG)
    )
    return ids.toDF("id").dropna().distinct()


def build_user_profiles(events: DataFrame, seed: int, today: date) -> DataFrame:
    """Build one profile per user in ``events``, including users with no valid events."""
    return generate_synthetic_profiles(distinct_user_ids(events), seed, today)


def generate_synthetic_profiles(ids: DataFrame, seed: int, today: date) -> DataFrame:
    """Generate a full nested profile for each ``id``."""
    rng = Draws("id", seed)
    users = repartition_by_cost(ids, lit(1), _PROFILES_PER_TASK).withColumns(
        {
            "first_name": rng.choice("first_name", words.FIRST_NAMES),
            "last_name": rng.choice("last_name", words.LAST_NAMES),
            "days_old": rng.integer(
                "days_old", YOUNGEST * DAYS_PER_YEAR, OLDEST * DAYS_PER_YEAR
            ),
        }
    )
    username = concat(
        "first_name", "last_name", rng.number_groups("username", "", (1, 999))
    )
    email_local_part = lower(concat_ws(".", "first_name", "last_name"))
    phone = rng.number_groups("phone", "-", _THREE_DIGITS, _THREE_DIGITS, (1000, 9999))
    profile_columns = {
        "maiden_name": lit(""),
        "age": floor(col("days_old") / DAYS_PER_YEAR),
        "gender": rng.choice("gender", words.GENDERS),
        "email": concat(email_local_part, lit(f"@{words.EMAIL_DOMAIN}")),
        "phone": concat(
            lit("+"), rng.number_groups("dial", "", (1, 999)), lit(" "), phone
        ),
        "password": concat("username", lit("pass")),
        "birth_date": date_sub(lit(today), col("days_old").cast("int")).cast("string"),
        "image": concat(lit(words.IMAGE_BASE_URL), "username", lit(".png")),
        "blood_group": rng.choice("blood_group", words.BLOOD_GROUPS),
        "height": rng.decimal("height", 150, 200, places=2),
        "weight": rng.decimal("weight", 45, 120, places=2),
        "eye_color": rng.choice("eye_color", words.EYE_COLORS),
        "hair": _named_struct(
            color=rng.choice("hair_color", words.HAIR_COLORS),
            type=rng.choice("hair_type", words.HAIR_TYPES),
        ),
        "ip": rng.number_groups("ip", ".", *[(1, 255)] * 4),
        "address": _generate_address(rng.within("home")),
        "mac_address": _generate_mac_address(rng),
        "university": rng.choice("university", words.UNIVERSITIES),
        "bank": _generate_bank(rng.within("bank")),
        "company": _generate_company(rng.within("company")),
        "ein": rng.number_groups("ein", "-", *[_THREE_DIGITS] * 2),
        "ssn": rng.number_groups("ssn", "-", *[_THREE_DIGITS] * 3),
        "user_agent": lit(words.USER_AGENT),
        "crypto": _named_struct(
            coin=lit(words.COIN),
            wallet=concat(lit("0x"), rng.hex_digits("wallet", 40)),
            network=lit(words.COIN_NETWORK),
        ),
        "role": rng.choice("role", words.ROLES),
    }
    return (
        users.withColumn("username", lower(username))
        .withColumns(profile_columns)
        .select(*USER_COLUMNS)
    )


def _generate_mac_address(rng: Draws) -> Column:
    # The lambda also keeps the profile out of whole-stage code generation, where its random-value
    # expressions would compile to a single method too large for the JVM to optimise.
    bits = rng.integer("mac_address", 0, 2**48 - 1)
    hex_digits = array(lower(lpad(F.hex(bits), 12, "0")))
    return transform(
        hex_digits,
        lambda text: concat_ws(
            ":", *[substring(text, pos, 2) for pos in range(1, 12, 2)]
        ),
    )[0]


def _generate_address(rng: Draws) -> Column:
    house_number = rng.number_groups("house", "", (100, 9999))
    return _named_struct(
        address=concat_ws(" ", house_number, rng.choice("street", words.STREETS)),
        city=rng.choice("city", words.CITIES),
        state=rng.choice("state", words.STATES),
        state_code=rng.choice("state", [state[:2].upper() for state in words.STATES]),
        postal_code=rng.number_groups("postal_code", "", (10_000, 99_999)),
        coordinates=_named_struct(
            lat=rng.decimal("lat", -90, 90, places=6),
            lng=rng.decimal("lng", -180, 180, places=6),
        ),
        country=lit(words.COUNTRY),
    )


def _generate_bank(rng: Draws) -> Column:
    expiry_month = rng.choice("month", [f"{month:02d}/" for month in range(1, 13)])
    account_number = rng.number_groups("account", "", *[(10**8, 10**9 - 1)] * 3)
    return _named_struct(
        card_expire=concat(expiry_month, rng.number_groups("year", "", (24, 35))),
        card_number=rng.number_groups("card_number", "", (10**15, 10**16 - 1)),
        card_type=rng.choice("card_type", words.CARD_TYPES),
        currency=rng.choice("currency", words.CURRENCIES),
        iban=concat(rng.choice("country", words.BANK_COUNTRIES), account_number),
    )


def _generate_company(rng: Draws) -> Column:
    founder = rng.choice("founder", words.LAST_NAMES)
    return _named_struct(
        department=rng.choice("department", words.DEPARTMENTS),
        name=concat_ws(" - ", founder, rng.choice("form", words.COMPANY_SUFFIXES)),
        title=rng.choice("title", words.JOB_TITLES),
        address=_generate_address(rng),
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
