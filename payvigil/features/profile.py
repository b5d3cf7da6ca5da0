"""Features computed only from the user's registration record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from payvigil.functions import clock
from payvigil.functions.logic import flag
from payvigil.functions.text import digit_count, email_domain, email_local, ordinal_code

# Email providers and traffic sources for ordinal encoding. Their order determines the encoded values.
EMAIL_PROVIDERS = (
    "gmail.com",
    "yahoo.com",
    "outlook.com",
    "hotmail.com",
    "icloud.com",
    "protonmail.com",
)
TRAFFIC_SOURCES = ("organic", "ppc", "cpa", "remarketing")


def email_columns(providers: Sequence[str] = EMAIL_PROVIDERS) -> dict[str, Column]:
    """Return email local-part and provider features. Auto-generated addresses tend to be long and digit-heavy."""
    local_part = email_local("email")
    length = F.length(local_part)
    num_digits = digit_count(local_part)
    return {
        "email_len": length,
        "email_ndigits": num_digits,
        "email_has_num": flag(num_digits > 0),
        "email_has_uscore": flag(local_part.contains("_")),
        "email_digit_ratio": num_digits / F.greatest(length, F.lit(1)),
        "prov_enc": ordinal_code(email_domain("email"), providers),
    }


def registration_columns() -> dict[str, Column]:
    """Return UTC registration calendar features (all 0 if the timestamp is null) and gender and traffic encodings."""
    reg_date = clock.utc_date("timestamp_reg")
    calendar_columns = {
        "reg_hour": clock.utc_hour("timestamp_reg"),
        "reg_dow": F.weekday(reg_date),
        "reg_month": F.month(reg_date),
    }
    return {
        **{name: F.coalesce(expr, F.lit(0)) for name, expr in calendar_columns.items()},
        "reg_night": clock.is_night("timestamp_reg"),
        "gender_enc": flag(F.col("gender") == "male"),
        "traffic_enc": ordinal_code(F.col("traffic_type"), TRAFFIC_SOURCES),
    }
