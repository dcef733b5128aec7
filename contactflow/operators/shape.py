"""Contact and phone records: the two export profiles.

The contact record has 19 columns in a fixed order.  Five carry data; the
rest are constants that the receiving system expects to be present.  The two
profiles differ in how they fill them:

* ``FLAT`` -- e-mail in plain text, ``gender`` the raw profile code, the phone a
  string, placeholders ``NONE``.
* ``PROTECTED`` -- e-mail already replaced by a token upstream, ``gender`` recoded
  to M/F, the phone nested as a one-element list, placeholders made of spaces.

Both are one ``select`` of aliases and literals, so Catalyst folds the
constants and fuses the projection into the surrounding stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.functions.contact import PHONE_TYPE, nest_phone, recode_gender

CONTACT_COLUMNS = [
    "external_id", "opted_in", "external_id_type", "email", "locale", "ip", "dob", "address", "city",
    "state", "zip", "country", "gender", "first_name", "last_name", "referral", "phone_numbers",
    "custom_1", "custom_2",
]
PHONE_COLUMNS = ["phone_numbers", "phone_type"]
# The phones CSV names its first column in the singular.
PHONE_CSV_COLUMNS = ["phone_number", "phone_type"]

PLACEHOLDER_COLUMNS = [
    "external_id", "external_id_type", "locale", "ip", "dob", "address", "city", "state", "zip",
    "country", "referral", "custom_1", "custom_2",
]

# Placeholder widths (number of spaces) used by the protected export.
PROTECTED_SPACES = {
    "state": 1,
    "external_id_type": 2, "city": 2, "referral": 2, "custom_1": 2, "custom_2": 2,
    "external_id": 3, "dob": 3, "address": 3, "zip": 3, "country": 3,
    "locale": 4, "ip": 4,
}


@dataclass(frozen=True)
class ContactProfile:
    """How joined records become contact records."""

    name: str
    placeholders: dict[str, str]
    recode_gender: bool
    nest_phones: bool
    opted_in: str = "true"
    overrides: dict[str, str] = field(default_factory=dict)

    def defaults(self) -> dict[str, str]:
        return {**self.placeholders, "opted_in": self.opted_in, **self.overrides}


FLAT = ContactProfile("flat", {c: "NONE" for c in PLACEHOLDER_COLUMNS}, recode_gender=False, nest_phones=False)
PROTECTED = ContactProfile("protected", {c: " " * n for c, n in PROTECTED_SPACES.items()},
                           recode_gender=True, nest_phones=True)


def contact_columns(profile: ContactProfile, *, email: Column, first_name: Column, last_name: Column,
                    sex: Column, phone: Column) -> list[Column]:
    """The 19 contact columns, in export order, for one profile."""
    gender = recode_gender(sex) if profile.recode_gender else sex
    phones = nest_phone(phone) if profile.nest_phones else phone
    data = {"email": email, "first_name": first_name, "last_name": last_name,
            "gender": gender, "phone_numbers": phones}
    defaults = profile.defaults()
    out = []
    for name in CONTACT_COLUMNS:
        value = data.get(name)
        if value is None:
            value = F.lit(defaults[name])
        out.append(value.alias(name))
    return out


def project_contacts(joined: DataFrame, profile: ContactProfile, keep: list[str] | None = None) -> DataFrame:
    """Contact records from joined records (``name, lastname, email, sex, attr2``)."""
    cols = contact_columns(profile, email=F.col("email"), first_name=F.col("name"),
                           last_name=F.col("lastname"), sex=F.col("sex"), phone=F.col("attr2"))
    return joined.select(*[F.col(k) for k in (keep or [])], *cols)


def project_phones(joined: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One mobile phone record per joined record; no de-duplication."""
    return joined.select(*[F.col(k) for k in (keep or [])], F.col("attr2").alias("phone_numbers"),
                         F.lit(PHONE_TYPE).alias("phone_type"))
