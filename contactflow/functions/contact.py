"""Scalar recodings used by the contact export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PHONE_TYPE = "mobile"
PHONE_STRUCT = "array<struct<phone_number:string,phone_type:string>>"


def recode_gender(sex: Column) -> Column:
    """Exactly '0' becomes 'M'; any other present value, even '', 'F'; NULL stays NULL."""
    return F.when(sex == F.lit("0"), F.lit("M")).when(sex.isNotNull(), F.lit("F"))


def nest_phone(phone: Column) -> Column:
    """A one-element list ``[{phone_number, phone_type: 'mobile'}]``."""
    return F.array(F.struct(phone.cast("string").alias("phone_number"), F.lit(PHONE_TYPE).alias("phone_type")))
