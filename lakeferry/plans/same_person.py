"""People who are registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def same_person(register: DataFrame, phone_digits: int = 9, name_errors: int = 2) -> DataFrame:
    """Pairs of records that are probably one person, typing errors in name and phone number aside.

    ``register`` has a unique ``id``, a ``NAME`` and a ``PHONE`` of ``phone_digits`` digits.
    Names may differ by up to ``name_errors`` insertions, deletions or replacements, phone
    numbers in one digit.  Records without a name or number match nothing.

    Two numbers that differ in one digit are equal once it is blanked.  So each record is
    looked up under its number with each digit blanked in turn, and only records that
    meet there have their names compared.  No pair is missed, and none is found twice:
    equal numbers count under the first digit only.
    """
    known = register.where(F.col("NAME").isNotNull() & F.col("PHONE").isNotNull())
    blanked = F.explode(F.sequence(F.lit(1), F.lit(phone_digits))).alias("digit")
    records = known.select("id", "NAME", "PHONE", blanked).withColumn("near", F.overlay("PHONE", F.lit("*"), "digit"))
    a = records.select("near", "digit", *(F.col(c).alias(f"{c}_a") for c in ("id", "NAME", "PHONE")))
    b = records.select("near", *(F.col(c).alias(f"{c}_b") for c in ("id", "NAME", "PHONE")))
    same_phone = F.col("PHONE_a") == F.col("PHONE_b")
    pairs = a.join(b, "near").where((F.col("id_a") < F.col("id_b")) & (~same_phone | (F.col("digit") == 1)))
    distance = F.levenshtein("NAME_a", "NAME_b", name_errors)  # -1 beyond
    return pairs.select("id_a", "id_b", distance.alias("name_distance"), F.when(same_phone, 0).otherwise(1).alias("phone_distance")).where(F.col("name_distance") >= 0)
