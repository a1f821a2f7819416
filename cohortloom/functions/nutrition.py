"""Body-mass index and nutrition class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_NORMAL_BMI = 18.5
MIN_NORMAL_BMI_ELDERLY = 20.5


def body_mass_index(weight_kg: Column, height_cm: Column) -> Column:
    """Compute BMI in kilograms per square metre, returning null for a height of 0."""
    height_m = height_cm / 100
    return F.try_divide(weight_kg, height_m * height_m)


def nutrition_class(bmi: Column, age: Column, at_65: bool = False) -> Column:
    """``under nutrition`` or ``normal nutrition``, with a higher bar above the age of 64.

    The established definition has a gap, which ``at_65`` closes: a subject of exactly 65 who is not
    undernourished has no class.
    """
    threshold = F.when(age > 64, MIN_NORMAL_BMI_ELDERLY).when(age <= 64, MIN_NORMAL_BMI)
    is_normal = bmi >= threshold if at_65 else (bmi >= threshold) & (age != 65)
    return F.when(bmi < threshold, "under nutrition").when(
        is_normal, "normal nutrition"
    )
