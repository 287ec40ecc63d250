"""Column expressions for energy expenditure and calorie budgets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from mealmill.functions.expressions import map_lookup, sum_columns
from mealmill.functions.numbers import truncate
from mealmill.functions.text import or_default
from mealmill.vocabulary import ACTIVITY_FACTORS, DEFAULT_SETTINGS, KCAL_PER_GRAM


def get_profile_setting(name: str) -> Column:
    """Return a profile column, replacing nulls with the app default."""
    return or_default(name, DEFAULT_SETTINGS[name])


def has_valid_measurements() -> Column:
    """Check that weight, height and age are all at least 1, ignoring nulls."""
    return least("weight", "height", "age", lit(1)) >= 1


def resting_energy_expenditure() -> Column:
    """Return resting kcal per day using the Mifflin-St Jeor equation, or null for an invalid profile."""
    base_kcal = (
        10 * get_profile_setting("weight")
        + 6.25 * get_profile_setting("height")
        - 5.0 * get_profile_setting("age")
    )
    is_valid = has_valid_measurements() & get_profile_setting("activity").isin(
        *ACTIVITY_FACTORS
    )
    return when(
        is_valid,
        base_kcal + when(get_profile_setting("gender") == "Male", 5).otherwise(-161),
    )


def total_daily_energy_expenditure() -> Column:
    """Return total daily energy expenditure (TDEE) in kcal, or null for an invalid profile."""
    return resting_energy_expenditure() * map_lookup(
        get_profile_setting("activity"), ACTIVITY_FACTORS
    )


def budget_columns() -> dict[str, Column]:
    """Return calorie budget columns comparing ``total`` with ``tdee``. Zero remaining counts as over budget."""
    total, tdee = col("total"), col("tdee")
    remaining = tdee - total
    return {
        "remaining": remaining,
        "status": when(remaining > 0, "remaining").when(remaining <= 0, "over"),
        "amount": truncate(F.abs(remaining)),
        "progress": when(tdee > 0, least(total / tdee, lit(1.0))),
    }


def macro_calories() -> Column:
    """Compute total kcal from the ``protein``, ``carbs`` and ``fat`` columns."""
    return sum_columns(factor * col(macro) for macro, factor in KCAL_PER_GRAM.items())
