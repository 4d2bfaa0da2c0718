"""Age expressions.

Three age forms are in use and each job names the one it needs:

* ``calendar_year_age``: reference year minus birth year (point-in-time
  register rules; admits people before their birthday in the reference year).
* ``whole_years``: whole years elapsed between two dates.
* ``age_from_birth_month``: whole years from the first of the birth month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_year_age(birth_year: Column, as_of: str | _dt.date) -> Column:
    year = (as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of)).year
    return (F.lit(year) - birth_year).cast("int")


def whole_years(start: Column, end: Column) -> Column:
    """Whole years from ``start`` to ``end`` (birthdays reached count)."""
    months = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    months = months - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)
    return F.floor(months / 12).cast("int")


def age_from_birth_month(birth_year: Column, birth_month: Column, on: Column) -> Column:
    """Whole years from the first of the birth month (January when unknown)."""
    month = F.coalesce(birth_month, F.lit(1))
    months = (F.year(on) - birth_year) * 12 + (F.month(on) - month)
    return F.floor(months / 12).cast("int")


AGE_BANDS_5Y = [(lo, lo + 4) for lo in range(0, 90, 5)]


def five_year_band(age: Column) -> Column:
    """'0-4', '5-9', ..., '85-89', '90+'."""
    lo = (F.floor(age / 5) * 5).cast("int")
    return (F.when(age.isNull(), None)
            .when(age >= 90, F.lit("90+"))
            .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 4).cast("string"))))


def boundary_months(start: Column, end: Column) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def _bands(age: Column, edges: list[tuple[int, str]], top: str) -> Column:
    out = None
    for upper, label in edges:
        out = F.when(age < upper, label) if out is None else out.when(age < upper, label)
    return out.otherwise(top)


def age_attributes(birth: Column, on: Column, death: Column | None = None) -> dict[str, Column]:
    """Age and its bands at ``on``, frozen at ``death`` when that is earlier.

    ``age`` is floor(month boundaries / 12).  ``age_at_least`` is the age
    guaranteed if the birthday fell on the last day of the birth month.  The
    bands are five- and ten-year, NHS, ONS, European standard population, and
    a life stage; a missing or negative age gives 'Unknown'.
    """
    ref = on if death is None else F.when(death.isNotNull() & (death < on), death).otherwise(on)
    age = F.floor(boundary_months(birth, ref) / 12).cast("int")
    latest_birth = F.last_day(birth)
    years = F.year(ref) - F.year(latest_birth)
    at_least = (years - F.when(F.add_months(latest_birth, 12 * years) > ref, 1).otherwise(0)).cast("int")
    lo5 = (F.floor(age / 5) * 5).cast("int")
    lo10 = (F.floor(age / 10) * 10).cast("int")

    def rng(lo: Column, width: int) -> Column:
        return F.concat(lo.cast("string"), F.lit("-"), (lo + width - 1).cast("string"))

    known = F.when(age.isNull() | (age < 0), "Unknown")
    return {
        "age": age,
        "age_at_least": at_least,
        "age_band_5y": known.when(age >= 85, "85+").otherwise(rng(lo5, 5)),
        "age_band_10y": known.when(age >= 80, "80+").otherwise(rng(lo10, 10)),
        "age_band_nhs": known.otherwise(_bands(age, [(5, "0-4"), (15, "5-14"), (25, "15-24"),
                                                     (35, "25-34"), (45, "35-44"), (55, "45-54"),
                                                     (65, "55-64"), (75, "65-74"), (85, "75-84")],
                                               "85+")),
        "age_band_ons": known.when(age >= 85, "85+").otherwise(rng(lo5, 5)),
        "age_band_esp": known.when(age < 1, "<1").when(age < 5, "1-4").when(age >= 95, "95+")
        .otherwise(rng(lo5, 5)),
        "age_life_stage": known.otherwise(_bands(age, [(1, "Infant"), (4, "Toddler"), (13, "Child"),
                                                       (20, "Adolescent"), (25, "Young Adult"),
                                                       (60, "Adult"), (75, "Older Adult"),
                                                       (85, "Elderly")], "Very Elderly")),
    }


def school_age_flags(birth: Column, on: Column) -> dict[str, Column]:
    """Early-years, primary and secondary school age at ``on``.

    The school year starts on 1 September.  Primary school (reception to
    year 6) holds children born from 1 September eleven years before the
    start of the current school year up to 31 August four years before it;
    secondary (years 7 to 13) those born in the seven school years before
    that.  Early years is a calendar-year difference of 2 or 3.
    """
    start_year = F.when(F.month(on) >= 9, F.year(on)).otherwise(F.year(on) - 1)

    def sept(years_back: int) -> Column:
        return F.make_date(start_year - years_back, F.lit(9), F.lit(1))

    known = birth.isNotNull()
    return {
        "is_early_years_age": known & (F.year(on) - F.year(birth)).between(2, 3),
        "is_primary_school_age": known & (birth >= sept(11)) & (birth < sept(4)),
        "is_secondary_school_age": known & (birth >= sept(18)) & (birth < sept(11)),
    }
