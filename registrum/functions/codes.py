"""Code cleaning expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def norm_cluster(col: Column) -> Column:
    """Cluster ids compare ignoring case and surrounding spaces."""
    return F.upper(F.trim(col))


def norm_unit(col: Column) -> Column:
    """Units compare after trimming and lower-casing."""
    return F.lower(F.trim(col))


def norm_org(col: Column) -> Column:
    """Organisation codes compare trimmed and upper-cased."""
    return F.upper(F.trim(col))


def clean_icd10(col: Column) -> Column:
    """Normalise an ICD-10 code.

    Trim and upper-case, remove dots, remove trailing ``X`` and dash filler,
    then put a dot after the third character when longer than three
    (``I10X`` -> ``I10``, ``E119`` -> ``E11.9``, ``J45.9`` -> ``J45.9``).
    Blank results become NULL.
    """
    bare = F.regexp_replace(F.regexp_replace(F.upper(F.trim(col)), r"\.", ""), r"[X\-]+$", "")
    dotted = F.when(F.length(bare) > 3,
                    F.concat(F.substring(bare, 1, 3), F.lit("."), F.substring(bare, F.lit(4), F.length(bare)))
                    ).otherwise(bare)
    return F.when(F.length(bare) > 0, dotted)


def clean_procedure(col: Column) -> Column:
    """Procedure codes are trimmed and upper-cased; blanks become NULL."""
    c = F.upper(F.trim(col))
    return F.when(F.length(c) > 0, c)


def display_key(id_col: Column) -> Column:
    """A reversible display form of an id: reversed, padded, hyphenated hex.

    It is reversible, so it is a display convenience, not anonymisation.
    """
    h = F.reverse(F.hex(id_col.cast("string")))
    h = F.lpad(h, F.greatest(F.length(h), F.lit(16)), F.lit("0"))
    return F.concat_ws("-", F.substring(h, 1, 4), F.substring(h, 5, 4),
                       F.substring(h, 9, 4), F.substring(h, F.lit(13), F.length(h)))


def clean_org_code(df: DataFrame, col: str, known: DataFrame, known_col: str = "org_code",
                   out_col: str | None = None) -> DataFrame:
    """Keep an organisation code that ``known`` lists, else its first three characters.

    Provider sites are often recorded with a site suffix; the trust code is
    the first three characters.  ``known`` is the organisation dictionary (a
    table bounded by the number of organisations).
    """
    codes = known.select(F.upper(F.trim(F.col(known_col))).alias("_known")).distinct() \
        .withColumn("_is_known", F.lit(True))
    c = F.upper(F.trim(F.col(col)))
    out = df.withColumn("_code", c).join(codes, F.col("_code") == F.col("_known"), "left")
    cleaned = F.when(F.col("_is_known"), F.col("_code")).otherwise(F.substring("_code", 1, 3))
    return out.withColumn(out_col or col, F.when(F.col("_code").isNotNull(), cleaned)) \
        .drop("_code", "_known", "_is_known")


def clean_name(name: Column, fallback: Column | None = None,
               acronyms: Sequence[str] = ("GP", "NHS", "PCN", "UK")) -> Column:
    """A display name: title case, surrounding dots and spaces trimmed, acronyms restored.

    ``fallback`` is used when the name is NULL or blank.
    """
    raw = F.trim(name)
    if fallback is not None:
        raw = F.when(raw.isNull() | (F.length(raw) == 0), F.trim(fallback)).otherwise(raw)
    out = F.initcap(F.lower(F.regexp_replace(raw, r"^[.\s]+|[.\s]+$", "")))
    for a in acronyms:
        out = F.regexp_replace(out, rf"\b{a.capitalize()}\b", a)
    return out
