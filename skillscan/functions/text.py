"""Text keys: file dates in landing names, company keys and keyword normal forms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing files are named data/raw/<YYYY-MM-DD>_<keyword>_<place>.json.
LANDING_PREFIX = "data/raw/"


def file_day(source_file: Column) -> Column:
    """The date that follows 'data/raw/' in a landing file name, NULL when absent."""
    text = F.regexp_extract(source_file, r"data/raw/(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def landing_name(run_date: Column, keyword: Column, place: Column) -> Column:
    """File name a search run lands under; spaces become underscores, case is kept."""
    stem = F.concat_ws("_", F.date_format(run_date, "yyyy-MM-dd"), keyword, place)
    return F.concat(F.lit(LANDING_PREFIX), F.translate(stem, " ", "_"), F.lit(".json"))


def collapse_space(text: Column) -> Column:
    """Trim and turn every inner run of white space into one space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def company_key(company: Column) -> Column:
    """Matching key of a company name: lower case, single spaces, no trailing ', inc.'."""
    base = collapse_space(F.lower(company))
    return F.rtrim(F.regexp_replace(base, r"(, inc\.| inc\.)$", ""))


def keyword_normal_form(keyword: Column) -> Column:
    """Search keyword with case, underscores and spacing folded away."""
    return collapse_space(F.translate(F.lower(keyword), "_", " "))
