"""Date expressions, including parsing of supplier date formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.text import full_match

_YEAR = "(?!0000)[0-9]{4}"
# Maps each accepted date format to a validation regex. Without it, Spark would also accept signed
# years and year zero.
_FORMATS = {
    "MMMM d, yyyy": f"[A-Za-z]+ [0-9][0-9]?, {_YEAR}",
    "yyyy-MM-dd": f"{_YEAR}-[0-9][0-9]-[0-9][0-9]",
}


def parse_date(text: Column | str) -> Column:
    """Trim and parse dates like ``March 5, 2021`` (case-insensitive) or ``2021-03-05``; otherwise return null."""
    trimmed = F.trim(text)
    return F.coalesce(
        *(
            F.when(full_match(trimmed, pattern), F.try_to_date(trimmed, date_format))
            for date_format, pattern in _FORMATS.items()
        )
    )


def release_gap() -> Column:
    """Return the calendar years from ``release_year`` to ``date_added``, negative if added before release."""
    return F.year("date_added") - F.col("release_year")
