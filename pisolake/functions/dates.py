"""Column expressions for timezone-naive timestamps and Spanish dates.

Crawl timestamps have no time zone. `date_trunc` would convert them via the session time zone and
shift those in a daylight-saving gap, so these functions use interval arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    date_add,
    date_format,
    expr,
    last_day,
    lit,
    lower,
    make_date,
    regexp_extract,
    trunc,
    when,
)

from pisolake.functions.text import extract_integer

# Wording of the last-updated date on an advert's detail page.
UPDATE_NOTE_PREFIX = "Anuncio actualizado el "
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

_NOTE_PREFIX_PATTERN = rf"(?U)\A(?:{UPDATE_NOTE_PREFIX})?"
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def seconds_since_year_one(timestamp: Column) -> Column:
    """Return the whole seconds elapsed since 0001-01-01 00:00:00."""
    return (timestamp - expr(_EPOCH_SQL)).cast("bigint")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return expr(_EPOCH_SQL) + seconds_since_year_one(timestamp).cast("interval second")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the calendar month as a date."""
    return trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM`."""
    return date_format(timestamp.cast("date"), "yyyy-MM")


def parse_update_date(note: Column, year: Column) -> Column:
    """The day in a note such as `Anuncio actualizado el 5 de marzo`, which names no year."""
    day = extract_integer(note, _NOTE_PREFIX_PATTERN + r"([0-9]{1,2})\s").cast("int")
    month_name = regexp_extract(
        note, _NOTE_PREFIX_PATTERN + r"[0-9]{1,2}\s+(?i:de)\s+(\S+)\z", 1
    )
    month = array_position(lit(list(MONTH_NAMES)), lower(month_name)).cast("int")
    first_day = when(month > 0, make_date(year, month, lit(1)))
    return when(
        day.between(1, F.day(last_day(first_day))), date_add(first_day, day - 1)
    )
