"""Column expressions that extract property attributes from the portal's Spanish adverts."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    exists,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    substr,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
)

from pisolake.functions.text import (
    extract_integer,
    has_only_single_spaces,
    remove_substrings,
    sentence_case,
    normalize_whitespace,
    to_integer,
)

# Marker phrases the portal uses in titles and details.
FOR_SALE_PHRASE = "en venta en "
AREA_MARKER = "m²"
ROOMS_MARKER = "hab."
FLOOR_MARKER = "planta"
WITH_LIFT = "con ascensor"
WITHOUT_LIFT = "sin ascensor"

# Stored statuses (occupied, auctioned, rented) and their keywords, in order of precedence.
STATUS_KEYWORDS = {
    "Ocupado": ("ocupado por persona", "inmueble sin posesi", "ocupada por"),
    "Subasta": ("subasta",),
    "Arrendado": ("arrendado a tercero",),
}
DEFAULT_STATUS = ""

# Stored placeholders and lift codes.
DEFAULT_TITLE = "Propiedad sin título"
UNKNOWN_TOWN = "Ubicación no especificada"
NO_LIFT, HAS_LIFT, UNKNOWN_LIFT = 0, 1, 2


def extract_town_suffix(title: Column) -> Column:
    """Extract the title suffix that names the town, including its separator, or '' if absent.

    The separator is the last comma, falling back to the first word `en`, then the first word `de`.
    After a word separator, the town must be on a single line.
    """
    comma_suffix = concat(lit(","), substring_index(title, ",", -1))
    word_suffixes = [
        regexp_substr(title, lit(rf"(?iU)\b{word}\s++[^\n]++\s*+\z"))
        for word in ("en", "de")
    ]
    return coalesce(when(title.contains(","), comma_suffix), *word_suffixes, lit(""))


def strip_separator(suffix: Column) -> Column:
    """Strip the leading comma or two-letter word from an `extract_town_suffix` result."""
    return substr(suffix, when(suffix.startswith(","), 2).otherwise(3))


def display_name(name: Column) -> Column:
    """Sentence-case a name and drop its lead-in: `Piso en venta en calle SOL` is `Calle sol`."""
    # The phrase is not a prefix at the very start of a name, so the search skips one character.
    address = lower(regexp_replace(name, rf"(?si)\A.+?{FOR_SALE_PHRASE}", ""))
    cleaned_name = when(name.contains(FOR_SALE_PHRASE), address).otherwise(name)
    return coalesce(sentence_case(cleaned_name), lit(DEFAULT_TITLE))


def price(text: Column) -> Column:
    """Parse a price string such as `87.500` into whole euros."""
    return to_integer(remove_substrings(text, "$", "."))


def extract_area(details: Column) -> Column:
    """Extract the area in square metres from the last detail that mentions it."""
    area_details = F.filter(details, lambda text: text.contains(AREA_MARKER))
    return to_integer(remove_substrings(_last_element(area_details), AREA_MARKER))


def extract_rooms(details: Column) -> Column:
    """Extract the room count from the last detail that mentions rooms but not area."""
    room_details = F.filter(
        details, lambda text: text.contains(ROOMS_MARKER) & ~text.contains(AREA_MARKER)
    )
    return to_integer(remove_substrings(_last_element(room_details), ROOMS_MARKER))


def extract_building_notes(details: Column) -> Column:
    """Return the details that mention neither area nor rooms, lowercased."""
    notes = F.filter(
        details,
        lambda text: ~(text.contains(AREA_MARKER) | text.contains(ROOMS_MARKER)),
    )
    return transform(notes, lower)


def extract_floor(notes: Column) -> Column:
    """Extract the first number from the last floor note, or 0 for ground floor or unknown."""
    floor_notes = F.filter(notes, lambda text: text.contains(FLOOR_MARKER))
    return coalesce(extract_integer(_last_element(floor_notes), "([0-9]+)"), lit(0))


def extract_lift_flag(notes: Column) -> Column:
    """Return 1 if a building note indicates a lift, else 0. Floor notes are ignored."""
    has_lift = exists(
        notes, lambda text: text.contains(WITH_LIFT) & ~text.contains(FLOOR_MARKER)
    )
    return when(has_lift, HAS_LIFT).otherwise(NO_LIFT)


def extract_lift_status(details: Column, description: Column) -> Column:
    """Classify as lift, no lift or unknown. Details take precedence over the description."""
    return (
        when(exists(details, lambda text: text.contains(WITH_LIFT)), HAS_LIFT)
        .when(exists(details, lambda text: text.contains(WITHOUT_LIFT)), NO_LIFT)
        .when(description.contains(WITH_LIFT), HAS_LIFT)
        .when(description.contains(WITHOUT_LIFT), NO_LIFT)
        .otherwise(UNKNOWN_LIFT)
    )


def clean_description(description: Column) -> Column:
    """Normalize to a single line. Line feeds are removed, which joins the adjacent words."""
    fast_path = when(has_only_single_spaces(description), trim(description))
    return coalesce(
        fast_path, normalize_whitespace(remove_substrings(description, "\n")), lit("")
    )


def status(lowercase_description: Column) -> Column:
    """Return the first status with a keyword in the description, or `DEFAULT_STATUS`."""
    matches = [
        when(reduce(or_, map(lowercase_description.contains, keywords)), label)
        for label, keywords in STATUS_KEYWORDS.items()
    ]
    return coalesce(*matches, lit(DEFAULT_STATUS))


def _last_element(array_col: Column) -> Column:
    return try_element_at(array_col, lit(-1))
