"""Normalize spelling variants of town names to a common join key."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, substring_index, translate

# Map Spanish and Catalan letters, the curly apostrophe and the no-break space to ASCII.
_ACCENTED_CHARS = "àáâäèéêëìíîïòóôöùúûüñç’\xa0"
_ASCII_REPLACEMENTS = "aaaaeeeeiiiioooouuuunc' "
# ASCII spaces, ASCII apostrophes and combining marks are removed.
_CHARS_TO_REMOVE = " '" + "".join(map(chr, range(0x0300, 0x0370)))


def town_key(town: Column) -> Column:
    """Build the join key for rent rates: `Centre, Premià de Mar` -> `premiademar`.

    Translation is single-pass, so a curly apostrophe becomes an ASCII one and is not removed.
    """
    return translate(
        substring_index(lower(town), ", ", -1),
        _ACCENTED_CHARS + _CHARS_TO_REMOVE,
        _ASCII_REPLACEMENTS,
    )
