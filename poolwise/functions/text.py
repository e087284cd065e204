"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0 "
    "           "
    "    　"
)

# Flag texts that mean true once stripped and lower-cased; anything else is false.
FLAG_TRUE_WORDS = ("true", "1", "yes", "y")

# Roster activity words, read after stripping and lower-casing.
ACTIVE_TRUE_WORDS = ("1", "on", "t", "true", "y", "yes")
ACTIVE_FALSE_WORDS = ("0", "off", "f", "false", "n", "no")


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text and case stay."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITE_SPACE))


def flag_is_true(col: Column | str) -> Column:
    """Lenient flag: true only for true/1/yes/y in any case and padding; NULL is false."""
    word = F.lower(strip_unicode(col))
    return F.coalesce(word.isin(*FLAG_TRUE_WORDS), F.lit(False))


def active_word(col: Column | str) -> Column:
    """Roster activity text to a boolean, or NULL when the text is not an activity word."""
    word = F.lower(strip_unicode(col))
    return (
        F.when(word.isin(*ACTIVE_TRUE_WORDS), F.lit(True))
        .when(word.isin(*ACTIVE_FALSE_WORDS), F.lit(False))
    )
