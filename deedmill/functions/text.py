"""Normalization and fuzzy matching for manually entered names and addresses."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Street suffix abbreviations and their full forms.
STREET_SUFFIXES = {"ST": "STREET", "AVE": "AVENUE"}

_LATIN_LETTERS = "".join(map(chr, range(0xC0, 0x180)))
_UNACCENTED_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_LETTERS
)


def is_non_empty(col_name: str) -> Column:
    """Check whether a string column is non-empty. Null input returns null, which filters drop."""
    return F.col(col_name) != ""


def empty_to_null(col_name: str) -> Column:
    """Replace empty strings with null."""
    return F.when(is_non_empty(col_name), F.col(col_name))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only, preserving string length and accented characters."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def collapse_spaces(text: Column | str) -> Column:
    """Collapse consecutive spaces and trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(text, " {2,}", " "))


def name_key(name: Column | str) -> Column:
    """Build a match key for a name by normalizing case, spacing, commas and full stops."""
    return collapse_spaces(
        F.translate(name, string.ascii_lowercase + ",.", string.ascii_uppercase + " ")
    )


def normalize_text(col_name: str) -> Column:
    """Uppercase a string column and strip accents, punctuation and extra whitespace."""
    unaccented = F.regexp_replace(
        F.translate(col_name, _LATIN_LETTERS, _UNACCENTED_LETTERS), r"\p{M}", ""
    )
    is_ascii = F.octet_length(col_name) == F.length(col_name)
    uppercased = F.upper(F.when(is_ascii, F.col(col_name)).otherwise(unaccented))
    stripped = F.replace(F.replace(uppercased, F.lit(".")), F.lit("'"))
    return F.trim(F.regexp_replace(stripped, r"[\s\p{Punct}]+", " "))


def sort_words(text: Column | str) -> Column:
    """Sort the words of a string alphabetically so that comparisons ignore word order."""
    return F.array_join(F.sort_array(F.split(text, " ")), " ")


def is_fuzzy_match(left: Column, right: Column) -> Column:
    """Check whether two normalized names differ by at most a typo.

    Allows a Levenshtein distance of 1 if the longer name has at least 4 characters, or 2 if it has
    at least 12 or the names are anagrams (as with a transposition). Digits must match exactly.
    """
    edit_distance = F.levenshtein(left, right, 2)
    length = F.greatest(F.length(left), F.length(right))
    same_letters, same_digits = (
        key_fn(left) == key_fn(right)
        for key_fn in (
            lambda name: F.sort_array(F.split(name, "")),
            lambda name: F.regexp_replace(name, "[^0-9]", ""),
        )
    )
    max_distance = (
        F.when((length >= 12) | same_letters, 2).when(length >= 4, 1).otherwise(0)
    )
    return edit_distance.between(0, max_distance) & same_digits


def expand_street_suffix(address: Column) -> Column:
    """Expand an abbreviated street suffix at the end of an uppercase address."""
    for abbrev, expansion in STREET_SUFFIXES.items():
        address = F.regexp_replace(address, rf"{abbrev}\z(?<![^ ]{abbrev})", expansion)
    return address


def address_key(address: Column | str) -> Column:
    """Build a match key for an address by normalizing case, spacing and the street suffix."""
    return expand_street_suffix(collapse_spaces(ascii_upper(address)))


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams (three consecutive code points) of a string."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
