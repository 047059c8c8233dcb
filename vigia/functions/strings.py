"""Free-text helpers: case- and accent-insensitive matching, and Brazilian number parsing and formatting."""

import re
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.expressions import ColumnOrName, as_column

_LATIN_LETTERS = [*range(0x41, 0x250), *range(0x1E00, 0x1F00)]

# Characters beyond the first two Unicode planes never decompose into ASCII.
_NON_ASCII_CODE_POINTS = range(0x80, 0x20000)


@cache
def _latin_to_ascii_map() -> dict[str, str]:
    """Map each uppercase or accented Latin letter to its lowercase ASCII base letter."""
    bases = {
        letter: unicodedata.normalize("NFD", letter)[0].lower()
        for letter in map(chr, _LATIN_LETTERS)
    }
    return {
        letter: base
        for letter, base in bases.items()
        if base != letter and base.isascii()
    }


def fold(text: ColumnOrName) -> Column:
    """Lowercase ``text`` and strip accents, whether precomposed or combining."""
    char_map = _latin_to_ascii_map()
    return F.regexp_replace(
        F.translate(text, "".join(char_map), "".join(char_map.values())), r"\p{M}", ""
    )


def ascii_form(text: str) -> str:
    """Apply Unicode NFKD decomposition to ``text`` and drop non-ASCII characters."""
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode()


@cache
def _ascii_forms() -> dict[str, str]:
    decomposable = filter(unicodedata.decomposition, map(chr, _NON_ASCII_CODE_POINTS))
    return {char: form for char in decomposable if (form := ascii_form(char))}


def to_ascii(text: Column) -> Column:
    """Apply ``ascii_form`` to a column. Spark has no Unicode decomposition, so characters are mapped individually.

    Most map to a single character ('é'), a few expand to several ('ﬁ'), and the rest are dropped.
    """
    single_char_map = {
        char: form for char, form in _ascii_forms().items() if len(form) == 1
    }
    multi_char_entries = "\n".join(
        f"{char}\t{form}" for char, form in _ascii_forms().items() if len(form) > 1
    )
    multi_char_map = F.str_to_map(F.lit(multi_char_entries), F.lit("\n"), F.lit("\t"))

    def transliterate(segment: Column) -> Column:
        return F.when(F.ascii(segment) < 128, segment).otherwise(
            multi_char_map[segment]
        )

    translated = F.translate(
        text, "".join(single_char_map), "".join(single_char_map.values())
    )
    segments = F.regexp_extract_all(translated, F.lit(r"\p{ASCII}+|\P{ASCII}"), 0)
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(
        F.array_join(F.transform(segments, transliterate), "")
    )


def _ignore_case_pattern(literals: Iterable[str]) -> str:
    return "(?iu:" + "|".join(re.escape(literal) for literal in literals) + ")"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether ``text`` fully matches the regular expression."""
    return as_column(text).rlike(rf"^(?:{pattern})\z")


def equals_ignore_case(text: ColumnOrName, values: Iterable[str]) -> Column:
    return matches(text, _ignore_case_pattern(values))


def contains_ignore_case(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    return as_column(text).rlike(_ignore_case_pattern(substrings))


def parse_brazilian_number(text: ColumnOrName) -> Column:
    """Parse a string such as '1.250,5 %' as a double; null if it is not numeric."""
    normalised = F.translate(text, ",% .", ".")
    return F.when(
        matches(normalised, "-?[0-9]+([.][0-9]+)?"), normalised.cast("double")
    )


def format_brazilian_number(value: ColumnOrName, decimals: int) -> Column:
    """Format a number with Brazilian separators, e.g. '1.234,5'."""
    return F.translate(F.format_number(value, decimals), ",.", ".,")
