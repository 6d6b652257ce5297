"""Split delimited lists, parse personal names and normalize text for matching."""

import re
import unicodedata
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "

# Unicode blocks containing non-ASCII Latin letters.
_LATIN_BLOCKS = (
    range(0x00C0, 0x02B0),
    range(0x1E00, 0x1F00),
    range(0xFB00, 0xFB07),
    range(0xFF21, 0xFF5B),
)
# Conventional transliterations for Latin letters with no Unicode decomposition to ASCII.
_ASCII_OVERRIDES = {
    "Æ": "AE",
    "æ": "ae",
    "Ð": "D",
    "ð": "d",
    "Ɖ": "D",
    "ȸ": "db",
    "Ə": "E",
    "ə": "e",
    "Ǝ": "E",
    "ǝ": "e",
    "Ɛ": "E",
    "ɛ": "e",
    "Ɣ": "G",
    "ɣ": "g",
    "Ƕ": "Hv",
    "ƕ": "hv",
    "ı": "i",
    "Ɩ": "I",
    "ɩ": "i",
    "ȷ": "j",
    "ĸ": "k",
    "Ŋ": "NG",
    "ŋ": "ng",
    "Ɔ": "O",
    "ɔ": "o",
    "ɵ": "o",
    "Œ": "OE",
    "œ": "oe",
    "Ƣ": "Oi",
    "ƣ": "oi",
    "Ȣ": "Ou",
    "ȣ": "ou",
    "Ɋ": "Q",
    "ȹ": "qp",
    "Ʀ": "R",
    "ʀ": "r",
    "Ʃ": "Sh",
    "ʃ": "sh",
    "ẞ": "SS",
    "ß": "ss",
    "Þ": "Th",
    "þ": "th",
    "Ʉ": "U",
    "ʉ": "u",
    "Ʊ": "U",
    "ʊ": "u",
    "Ʌ": "V",
    "ʌ": "v",
    "Ƿ": "W",
    "ƿ": "w",
    "Ȝ": "Y",
    "ȝ": "y",
    "Ʒ": "Zh",
    "ʒ": "zh",
}
_MARKED_LETTER = re.compile(r"LATIN (?:CAPITAL|SMALL) LETTER ([A-Z]) WITH ")
# Combining diacritic blocks. These exclude the vowel signs and voicing marks of other scripts.
_COMBINING_ACCENTS = (
    r"[\p{InCombiningDiacriticalMarks}\p{InCombiningDiacriticalMarksExtended}"
    r"\p{InCombiningDiacriticalMarksSupplement}\p{InCombiningHalfMarks}]"
)


def split_list(cell: Column | str) -> Column:
    """Split a delimited string without trimming or deduplicating. Null input yields ``[null]``."""
    return F.coalesce(
        F.split(cell, LIST_SEPARATOR), F.array(F.lit(None).cast("string"))
    )


def first_name(full_name: Column | str) -> Column:
    """Return the text before the first space, or the full name if it has no spaces."""
    return F.substring_index(full_name, " ", 1)


def last_name(full_name: Column | str, separator: str = "") -> Column:
    """Return the text after the first space, with remaining spaces replaced by ``separator``."""
    remainder = F.substr(full_name, F.length(first_name(full_name)) + 2)
    return F.replace(remainder, F.lit(" "), F.lit(separator))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def normalize_text(text: Column | str) -> Column:
    """Lowercase, trim and collapse repeated spaces. Return null if the result is empty."""
    return F.nullif(F.regexp_replace(F.trim(F.lower(text)), " {2,}", " "), F.lit(""))


def transliterate_latin(text: Column | str) -> Column:
    """Transliterate Latin letters to ASCII and strip combining accents. Other scripts are unchanged."""
    text = F.col(text) if isinstance(text, str) else text
    ascii_mapping = _build_ascii_mapping()
    single_char_mapping = {
        letter: replacement
        for letter, replacement in ascii_mapping.items()
        if len(replacement) == 1
    }
    transliterated = F.regexp_replace(text, _COMBINING_ACCENTS, "")
    transliterated = F.translate(
        transliterated,
        "".join(single_char_mapping),
        "".join(single_char_mapping.values()),
    )
    for letter, replacement in ascii_mapping.items():
        if letter not in single_char_mapping:
            transliterated = F.replace(
                transliterated, F.lit(letter), F.lit(replacement)
            )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(transliterated)


def name_key(full_name: Column | str) -> Column:
    """Build a match key for a name by normalizing case, accents and spacing."""
    return normalize_text(transliterate_latin(full_name))


@cache
def _build_ascii_mapping() -> dict[str, str]:
    """Build the Latin-to-ASCII transliteration mapping from the Unicode database."""
    ascii_mapping = {}
    for letter in map(chr, chain(*_LATIN_BLOCKS)):
        decomposed = unicodedata.normalize("NFKD", letter)
        replacement = "".join(
            _ASCII_OVERRIDES.get(char, char) for char in decomposed if char.isalpha()
        )
        if replacement and replacement.isascii():
            ascii_mapping[letter] = replacement
        elif name_match := _MARKED_LETTER.match(unicodedata.name(letter)):
            ascii_mapping[letter] = (
                name_match[1] if letter.isupper() else name_match[1].lower()
            )
    return ascii_mapping
