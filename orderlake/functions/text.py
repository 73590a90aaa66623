"""Trimming, title-casing, replacing and hashing strings."""

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.tuning import isolate_codegen

# Every character with the Unicode White_Space property.
WHITESPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Latin text: printable ASCII and the Latin-1 letters with a one-to-one case mapping. The character classes list every
# character because Java then matches by table lookup, twice as fast as with ranges.
_LOWERCASE = string.ascii_lowercase + "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_UPPERCASE = _LOWERCASE.upper()
_NON_LETTERS = " " + string.digits + "".join("\\" + char for char in string.punctuation)

_LATIN = f"[{_LOWERCASE}{_UPPERCASE}{_NON_LETTERS}]*"
_ALL_LATIN = rf"\A{_LATIN}+\z"
_ALREADY_STANDARDIZED = rf"\A(?! )(?:[{_UPPERCASE}][{_LOWERCASE}]*+(?![{_UPPERCASE}])|[{_NON_LETTERS}]++)*+(?<! )\z"

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_UNCASED_RUN = f"[^ {_LOWERCASE}{_UPPERCASE}{_CASED}]++"
_WORD_BREAK = "- "

# Every character with the Unicode Case_Ignorable property: marks, modifiers, and punctuation that occurs inside words.
_CASE_IGNORABLE = (
    r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}"
    "'.:\xb7\u0387\u055f\u05f4\u2018\u2019\u2024\u2027\ufe13\ufe52\ufe55\uff07\uff0e\uff1a"
)
_NON_FINAL_SIGMA = f"Σ(?=[{_CASE_IGNORABLE}]*+[{_CASED}])"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` leaves tabs, line breaks and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def title_case(text: Column) -> Column:
    """Lowercase every letter that follows a cased letter and capitalize the rest: ``O'Neil``, ``Net30Days``.

    ``initcap`` only starts a word after a space, so a temporary delimiter (hyphen and space) is inserted after each
    run of digits and symbols. No original hyphen is then followed by a space, so removing the delimiter is lossless.
    A Greek sigma that the delimiter would leave at the end of a word is lowercased first to avoid its final form.
    """
    text = F.when(
        text.contains("Σ"), F.regexp_replace(text, _NON_FINAL_SIGMA, "σ")
    ).otherwise(text)
    delimited = F.regexp_replace(text, _UNCASED_RUN, "$0" + _WORD_BREAK)
    return F.replace(F.initcap(delimited), F.lit(_WORD_BREAK))


def standardize(text: Column) -> Column:
    """Strip and title-case a string. Most values are already standardized and need only one regex check."""
    return isolate_codegen(
        F.when(text.rlike(_ALREADY_STANDARDIZED), text).otherwise(
            title_case(strip(text))
        )
    )


def comparison_key(text: Column) -> Column:
    """Return a key that two strings share exactly when ``standardize`` makes them equal, at about half the cost.

    The key is the standardized string, lowercased if it is Latin, so Latin input never needs title-casing.
    """
    title_cased = title_case(strip(text))
    key = F.when(text.rlike(_ALL_LATIN), F.lower(F.trim(text))).when(
        title_cased.rlike(_ALL_LATIN), F.lower(title_cased)
    )
    return isolate_codegen(key.otherwise(title_cased))


def get_comparison_key(cleaned: str) -> str:
    """Return the ``comparison_key`` of strings that standardize to ``cleaned``, or a distinct key if none do."""
    if not re.fullmatch(_LATIN, cleaned):
        return cleaned
    return cleaned.lower() if cleaned == cleaned.strip().title() else " " + cleaned


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that equal a key of ``replacements``, without chaining. Other values are unchanged."""
    result = text
    for replacement in dict.fromkeys(replacements.values()):
        variants = [
            variant for variant, target in replacements.items() if target == replacement
        ]
        result = F.when(text.isin(variants), replacement).otherwise(result)
    return result


def header_name(header: Column) -> Column:
    """Normalize a sheet header to a column name: `` Unit Cost `` becomes ``unit_cost``."""
    return F.replace(F.lower(strip(header)), F.lit(" "), F.lit("_"))


def digest(*texts: Column) -> Column:
    """Hash a sequence of strings with SHA-256, distinguishing null from empty and preserving value boundaries."""
    escape_char = F.lit("|")
    escape_sequence = F.lit("|1")
    null_marker = F.lit("|0")
    parts = [
        F.coalesce(F.replace(text, escape_char, escape_sequence), null_marker)
        for text in texts
    ]
    return isolate_codegen(F.unhex(F.sha2(F.concat_ws("|,", *parts), 256)))
