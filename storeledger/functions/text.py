"""Text keys for sorting and grouping names.

Three orders are offered for names:

* ``name_key``: the name in upper case (Unicode default full case mapping)
  without trailing blanks, compared code point by code point. Leading blanks
  count. This is the library's default directory order.
* ``accent_insensitive_key``: the name under the Unicode Collation
  Algorithm's root table at primary strength, trailing blanks removed, so
  case and accents do not matter.
* ``legacy_collation_key``: the order of the general-purpose case-insensitive
  collation of the three-byte UTF-8 character set in MySQL 8, for lists that
  must match databases sorted that way: each letter weighs as its unaccented upper-case base
  letter, except letters without a canonical decomposition (such as Æ, Ø, Ð,
  Þ, Œ, Ł), which keep their own upper-case weight; ß weighs as S; trailing
  blanks are ignored.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICU root collation at primary strength, ignoring trailing spaces.
ACCENT_INSENSITIVE_COLLATION = "UNICODE_CI_AI_RTRIM"


def name_key(name: Column) -> Column:
    """Upper-case form of the name with trailing blanks removed."""
    return F.rtrim(F.upper(name))


def char_length(text: Column) -> Column:
    """Length in characters after removing trailing blanks."""
    return F.length(F.rtrim(text))


def accent_insensitive_key(name: Column) -> Column:
    """The name under a collation that ignores case, accents and trailing blanks."""
    return F.collate(name, ACCENT_INSENSITIVE_COLLATION)


def _legacy_folding() -> tuple[str, str]:
    """Character folding of the legacy collation for Latin-1 Supplement and
    Latin Extended-A letters, derived from Unicode decompositions."""
    source, target = [], []
    for code in range(0xC0, 0x180):
        char = chr(code)
        decomposed = unicodedata.normalize("NFD", char)
        marks_only = all(unicodedata.combining(c) for c in decomposed[1:])
        base = decomposed[0] if marks_only else char
        if base == "ß":  # sharp s weighs as a single S
            base = "S"
        upper = base.upper()
        folded = upper if len(upper) == 1 else char
        if folded != char:
            source.append(char)
            target.append(folded)
    return "".join(source), "".join(target)


_LEGACY_SOURCE, _LEGACY_TARGET = _legacy_folding()


def legacy_collation_key(name: Column) -> Column:
    """A binary-comparable key that orders names as the legacy collation does."""
    folded = F.translate(name, _LEGACY_SOURCE, _LEGACY_TARGET)
    return F.rtrim(F.upper(folded))
