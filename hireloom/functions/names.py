"""Normalization of personal names for matching across case, accents and scripts."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cyrillic and Greek lowercase letters, in alphabetical order, with their usual romanization.
CYRILLIC = (
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "a,b,v,g,d,e,e,zh,z,i,i,k,l,m,n,o,p,r,s,t,u,f,h,c,ch,sh,shch,,y,,e,yu,ya",
)
GREEK = (
    "αβγδεζηθικλμνξοπρςστυφχψω",
    "a,v,g,d,e,z,i,th,i,k,l,m,n,x,o,p,r,s,s,t,y,f,ch,ps,o",
)
# Latin letters that Unicode doesn't decompose into a base letter and an accent.
NON_DECOMPOSABLE = "ßæðøþđıłœ", "ss,ae,d,o,th,d,i,l,oe"


def _build_transliteration_map() -> dict[str, str]:
    mapping = {}
    for letters, replacements in (CYRILLIC, GREEK, NON_DECOMPOSABLE):
        mapping.update(zip(letters, replacements.split(","), strict=True))
    for letter in map(
        chr, [*range(0xE0, 0x250), *range(0x390, 0x3CF), *range(0x1E00, 0x1F00)]
    ):
        base = unicodedata.normalize("NFD", letter)[0]
        if letter.islower() and base != letter:
            mapping.setdefault(letter, mapping.get(base, base))
    return mapping


def folded_name(name: Column) -> Column:
    """Lowercase a name, strip accents and non-letters, and romanize Cyrillic and Greek; null if nothing remains."""
    mapping = _build_transliteration_map()
    char_map = {
        letter: replacement
        for letter, replacement in mapping.items()
        if len(replacement) == 1
    }
    folded = F.translate(
        F.regexp_replace(F.lower(name), r"\P{L}", ""),
        "".join(char_map),
        "".join(char_map.values()),
    )
    for letter in sorted(mapping.keys() - char_map.keys()):
        folded = F.replace(folded, F.lit(letter), F.lit(mapping[letter]))
    return F.nullif(folded, F.lit(""))
