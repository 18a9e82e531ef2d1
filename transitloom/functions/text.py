"""Normalise names from different publishers for matching and display."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitloom.functions.columns import ColumnOrName, lookup

# Characters with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# French stopwords, plus signage terms that don't help distinguish stops.
STOPWORDS = tuple(
    "le la les de du des un une et en au aux par sur sous pour dans ce se sa son ses que qui ne pas plus ou "
    "il elle ils elles je tu nous vous mon ton rer terminus hall depart arrivee".split()
)

# Canonical short forms of words that publishers abbreviate inconsistently.
ABBREVIATIONS = {
    "saint": "st",
    "sainte": "ste",
    "route": "rte",
    "chemin": "ch",
    "boulevard": "bd",
    "avenue": "av",
}


def trim_space(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def rtrim_space(text: ColumnOrName) -> Column:
    """Remove trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)(?<!\s)\s++\z", "")


def fold_accents(text: ColumnOrName) -> Column:
    """Apply Unicode NFKD normalisation and drop combining marks.

    Spark has no normalisation function, but calling its bundled ICU library keeps the work in the JVM.
    The call is slow, so it is skipped for ASCII-only text.
    """
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    folded = F.when(
        F.octet_length(text) > F.length(text),
        F.regexp_replace(decomposed, r"\p{M}+", ""),
    )
    return F.coalesce(folded, text)


def slugify(text: ColumnOrName) -> Column:
    """Normalise text to lowercase words separated by single spaces, without accents, digits or punctuation."""
    return F.trim(
        F.regexp_replace(F.lower(fold_accents(text)), r"[^\p{L}\p{Nl}\p{No}]+", " ")
    )


def reduce_name(
    name: ColumnOrName,
    stopwords: Sequence[str] = STOPWORDS,
    abbreviations: Mapping[str, str] = ABBREVIATIONS,
) -> Column:
    """Normalise a stop name for matching: "Gare de Saint-Étienne" becomes "gare st etienne".

    Falls back to the lowercased name if it contains only stopwords and single letters.
    """
    words = F.filter(
        F.split(slugify(name), " "),
        lambda word: (F.length(word) > 1) & ~word.isin(*stopwords),
    )
    abbreviated = F.transform(
        words, lambda word: F.coalesce(lookup(abbreviations, word), word)
    )
    return F.coalesce(
        F.nullif(F.array_join(abbreviated, " "), F.lit("")), F.lower(name)
    )


def title_case(text: ColumnOrName) -> Column:
    """Trim and capitalise each run of letters. Unlike `initcap`, this produces "Saint-Denis L'Église"."""
    tokens = F.regexp_extract_all(trim_space(text), F.lit(r"\p{L}+|\P{L}"), 0)
    capitalised = F.transform(
        tokens,
        lambda token: F.concat(
            F.upper(token.substr(1, 1)), F.lower(F.substr(token, F.lit(2)))
        ),
    )
    return F.array_join(capitalised, "")


def trailing_word(text: ColumnOrName) -> Column:
    """Extract the trailing word characters, or null if there are none: "101_SA:GARE" returns "GARE"."""
    return F.regexp_substr(text, F.lit(r"(?U)(?<!\w)\w++\z"))


def language_tag(tag: ColumnOrName) -> Column:
    """Uppercase a language tag, replace "FR-FR" with "FR", and convert an empty tag to null."""
    return F.nullif(F.array_join(F.split(F.upper(tag), "FR-FR", 2), "FR"), F.lit(""))
