"""Compute word, symbol and repetition counts for a text in a single Spark expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitloom.llm.corpus import let

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WINDOW_WORDS = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on ASCII whitespace.

    - `n_words`: words.
    - `word_chars`: code points in all words.
    - `n_symbols`: characters in `#*$%&|<>`.
    - `n_lines`: non-blank lines.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated word trigram, including its first occurrence.
    - `n_capitals`: uppercase letters.
    - `n_punctuation`: punctuation marks.
    """
    words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_characters(text, "[#*$%&|<>]"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_punctuation": _count_characters(text, r"\p{P}"),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in fields.items())
        )

    return let(
        words, lambda words: let(lines, lambda lines: build_counts(words, lines))
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return F.regexp_count(text, F.lit(character_class))


def _count_repeated_words(words: Column) -> Column:
    # Integers sort much faster than strings, so find candidate duplicates by hash before comparing their words.
    # Each key packs the n-gram's hash into the upper 32 bits and its position into the lower 32 bits.
    def encode_ngram(start: Column) -> Column:
        ngram = [
            words[start + offset] if offset else words[start]
            for offset in range(_WINDOW_WORDS)
        ]
        return F.shiftleft(F.xxhash64(*ngram), 32).bitwiseOR(start)

    def decode_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram = F.array_join(F.slice(words, start + 1, _WINDOW_WORDS), " ")
        return F.struct(ngram.alias("words"), start.alias("start"))

    ngram_keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), encode_ngram
    )
    candidates = _filter_duplicates_by_key(
        ngram_keys, lambda key: F.shiftright(key, 32)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    positions = F.transform(
        repeated,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + _WINDOW_WORDS - 1),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' primary sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
