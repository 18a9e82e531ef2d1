"""Detect and mask personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, URL schemes, digits and keywords that precede an
identifier. A small parser for each kind then expands its anchor to a candidate span, which a validator
accepts or rejects. Text without an anchor needs no further processing, and there is no shuffle.

Within a kind, candidates are leftmost and non-overlapping, and substrings of a rejected one are not retried.
Spans of different kinds may overlap. Offsets are zero-based code point positions with an exclusive end.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from transitloom.llm.arrays import map_texts
from transitloom.llm.corpus import replace_text, document_struct, text_or_empty

SCHEMES = (
    "http://",
    "https://",
    "ftp://",
    "ssh://",
    "postgres://",
    "postgresql://",
    "mysql://",
    "mongodb://",
)
ACCOUNT_KEYWORDS = ("account", "acct", "compte", "cuenta", "konto", "kontonummer")
SECRET_KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
# Access key prefixes of some widely used services.
KEY_PREFIXES = ("AKIA", "ghp_", "sk_live_", "xoxb-")

_DIGITS = frozenset(string.digits)
_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IDENTIFYING_URL = re.compile(
    r"://[^/?#]*@|[?&](?:email|key|password|session|token|user|username)=[^&]",
    re.IGNORECASE,
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Parser:
    """Expands an anchor to the left over the characters in `before`, and to the right by matching `grammar`.

    The regex is matched only at the anchor position. If it has a capture group, that group is the candidate.
    """

    kind: str
    anchors: Sequence[str]
    grammar: re.Pattern
    before: frozenset[str] = frozenset()
    is_valid: Callable[[str], bool] = bool

    def expand(
        self, text: str, anchor_pos: int, min_start: int
    ) -> tuple[int, int] | None:
        """Return the bounds of the candidate around an anchor, starting no earlier than `min_start`, or None."""
        start = anchor_pos
        while start > min_start and text[start - 1] in self.before:
            start -= 1
        if (self.before and start == anchor_pos) or not (
            match := self.grammar.match(text, anchor_pos)
        ):
            return None
        return match.span(1) if self.grammar.groups else (start, match.end())


def _extract_digits(candidate: str) -> list[int]:
    return [int(char) for char in candidate if char in _DIGITS]


def _is_ip_address(candidate: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(candidate: str) -> bool:
    digits = _extract_digits(candidate)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(candidate: str) -> bool:
    return 8 <= len(_extract_digits(candidate)) <= 15


def _is_iban(candidate: str) -> bool:
    compact = candidate.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_not_plain_word(candidate: str) -> bool:
    return not candidate.rstrip(".!?").isalpha()


def _case_variants(words: Sequence[str]) -> list[str]:
    return [
        variant for word in words for variant in (word, word.capitalize(), word.upper())
    ]


PARSERS = (
    Parser(
        "email",
        ["@"],
        re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
        _MAILBOX_CHARACTERS,
    ),
    Parser(
        "ip",
        [f".{digit}" for digit in string.digits],
        re.compile(r"(?:\.[0-9]++){3}"),
        _DIGITS,
        _is_ip_address,
    ),
    Parser(
        "card",
        string.digits,
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        is_valid=_is_card_number,
    ),
    Parser(
        "phone",
        ["+"],
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_valid=_is_phone_number,
    ),
    Parser(
        "address",
        _case_variants(SCHEMES),
        re.compile(r"""\w+://[^\s<>"']*[^\s<>"'.,;:!?)\]]"""),
        is_valid=lambda url: bool(_IDENTIFYING_URL.search(url)),
    ),
    Parser(
        "iban",
        _case_variants(["iban"]),
        re.compile(
            r"\b\w{4}[ :]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?)\b"
        ),
        is_valid=_is_iban,
    ),
    Parser(
        "account",
        _case_variants(ACCOUNT_KEYWORDS),
        re.compile(
            r"\b[a-z]{4,11}\.?(?: (?:number|no|nr|id)\.?)?[ :=#]{1,4}([0-9](?:-?[0-9]){5,}+)",
            re.IGNORECASE,
        ),
    ),
    Parser(
        "secret",
        _case_variants(SECRET_KEYWORDS),
        re.compile(r"""\w{5,8}["']? ?[=:] ?["']?([^\s"',;&]{6,}+)"""),
        is_valid=_is_not_plain_word,
    ),
    Parser(
        "key",
        KEY_PREFIXES,
        re.compile(r"\b(?:AKIA[A-Z0-9]{16}\b|[a-z][A-Za-z0-9_-]{23,}+)"),
    ),
)


class Scanner:
    """Scans text for personal data with one Aho-Corasick automaton built from the anchors of all parsers."""

    def __init__(self, parsers: Sequence[Parser] = PARSERS):
        self._parsers = parsers
        parser_ids_by_anchor = defaultdict(list)
        for parser_id, parser in enumerate(parsers):
            for anchor in parser.anchors:
                parser_ids_by_anchor[anchor].append(parser_id)
        self._automaton = ahocorasick.Automaton()
        for anchor, parser_ids in parser_ids_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parser_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the spans that pass validation, ordered by parser and then by start offset."""
        parsed_up_to = [0] * len(self._parsers)
        matches = []
        for last_pos, (length, parser_ids) in self._automaton.iter(text):
            anchor_pos = last_pos - length + 1
            for parser_id in parser_ids:
                parser = self._parsers[parser_id]
                min_start = parsed_up_to[parser_id]
                if anchor_pos >= min_start and (
                    bounds := parser.expand(text, anchor_pos, min_start)
                ):
                    parsed_up_to[parser_id] = bounds[1]
                    if parser.is_valid(text[slice(*bounds)]):
                        matches.append((parser_id, Span(parser.kind, *bounds)))
        return [span for _, span in sorted(matches)]

    def masked(self, text: str) -> str | None:
        """Replace each span with a placeholder, merging overlapping spans. Return None if there are no spans."""
        parts, cursor = [], 0
        for span in sorted(self.spans(text), key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]]) if parts else None


def find_personal_data(
    documents_df: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Return `doc_id` and `spans` (`kind`, `start`, `end`) for each row. Null and empty texts have no spans."""
    scanner = Scanner(parsers)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text) for text in texts.to_pylist()], _SPANS_TYPE
        )

    spans = map_texts(
        text_or_empty(), scan, "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return documents_df.select("doc_id", spans.alias("spans"))


def mask_personal_data(
    documents_df: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Replace personal data with placeholders such as `[EMAIL]`. Other texts, including nulls, are left unchanged."""
    scanner = Scanner(parsers)

    def mask(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.masked(text) for text in texts.to_pylist()], pa.string()
        )

    texts_df = documents_df.select(document_struct(), text_or_empty().alias("text"))
    return replace_text(texts_df, map_texts(texts_df["text"], mask, "string"))
