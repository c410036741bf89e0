"""Detect and redact PII by scoring high-recall candidate spans with boosted trees.

Strict base patterns match well-formed email addresses, IPv4 addresses, card numbers and
international phone numbers. Permissive generators add many more candidates, often overlapping:
every span of consecutive numbers that could be a phone, card or national ID number, obfuscated
addresses, dates and so on. The model scores each candidate from its format and nearby context
keywords. No shuffle is required.
"""

import ipaddress
from collections import deque
from collections.abc import Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame

from pulselake.llm.boosting import BoostedTrees
from pulselake.llm.spans import Detector, Proposer, Span, fit_detector

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "address")

MIN_RECALL = 0.97
MAX_TRAINING_ROWS = 10_000

# An email match can only start at the end of the previous match or at the start of a run of valid
# characters. Anchoring it there and avoiding backtracking keeps all base patterns linear-time.
_BASE_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r"(?: ?@ ?| ?[\[(](?i:at)[\])] ?)"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| (?i:dot) )"
_NAME = r"(?<![\w.%+-])[\w.%+-]{1,64}+"
_DATE_END = r"(?:[0-9]{4}|[0-9]{1,2})"
_STREET = r"(?:St|Street|Ave|Avenue|Rd|Road|Lane|Drive|Way)\b"
_CANDIDATE_PATTERNS = [
    ("email", regex.compile(rf"{_NAME}{_AT}[\w-]++(?:(?:\.|{_DOT})[\w-]++)*+")),
    ("email", regex.compile(rf"{_NAME} (?i:at) [\w-]++(?:{_DOT}[\w-]++)++")),
    ("ip", regex.compile(r"(?<![0-9])[0-9]++(?:(?:\.|\[\.\])[0-9]++){3,}+")),
    (
        "ip",
        regex.compile(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])"
        ),
    ),
    (
        "iban",
        regex.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ),
    (
        "birth_date",
        regex.compile(rf"(?<![0-9./-]){_DATE_END}([./-])[0-9]{{1,2}}\1{_DATE_END}\b"),
    ),
    (
        "birth_date",
        regex.compile(r"\b(?:[0-9]{1,2} \pL{3,9}|\pL{3,9} [0-9]{1,2},) [0-9]{4}\b"),
    ),
    ("address", regex.compile(r"\b[0-9]{1,5}(?: \p{Lu}\pL++){1,3}? " + _STREET)),
]
_NUMBER = regex.compile(
    r"\+?(?:\([0-9]++\)[0-9]*+|[0-9]++)(?:[./-][0-9]++|\([0-9]++\)[0-9]*+)*+"
)
_DIGIT_COUNTS = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "national_id": range(9, 12),
}
_MAX_DIGITS = max(map(max, _DIGIT_COUNTS.values()))

# Keywords that suggest a nearby span is or is not PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write kontakt courriel correo",
    "ip": "ip ipv4 ipv6 host client server login connection",
    "card": "card visa mastercard amex credit debit payment karte kreditkarte carte tarjeta",
    "phone": """phone tel telephone mobile cell call ring dial reach text sms fax voicemail telefon
        handy anrufen erreichbar téléphone portable appeler teléfono móvil llamar""",
    "national_id": "ssn social security taxpayer passport insurance steuernummer passeport",
    "iban": "iban account bank transfer konto compte cuenta",
    "birth_date": "born birth birthday dob geboren geburtsdatum né née naissance nacimiento",
    "address": "address lives home deliver ship adresse dirección",
    "business": "order invoice serial isbn sku tracking ticket part ref id total price rechnung",
    "technical": "version build release section chapter oid timestamp mac time port commit",
    "event": "published updated posted due expires meeting released",
    "owner": "my our your his her their meine unsere mon notre mi nuestro",
    "number": "number nummer numéro número",
}
_KEYWORD_GROUPS = {
    word: group
    for group, keywords in enumerate(CONTEXT_KEYWORDS.values())
    for word in keywords.split()
}
_CONTEXT_CHARACTERS = 48
_LETTERS = regex.compile(r"\pL\w*")
_DIGITS = regex.compile(r"[0-9]+")


def fit_pii_detector(
    examples: DataFrame,
    min_recall: float = MIN_RECALL,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Detector:
    """Fit a PII detector on labelled texts. See ``spans.fit_detector`` for the input format."""
    proposer = Proposer(
        r"[0-9@:]|(?i:[\[(]at[\])]|\bdot\b)", base_spans, candidates, _extract_features
    )
    return fit_detector(
        examples, proposer, BoostedTrees.fit, min_recall, max_training_rows
    )


def base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base pattern that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_well_formed(kind, match[0])
    ]


def candidates(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    # Sliding window of consecutive numbers separated by single spaces, most recent first.
    window, end = deque(maxlen=_MAX_DIGITS), None
    for match in _NUMBER.finditer(text):
        if end != match.start() - 1 or text[end] != " ":
            window.clear()
        window.appendleft((match.start(), len(_extract_digits(match[0]))))
        end, n_digits = match.end(), 0
        for start, size in window:
            n_digits += size
            kinds = [
                kind for kind, counts in _DIGIT_COUNTS.items() if n_digits in counts
            ]
            yield from (Span(kind, start, end) for kind in kinds)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_well_formed(kind: str, value: str) -> bool:
    digits = _extract_digits(value)
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _passes_kind_validation(kind: str, value: str) -> bool:
    """Return whether the value passes its kind's syntax or checksum test (Luhn by default)."""
    if kind == "ip":
        try:
            return ipaddress.ip_address(value.replace("[.]", ".")) is not None
        except ValueError:
            return False
    if kind == "email":
        return regex.search(rf"(?:\.|{_DOT})\pL{{2,}}$", value) is not None
    return (
        iban_remainder(value) == 1
        if kind == "iban"
        else passes_luhn(_extract_digits(value))
    )


def _extract_features(text: str, span: Span) -> np.ndarray:
    """Build a span's feature row: kind, format, adjacent characters and keyword group distances."""
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start].lower()
    right_context = text[span.end : span.end + _CONTEXT_CHARACTERS].lower()
    digit_groups = _DIGITS.findall(value) or [""]
    digits = "".join(digit_groups)
    sizes = [len(group) for group in digit_groups]
    format_features = [
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or -1),
        len(sizes),
        *(sizes + [0, 0])[:3],
        sizes[-1],
        max(sizes),
        min(sizes),
        *(value.count(char) for char in " .-/:(+@"),
        _passes_kind_validation(span.kind, value),
    ]
    boundary_features = [
        left_context[-1:].isalpha(),
        left_context[-1:] in ("#", "$", "€", "/", "=", "-", "_"),
        left_context.rstrip(" )")[-1:].isdigit(),
        right_context[:1].isalpha(),
        right_context[:1] in ("%", "/", "-", "_", ":"),
        right_context.lstrip(" (")[:1].isdigit(),
    ]
    distances = [_CONTEXT_CHARACTERS] * len(CONTEXT_KEYWORDS)
    for side, words in enumerate(
        [_LETTERS.findall(left_context)[::-1], _LETTERS.findall(right_context)[:1]]
    ):
        for distance, word in enumerate(words):
            if (group := _KEYWORD_GROUPS.get(word)) is not None:
                distances[group] = min(distances[group], distance + side / 2)
    kind_one_hot = [span.kind == kind for kind in KINDS]
    return np.array(
        [[*kind_one_hot, *format_features, *boundary_features, *distances]], np.float32
    )
