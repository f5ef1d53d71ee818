"""PII pattern definitions: validated formats, and the labelers that vote on ambiguous spans.

Quantifiers are possessive or guarded by a lookbehind, so every search runs in linear time and
constant stack space, even on a megabyte of text without whitespace.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.llm.expressions import let


class ValidatedPattern(NamedTuple):
    """A PII pattern whose matches are accepted if they pass a validation check."""

    pattern: str
    # Cheap prefilter regex: text that does not match it cannot match the full pattern.
    clue: str
    is_valid: Callable[[Column], Column]


class Labeler(NamedTuple):
    """A labeling function that votes +1 or -1 if its pattern matches the span or its context."""

    family: str
    looks_at: str
    pattern: str
    vote: int
    # Prior estimate of the labeler's accuracy.
    trust: float


class AmbiguousPattern(NamedTuple):
    """A PII pattern that only generates candidate spans, which its labelers vote on."""

    pattern: str
    clue: str
    labelers: tuple[Labeler, ...]


DIGIT, ANYTHING = "[0-9]", ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.length(digits).between(13, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


VALIDATED_PATTERNS = {
    "email": ValidatedPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    "ip": ValidatedPattern(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", DIGIT, _is_ip
    ),
    "card": ValidatedPattern(r"[0-9](?:[\x20-]?[0-9])++", DIGIT, _is_card_number),
    "phone": ValidatedPattern(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        DIGIT,
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}


def _regex_labeler(pattern: str, vote: int, prior: float) -> Labeler:
    return Labeler("regex", "value", pattern, vote, prior)


def _gazetteer_labeler(template: str, entries: str, vote: int, prior: float) -> Labeler:
    """Build a labeler that matches any of the entries at the ``{}`` placeholder in ``template``."""
    return Labeler("gazetteer", "value", template.format(_any_of(entries)), vote, prior)


def _context_labeler(
    cues: str, vote: int, prior: float, words_between: int = 2
) -> Labeler:
    """Build a labeler that matches any cue word shortly before the span, ignoring case."""
    pattern = rf"(?i)(?<![a-z]){_any_of(cues)}(?:\W+\w+){{0,{words_between}}}\W*\z"
    return Labeler("context", "before", pattern, vote, prior)


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Common given names and surnames in English, French, German, Portuguese and Spanish.
_GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Daniel David Elizabeth Emma
    Francisco Hans James Jane Jean Jennifer João John José Joseph Juan Julia Klaus Laura Linda Lucas
    Luis Manuel Maria Marie Mary Michael Michel Patricia Paul Pedro Peter Pierre Richard Robert
    Sabine Sarah Sophie Susan Thomas Ursula William
"""
_SURNAMES = """
    Bernard Brown Davis Dubois Fernández Fischer García González Johnson Jones López Martin Martínez
    Meyer Miller Moreau Müller Oliveira Pereira Petit Rodríguez Santos Schmidt Schneider Silva Smith
    Souza Taylor Weber Williams Wilson
"""
# Capitalised words that indicate an organisation, place or other non-person entity.
_NON_PERSON_WORDS = """
    Airport Association Avenue Bank City College Commons Company Corporation County Department
    Foundation General Hospital Hotel Inc Institute International Island Lake License Museum
    National New Public Republic River Road School Software States Street The United University
"""
_NAME_CUES = "Contact Dear Dr Frau Hello Herr Hi Miss Mme Mr Mrs Ms Name Prof Regards Signed Sr Sra"
_STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
_MONTHS = "January February March April May June July August September October November December"
_TOLL_FREE_PREFIXES = "800 833 844 855 866 877 888"
# Example ID numbers used in forms and manuals.
_PLACEHOLDER_IDS = "000-00-0000 111-11-1111 123-45-6789 987-65-4321"
# Prefixes of common API key formats.
_API_KEY_PREFIXES = "AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
_ARTICLE_CUES = (
    "article invoice isbn item model order part serial sku ticket tracking version"
)

AMBIGUOUS_PATTERNS = {
    "name": AmbiguousPattern(
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!\b{_any_of(_NAME_CUES)})"
        r"(?:\x20\p{Lu}\p{Ll}++){1,2}(?!\p{L})",
        ANYTHING,
        (
            _regex_labeler(r"^(\S+) \1\b", -1, 0.95),
            _gazetteer_labeler("^{} ", _GIVEN_NAMES, +1, 0.8),
            _gazetteer_labeler(" {}$", _SURNAMES, +1, 0.7),
            _gazetteer_labeler(r"\b{}\b", _NON_PERSON_WORDS, -1, 0.95),
            _context_labeler(_NAME_CUES, +1, 0.85, words_between=0),
            _context_labeler("at in near the", -1, 0.6, words_between=0),
        ),
    ),
    "address": AmbiguousPattern(
        r"[0-9](?<![\w.,-].)[0-9]{0,4}(?:\x20\p{Lu}\p{Ll}++){2,4}",
        DIGIT,
        (
            _regex_labeler(r"^(?:0|19\d\d |20\d\d )", -1, 0.7),
            _gazetteer_labeler(" {}$", _STREET_TYPES, +1, 0.9),
            _gazetteer_labeler(" {} ", _MONTHS, -1, 0.8),
            _context_labeler("address deliver live lives resides ship", +1, 0.7),
        ),
    ),
    "local_phone": AmbiguousPattern(
        r"(?=[(0-9])(?<![\w+().-])(?<![0-9)]\x20)"
        r"\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,5}[\x20.-][0-9]{4}(?![\x20.-]?[0-9])",
        DIGIT,
        (
            _regex_labeler(r"^\(\d+\) \d+-\d+$", +1, 0.9),
            _regex_labeler(r"^[2-9]\d\d([.-])[2-9]\d\d\1", +1, 0.7),
            _gazetteer_labeler(r"^\(?{}\b", _TOLL_FREE_PREFIXES, -1, 0.9),
            _context_labeler(
                "call cell fax mobile phone tel telefon telefone telephone", +1, 0.9
            ),
            _context_labeler(_ARTICLE_CUES, -1, 0.9, words_between=1),
        ),
    ),
    "id_number": AmbiguousPattern(
        r"[0-9](?<![\w.-].)[0-9]{2}(?:-[0-9]{2}-[0-9]{4}|\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?![\w-])",
        DIGIT,
        (
            _regex_labeler(r"^(?!000|666|9)\d+-(?!00)\d+-(?!0000)|\.", +1, 0.8),
            _gazetteer_labeler("^{}$", _PLACEHOLDER_IDS, -1, 0.95),
            _context_labeler("cpf security ssn taxpayer", +1, 0.9),
            _context_labeler(_ARTICLE_CUES, -1, 0.9, words_between=1),
        ),
    ),
    "secret": AmbiguousPattern(
        r"(?<![\w-])(?=[\w-]{16})(?=[0-9_-]*+[A-Za-z])"
        rf"(?=[A-Za-z_-]*+[0-9]|{_any_of(_API_KEY_PREFIXES)})[\w-]++(?!@)",
        ANYTHING,
        (
            _regex_labeler(r"^(?:[A-Z0-9]{20}|[0-9a-f]{32,})$", +1, 0.65),
            _regex_labeler(r"[_-][a-z]{3,}+[_-]", -1, 0.7),
            _gazetteer_labeler("^{}", _API_KEY_PREFIXES, +1, 0.9),
            _gazetteer_labeler(
                "(?i){}", "changeme dummy example placeholder xxxx", -1, 0.9
            ),
            _context_labeler(
                "bearer key passwd password pwd secret token", +1, 0.9, words_between=1
            ),
            _context_labeler(
                "checksum commit digest hash md5 sha1 sha256 uuid", -1, 0.9
            ),
        ),
    ),
}
