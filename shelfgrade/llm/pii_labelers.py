"""PII candidate patterns and labeling functions for weak supervision.

Patterns avoid backtracking so that matching takes linear time and long runs cannot overflow the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    floor,
    forall,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from shelfgrade.functions.arrays import bind_once, array_sum

LABELERS = ("shape", "validity", "gazetteer", "context", "boundary")
CONTEXT_LENGTH = 40

# Gazetteers: common top-level domains, calling codes, countries that use IBANs, given names and street types.
_DOMAINS = "com org net edu gov info io me us ca uk de fr es it nl ch at be se pl ru cn jp in au br mx"
_CALLING_CODES = "1 7 20 27 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 81 82 86 90 91 351 353"
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE TR"
_GIVEN_NAMES = """
    Ahmed Alice Amanda Andrew Anna Barbara Carlos Carmen Charles Christopher Daniel David Elizabeth Emily
    Emma Fatima Francisco Hans James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen
    Klaus Laura Linda Luis Manuel Maria María Marie Mary Matthew Michael Michel Mohammed Monika Nathalie
    Olivia Patricia Paul Peter Philippe Pierre Priya Richard Robert Sarah Sophie Susan Thomas Ursula William
    Wolfgang"""
_STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way"
# Context keywords: titles that precede a name, and words that precede a non-PII number.
_TITLES = "Mr Mrs Ms Miss Dr Prof Dear Herr Frau Monsieur Madame Señor Señora"
_NON_PII_CUES = "version release build isbn doi order invoice serial sku section chapter figure timestamp"


@dataclass(frozen=True)
class PiiKind:
    """A PII entity type, with a high-recall candidate regex and the settings for its labeling functions."""

    name: str
    pattern: str
    # A cheaper prefilter regex that must match any text containing a candidate.
    needs: str
    # Regexes for the typical format and for known values, and context keywords that precede a value.
    shape: str | None = None
    gazetteer: str | None = None
    cues: str = ""
    # Range or checksum validator. If `decisive` is set, validation overrides the classifier.
    is_valid: Callable[[Column], Column] | None = None
    decisive: bool = False


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    def validate_digits(digits: Column) -> Column:
        checksum = array_sum(transform(split(reverse(digits), ""), weight_digit))
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return bind_once(_extract_digits(value), validate_digits)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"^0*(?:25[0-5]|2[0-4]\d|1?\d?\d)$"),
    )


_DIGIT = "[0-9]"
_CAPITALIZED = r"\p{Lu}\p{Ll}{1,24}+"

BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        shape=r"^[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,}$",
        gazetteer=rf"(?i)\.{_regex_alternation(_DOMAINS)}$",
        cues="email e-mail mail mailto contact write",
        decisive=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=_DIGIT,
        shape=r"^[1-9]\d{1,2}(?:\.\d{1,3}){3}$",
        cues="ip host address client server login",
        is_valid=_has_valid_octets,
        decisive=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        needs=_DIGIT,
        shape=r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{3,4}$",
        gazetteer=r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
        cues="card visa mastercard amex credit debit",
        is_valid=_passes_luhn,
        decisive=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=_DIGIT,
        shape=r"^\+\d{1,3}(?:[ .-]?\(?\d{1,4}+\)?){2,5}$",
        gazetteer=rf"^\+{_regex_alternation(_CALLING_CODES)}",
        cues="phone tel telephone mobile cell call fax",
        is_valid=lambda value: length(_extract_digits(value)).between(9, 15),
        decisive=True,
    ),
)
LEARNED_KINDS = (
    PiiKind(
        "tel",
        r"(?<![0-9])(?:\(\d{2,5}\) ?|\d{2,5}[ .-])\d{3,4}[ .-]\d{3,4}(?![0-9])",
        needs=_DIGIT,
        shape=r"^(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}([.-])\d{3}\1)\d{4}$",
        cues="phone tel telephone mobile cell call fax",
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)\d{3}([ -]?)(?!00)\d{2}\1(?!0000)\d{4}(?![0-9])",
        needs=_DIGIT,
        shape="-",
        cues="ssn social security taxpayer",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}\b)?",
        needs=_DIGIT,
        gazetteer=f"^{_regex_alternation(_IBAN_COUNTRIES)}",
        cues="iban account bank transfer",
        is_valid=_passes_mod_97,
    ),
    PiiKind(
        "account",
        r"(?<![0-9])(?:\d{8,}+|\d{4}(?:[ -]\d{4}(?![0-9])){2,}+)",
        needs=_DIGIT,
        shape=r"^\d{16}$|(?:\d{4}[ -]){3}",
        cues="account acct card passport licence license patient member customer",
    ),
    PiiKind(
        "address",
        rf"(?<![0-9])\d{{1,5}}(?: {_CAPITALIZED}){{2,4}}+",
        needs=_DIGIT,
        gazetteer=rf"\p{{L}} {_regex_alternation(_STREET_TYPES)}\b",
        cues="address lives living resides deliver ship",
    ),
    PiiKind(
        "mailbox",
        r"(?i)(?<![\w.])[\w.]{1,64}+ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[\w-]++)++",
        needs=r"[(\[]",
        shape=r"(?i)[(\[ ]dot[)\] ]",
        gazetteer=rf"(?i)\b{_regex_alternation(_DOMAINS)}$",
        cues="email e-mail mail contact write",
    ),
    PiiKind(
        "name",
        rf"{_CAPITALIZED}(?= \p{{Lu}})(?<!\b{_regex_alternation(_TITLES)})(?: {_CAPITALIZED}){{1,2}}+",
        needs=" ",
        gazetteer=rf"(?:^| ){_regex_alternation(_GIVEN_NAMES)} ",
        cues=f"{_TITLES} name named signed sincerely regards",
    ),
)


def is_valid(kind: PiiKind, match: Column) -> Column:
    """Return whether a match passes its kind's validator, or true if the kind has no validator."""
    return kind.is_valid(match["value"]) if kind.is_valid else lit(True)


def votes(kind: PiiKind, match: Column) -> Column:
    """Return one vote per labeling function in `LABELERS`: 1 for PII, -1 for non-PII and 0 to abstain."""

    def vote_on_pattern(pattern: str | None) -> Column:
        return match["value"].rlike(pattern).cast("int") if pattern else lit(0)

    def is_preceded_by(cues: str) -> Column:
        return match["before"].rlike(
            rf"(?iU)\b{_regex_alternation(cues)}\b\W*+(?:\w++\W++){{0,2}}$"
        )

    validity = when(is_valid(kind, match), 1).otherwise(-1) if kind.is_valid else lit(0)
    context = (
        when(is_preceded_by(kind.cues), 1)
        .when(is_preceded_by(_NON_PII_CUES), -1)
        .otherwise(0)
    )
    is_embedded = match["before"].rlike(r"[\p{L}\d_/=]\z") | match["after"].rlike(
        r"^[\p{L}\d_/]"
    )
    return array(
        vote_on_pattern(kind.shape),
        validity,
        vote_on_pattern(kind.gazetteer),
        context,
        -is_embedded.cast("int"),
    )


def traits(match: Column) -> Column:
    """Return features not used by the labeling functions: the match's length bucket and surrounding punctuation."""
    length_bucket = least(floor(length(match["value"]) / 8), lit(3))
    return array(
        concat(lit("size"), length_bucket),
        when(match["before"].rlike(r":\s*\z"), "after colon"),
        when(match["after"].rlike(r"^(?:[.,;\n]|\z)"), "ends clause"),
    )
