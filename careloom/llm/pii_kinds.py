"""PII type definitions and the labeling functions that vote on candidate matches."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.llm import gazetteers as lists

DIGIT, CAPITAL = "[0-9]", r"\p{Lu}"


@dataclass(frozen=True)
class PiiType:
    """The regex, validator, context cues and gazetteer patterns for one type of PII."""

    name: str
    pattern: str
    hint: str
    """A cheap prefilter regex found in every match. Texts that don't contain it are skipped."""
    well_formed: Callable[[Column], Column]
    """Validates a value's format; returns null when the format is inconclusive."""
    cues: Sequence[str]
    base: bool = False
    """Whether a well-formed match is always reported, regardless of the classifier's prediction."""
    listed_start: str | None = None
    listed_end: str | None = None
    listed_against: str | None = None


def _regex_alternation(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


def _whole_word_regex(words: Sequence[str]) -> str:
    return rf"(?<!\p{{L}}){_regex_alternation(words)}(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _no_validation(value: Column) -> Column:
    return F.lit(None).cast("boolean")


def _is_valid_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and passes the Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_valid_iban(value: Column) -> Column:
    """Check that the IBAN, with its first four characters moved to the end, equals 1 mod 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rearranged = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rearranged, ""), F.lit(0), update_remainder) == 1


# These patterns use possessive quantifiers and are anchored to the start of a character run. They
# match the same text as the naive versions, but avoid deep recursion and quadratic backtracking on
# very long runs.
EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
NUMBER_START = r"(?=[0-9(])(?<![\w+./-])"
NUMBER_END = r"(?![\w/-]|\.[0-9])"
NAME_WORD = r"\p{Lu}\p{Ll}{1,20}(?:['-]?\p{Lu}\p{Ll}{1,20})?(?![\p{L}\p{N}@])"
FULL_NAME = rf"{NAME_WORD}(?: {CAPITAL}\.)?(?: {NAME_WORD}){{1,2}}"
PHONE_GROUPING_PATTERN = r"^(?:\(|\d{3}([.-])\d{3}\1\d{4}$|0\d[ .]\d\d[ .])"
IPV6_HEXTET = "[0-9A-Fa-f]{1,4}"
SPELLED_AT = r" ?[(\[]at[)\]] ?"
SPELLED_DOT = r"(?:\.| ?[(\[]dot[)\]] ?| dot )"
MONTH = _regex_alternation(lists.MONTHS)
TITLE = _regex_alternation(lists.HONORIFICS)
ANY_MAILBOX = r"[\p{L}\p{M}\p{N}._%+-]"
ANY_DOMAIN = r"[\p{L}\p{M}\p{N}-]"
STREET_NAME = (
    rf"(?:(?: (?:d[eu]|de[ls]|l[ae]s?|los)){{0,2}} (?:[dl]')?{NAME_WORD}){{1,3}}"
)
HOUSE_NUMBER = f"[0-9]{{1,4}}[a-z]?{NUMBER_END}"

PII_TYPES = (
    PiiType(
        "email",
        rf"(?:\G|(?<!{EMAIL_LOCAL_CHAR})){EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
        lists.EMAIL_CUES,
        base=True,
        listed_start=f"(?i)@{_regex_alternation(lists.EMAIL_PROVIDERS)}",
        listed_end=rf"(?i)\.{_regex_alternation(lists.TOP_LEVEL_DOMAINS)}$",
        listed_against=f"(?i)^{_regex_alternation(lists.ROLE_MAILBOXES)}@",
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        DIGIT,
        lambda value: value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        lists.IP_ADDRESS_CUES,
        base=True,
        listed_against=f"^{_regex_alternation(lists.NON_PUBLIC_IP_PREFIXES)}",
    ),
    PiiType(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        DIGIT,
        _is_valid_card_number,
        lists.CARD_CUES,
        base=True,
        listed_start=f"^(?=.{{12,23}}$){_regex_alternation(lists.CARD_PREFIXES)}",
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        DIGIT,
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        lists.PHONE_CUES,
        base=True,
        listed_start=rf"^\+{_regex_alternation(lists.CALLING_CODES)}[ (-]",
    ),
    PiiType(
        "local_phone",
        rf"{NUMBER_START}(?:0[1-9](?:[ .][0-9]{{2}}){{4}}|[0-9]{{9,11}}"
        rf"|(?:\([0-9]{{2,5}}\) ?|[0-9]{{2,5}}[ .-])?[0-9]{{3,4}}[ .-][0-9]{{3,8}}){NUMBER_END}",
        DIGIT,
        lambda value: F.when(value.rlike(PHONE_GROUPING_PATTERN), True),
        lists.PHONE_CUES,
    ),
    PiiType(
        "national_id",
        f"{NUMBER_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{NUMBER_END}",
        DIGIT,
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        lists.ID_CUES,
    ),
    PiiType(
        "passport",
        rf"[A-Z](?<![\w/-][A-Z])[A-Z]{{0,2}}[0-9]{{6,8}}{NUMBER_END}",
        DIGIT,
        _no_validation,
        lists.PASSPORT_CUES,
    ),
    PiiType(
        "iban",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        DIGIT,
        _is_valid_iban,
        lists.BANK_CUES,
        listed_start=f"^{_regex_alternation(lists.IBAN_COUNTRIES)}",
    ),
    PiiType(
        "ipv6",
        rf"(?<![\w:]){IPV6_HEXTET}(?:(?::{IPV6_HEXTET}){{7}}|(?::{IPV6_HEXTET}){{0,5}}:(?::{IPV6_HEXTET}){{1,6}})(?!:?\w)",
        ":",
        lambda value: value.rlike("^[23][0-9A-Fa-f]{3}:"),
        lists.IP_ADDRESS_CUES,
    ),
    PiiType(
        "international_email",
        rf"(?<!{ANY_MAILBOX})(?={EMAIL_LOCAL_CHAR}*+(?:@[A-Za-z0-9.-]*+)?[\p{{L}}\p{{M}}])"
        rf"{ANY_MAILBOX}++@{ANY_DOMAIN}++(?:\.{ANY_DOMAIN}++)++",
        "@",
        # In scripts written without spaces, the match can include the surrounding words.
        lambda value: F.when(~value.rlike(r"[\p{L}&&\P{IsLatin}]"), True),
        lists.EMAIL_CUES,
    ),
    PiiType(
        "spelled_email",
        rf"(?<!{EMAIL_LOCAL_CHAR}){EMAIL_LOCAL_CHAR}++{SPELLED_AT}[A-Za-z0-9-]++(?:{SPELLED_DOT}[A-Za-z0-9-]++)++",
        r"[(\[]",
        lambda value: F.lit(True),
        lists.EMAIL_CUES,
        listed_end=rf"(?i)\W{_regex_alternation(lists.TOP_LEVEL_DOMAINS)}$",
        listed_against=f"(?i)^{_regex_alternation(lists.ROLE_MAILBOXES)}{SPELLED_AT}",
    ),
    PiiType(
        "birth_date",
        rf"{NUMBER_START}(?:\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}"
        rf"|\d\d?(?:\.|er| de)? {MONTH}(?: de)? \d{{4}}){NUMBER_END}"
        rf"|(?=[A-S]){MONTH} \d\d?, \d{{4}}{NUMBER_END}",
        DIGIT,
        _no_validation,
        lists.BIRTH_CUES,
    ),
    PiiType(
        "address",
        rf"{NUMBER_START}[0-9]{{1,5}}(?:(?: {NAME_WORD}){{1,3}} {_whole_word_regex(lists.ENGLISH_STREET_TYPES)}"
        rf"|,? {_regex_alternation(lists.FRENCH_STREET_TYPES)}{STREET_NAME})"
        rf"|(?<!\p{{L}})(?:{CAPITAL}\p{{Ll}}{{2,30}}{_regex_alternation(lists.GERMAN_STREET_TYPES)}"
        rf"|{_regex_alternation(lists.SPANISH_STREET_TYPES)}{STREET_NAME},?) {HOUSE_NUMBER}",
        DIGIT,
        lambda value: F.lit(True),
        lists.ADDRESS_CUES,
    ),
    PiiType(
        "name",
        rf"(?={CAPITAL})(?<![\p{{L}}\p{{N}}])(?!{_whole_word_regex([*lists.SENTENCE_STARTERS, *lists.HONORIFICS])})"
        rf"(?:{FULL_NAME}|(?<=\b{TITLE}\.? ){NAME_WORD})",
        rf" {CAPITAL}(?<=(?:\p{{Ll}}|{TITLE}\.) .)",
        _no_validation,
        [*lists.NAME_CUES, *lists.HONORIFICS],
        listed_start=f"^{_regex_alternation(lists.GIVEN_NAMES)}[ -]",
        listed_end=f"[ -]{_regex_alternation(lists.SURNAMES)}$",
        listed_against=_whole_word_regex(lists.NON_PERSON_WORDS),
    ),
)


def _vote_if(condition: Column, vote: int) -> Column:
    return F.when(condition, vote).otherwise(0)


def _vote_if_matches(match: Column, pattern: str | None, vote: int) -> Column:
    return _vote_if(match["value"].rlike(pattern), vote) if pattern else F.lit(0)


def _has_preceding_cue(match: Column, cues: Sequence[str]) -> Column:
    """Check whether a cue precedes the match with at most three words and no number in between."""
    return match["before"].rlike(
        rf"(?iu){_whole_word_regex(cues)}(?:\W+\p{{L}}++){{0,3}}\W*\z"
    )


def _is_embedded_in_token(match: Column) -> Column:
    return match["before"].rlike(r"\w\z") | match["after"].rlike(r"^(?:\w|\.[0-9])")


# Each labeling function returns 1 (PII), -1 (not PII) or 0 (abstain).
LABELING_FUNCTIONS: dict[str, Callable[[PiiType, Column], Column]] = {
    "regex_form": lambda pii_type, match: F.ifnull(
        pii_type.well_formed(match["value"]).cast("int") * 2 - 1, F.lit(0)
    ),
    "regex_placeholder": lambda pii_type, match: _vote_if(
        match["value"].rlike(r"^\W*+([0-9])(?:\W*+\1){3,}+$"), -1
    ),
    "gazetteer_start": lambda pii_type, match: _vote_if_matches(
        match, pii_type.listed_start, 1
    ),
    "gazetteer_end": lambda pii_type, match: _vote_if_matches(
        match, pii_type.listed_end, 1
    ),
    "gazetteer_against": lambda pii_type, match: _vote_if_matches(
        match, pii_type.listed_against, -1
    ),
    "context_cue": lambda pii_type, match: _vote_if(
        _has_preceding_cue(match, pii_type.cues), 1
    ),
    "context_counter_cue": lambda pii_type, match: _vote_if(
        _has_preceding_cue(match, lists.NON_PII_NUMBER_CUES), -1
    ),
    "context_glued": lambda pii_type, match: _vote_if(_is_embedded_in_token(match), -1),
}

# Classifier features used alongside the votes. Their weights are learned separately per PII type.
SHAPE_FEATURES: dict[str, Callable[[Column], Column]] = {
    "any": lambda match: F.lit(True),
    "opens_sentence": lambda match: match["before"].rlike(r"(?:^|[.!?\n])\s*\z"),
    "has_spaces": lambda match: match["value"].contains(" "),
    "long": lambda match: F.length(match["value"]) >= 12,
}
