"""What personal data looks like: certain formats, looser candidates, and the labelers that vote on candidates.

A labeler maps a candidate (``kind``, ``value``, ``before``, ``after``) to 1 for personal, -1 for not, or 0 to abstain.
Patterns use possessive repeats and anchored starts, so that they take linear time and no stack on long runs.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.llm.arrays import bind


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        return bind(
            F.conv(char, 36, 10).cast("int"),
            lambda n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class PiiFormat:
    """A pattern whose matches are personal data whenever they are valid, whatever the labelers say.

    Every match contains ``sign``, so a text without it need not be searched.
    """

    pattern: str
    is_valid: Callable[[Column], Column]
    sign: str = ""


HIGH_CONFIDENCE_FORMATS = {
    "email": PiiFormat(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
        "@",
    ),
    "ip": PiiFormat(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    "card": PiiFormat(
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: F.length(_digits(value)).between(14, 19) & _passes_luhn(value),
    ),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(10, 15),
        "+",
    ),
}

# Candidate PII patterns by kind. If several match at the same position, the first takes precedence.
CANDIDATE_PATTERNS = {
    "email": r"[\w.%+-]{1,64}+(?:@| ?[\[(]at[\])] ?)[\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}|\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}+){7}",
    "card": r"[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{13,19}+",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
    "secret": r"AKIA[A-Z0-9]{16}|(?=[\w-]{16})(?=[\w-]{0,63}[0-9])(?=[\w-]{0,63}[A-Za-z])[\w-]{16,512}+",
    "name": r"\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
}

# Candidates must not be adjacent to letters or digits. Most words are plain lowercase and are rejected early.
ANY_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}_])(?!\p{Ll}++[,.]?\s(?![\[(]at))"
    + f"(?:{'|'.join(CANDIDATE_PATTERNS.values())})"
    + r"(?![\p{L}\p{N}_])"
)

# Patterns for well-formed values of each kind.
_STRICT_PATTERNS = {
    "email": r"(?i)^[a-z0-9][^@]*(@|\Wat\W).*(\.|\Wdot\W+)[a-z]{2,}$",
    "ip": r"^(?!.*\.0[0-9])[1-9][0-9]+\.|:",
    "card": r"^([0-9]{4}[ -]?){3}[0-9]{3,4}$",
    "phone": r"^[+(]|^[2-9][0-9]{2}([.-])[0-9]{3}\1",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "iban": r"^[A-Z]{2}[0-9]{2}.*[0-9]{4}",
    "secret": r"^[A-Z0-9]{20}$|^[a-z]{2,4}[_-][\w-]{20,}$",
}

# Common given names in English, Spanish, German, French, Arabic, Hindi and Chinese.
_GIVEN_NAMES = """
    Ahmed Alice Amit Andreas Andrew Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma Fatima
    Hans Isabel James Jane Jean Jennifer Jessica John Jose Joseph Juan Julia Karen Klaus Laura Linda Luis Manuel Maria
    Marie Mark Mary Matthew Michael Mohammed Nicolas Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah
    Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
""".split()

# Gazetteer patterns: top-level domains, card issuers, calling codes, country codes, key prefixes and given names.
_KNOWN_PART_PATTERNS = {
    "email": r"(?i)\W(com|org|net|edu|gov|io|uk|de|fr|es|it|nl|in|cn|jp|br)$",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|35|6011|62|65)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "iban": r"^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
    "secret": r"^(AKIA|AIza|gh[pousr]_|glpat-|sk[_-]|xox[abp]-)",
    "name": rf"^({'|'.join(_GIVEN_NAMES)}) ",
}

# Non-personal values: role mailboxes, private and reserved IPs, toll-free numbers, places and organisations.
_NON_PII_PATTERNS = {
    "email": r"(?i)^(no-?reply|info|support|admin|postmaster|webmaster|user)\W",
    "ip": r"^(0|10|127|192\.168|255)\.",
    "phone": r"^(\+1\W?)?\(?8(00|66|77|88)\W",
    "name": r" (Avenue|Bay|City|College|Company|County|Inc|Island|License|Park|River|Road|School|Street|University)$",
}

# Keywords that typically appear shortly before each kind of PII.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mailto|contact|write|reach",
    "ip": "ip|host|client|address|login",
    "card": "card|visa|mastercard|amex|payment",
    "phone": "phone|telephone|tel|call|mobile|fax|reach",
    "national_id": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer",
    "secret": "password|passwd|pwd|token|secret|key|bearer",
    "name": "mrs?|ms|dr|prof|dear|name is|signed|contact|patient",
}
# Keywords that typically precede a non-personal number or code.
_NON_PII_KEYWORDS = "version|release|build|isbn|order|invoice|serial|part|section|commit|sha[0-9]*|md5|checksum"


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    """Return whether a span field matches the pattern for the span's kind, or null if that kind has no pattern."""
    return F.coalesce(
        *[
            F.when(span["kind"] == kind, span[field].rlike(pattern))
            for kind, pattern in patterns.items()
        ]
    )


def _vote(condition: Column, if_true: int, if_false: int = 0) -> Column:
    return F.coalesce(condition.cast("int") * (if_true - if_false) + if_false, F.lit(0))


def _checksum(span: Column) -> Column:
    kind, value = span["kind"], span["value"]
    checks = F.when(kind == "card", _passes_luhn(value)).when(
        kind == "iban", _passes_mod_97(value)
    )
    return checks.when((kind == "ip") & value.contains("."), _has_valid_octets(value))


def _preceding_keyword_pattern(keywords: str) -> str:
    return rf"(?is)(?<!\p{{L}})({keywords})(?!\p{{L}}).{{0,16}}$"


LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_shape": lambda span: _vote(
        _matches_kind_pattern(span, "value", _STRICT_PATTERNS), 1
    ),
    "regex_checksum": lambda span: _vote(_checksum(span), 1, -1),
    "regex_filler": lambda span: _vote(
        span["value"].rlike(r"(\w)(\W?\1){7}|1\W?2\W?3\W?4\W?5\W?6\W?7\W?8"), -1
    ),
    "gazetteer_known": lambda span: _vote(
        _matches_kind_pattern(span, "value", _KNOWN_PART_PATTERNS), 1
    ),
    "gazetteer_unknown": lambda span: _vote(
        _matches_kind_pattern(
            span,
            "value",
            {kind: _KNOWN_PART_PATTERNS[kind] for kind in ("card", "iban", "name")},
        ),
        0,
        -1,
    ),
    "gazetteer_impersonal": lambda span: _vote(
        _matches_kind_pattern(span, "value", _NON_PII_PATTERNS), -1
    ),
    "context_cue": lambda span: _vote(
        _matches_kind_pattern(
            span,
            "before",
            {k: _preceding_keyword_pattern(v) for k, v in _CONTEXT_KEYWORDS.items()},
        ),
        1,
    ),
    "context_field": lambda span: _vote(
        span["before"].rlike(r"""(\p{L}"? ?[=:] ?["']?|\b(Mrs?|Ms|Dr)\.? )$"""), 1
    ),
    "context_other_cue": lambda span: _vote(
        span["before"].rlike(_preceding_keyword_pattern(_NON_PII_KEYWORDS)), -1
    ),
    "context_continues": lambda span: _vote(
        span["after"].rlike(r"^([.,/-][0-9]| ?(km|kg|bytes|units)\b)"), -1
    ),
}

# Span features used by the final classifier in addition to the kind and votes.
SPAN_FEATURES: dict[str, Callable[[Column], Column]] = {
    "any": lambda span: F.lit(True),
    "long": lambda span: F.length(span["value"]) >= 20,
    "grouped": lambda span: span["value"].rlike(r"[ -]"),
    "mixed_case": lambda span: span["value"].rlike(r"\p{Ll}\p{Lu}"),
    "enclosed": lambda span: span["before"].rlike("""["'(<]$"""),
}
