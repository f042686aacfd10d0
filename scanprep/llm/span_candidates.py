"""Candidate generation and feature extraction for the PII span classifier."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanprep.llm.arrays import exclusive_scan, let

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birthday", "secret")
CONTEXT_CHARACTERS = 48


class CandidateGenerator(NamedTuple):
    """Proposes a pattern's leftmost non-overlapping matches in texts that pass the prefilter named by ``sign``."""

    kind: str
    sign: str
    pattern: str


# Cheap checks that let most texts skip the full patterns.
PREFILTER_PATTERNS = {
    "at": "@",
    "digit": "[0-9]",
    "spelled_at": r"[\[(](?i:at)[\])]",
    "password": "assw|ASSW|pwd",
}

# The possessive quantifiers and lookbehinds do not change what matches here. They prevent quadratic
# backtracking and stack overflows on long character runs.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]"),
)
GENERATORS = (
    *STRICT_GENERATORS,
    CandidateGenerator(
        "email",
        "spelled_at",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])"
    ),
    CandidateGenerator(
        "phone", "digit", r"(?<![\w+])[(0-9][ ().0-9-]{5,18}[0-9](?!\w)"
    ),
    CandidateGenerator(
        "ssn", "digit", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birthday",
        "digit",
        r"(?<![\w./-])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![\w/-])",
    ),
    CandidateGenerator(
        "secret", "digit", r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])[\w-]++"
    ),
    CandidateGenerator("secret", "password", r"(?<=[:=] ?[\"']?| is )[^\s\"',;:=.]++"),
)

# Whole-word keywords near a span that indicate its PII kind, or that it is a non-personal number.
CONTEXT_KEYWORDS = {
    "email": "(e-?)?mail|contact|write",
    "ip": "ip(v6)?|address|host|server",
    "card": "cards?|visa|mastercard|amex|(kredit)?karte|carte|tarjeta",
    "phone": "call(ed|ing|s)?|ring|dial|text|(t[eé]l[eé])?(phone|fono?)|t[eé]l|mobile?|cell|m[oó]vil|fax|reach",
    "ssn": "ssn|social security|insurance",
    "iban": "iban|account|konto|compte|cuenta",
    "birthday": "born|birth(day|date)?|dob|geboren|geburtsdatum|née? le|naissance|nacid[oa]|nacimiento",
    "secret": "token|(api)?key|secret|passw(or[dt]|d)|pwd|bearer|credentials?",
}
NON_PII_KEYWORDS = (
    "order|invoice|isbn|version|commit|revision|sha-?[0-9]+|md5|hash|checksum|serial|published|released|tracking|part"
    "|item|model|ticket|ref(erence)?"
)
KEY_PREFIXES = r"\A(AKIA|gh[pos]_|sk[-_]|xox[bp]-)"

# Character classes whose counts in a span are used as features.
CHARACTER_CLASSES = ("0-9", "a-f", "g-z", "A-Z", " ", "-", ".", ":", "/", "()")


def generate_candidate_spans(text: Column) -> Column:
    """Return the candidate spans from all generators as ``start, end, kind, is_base, features``. Spans may overlap.

    Offsets are in code points, and ``end`` is exclusive. A *base* span is a strict generator's match that
    passes validation for its kind, and is always treated as PII. Only non-base spans have features.
    """

    def find_spans(prefilter_flags: Column) -> Column:
        found = (
            _find_matches(text, generator, prefilter_flags[generator.sign])
            for generator in GENERATORS
        )
        return F.flatten(
            F.transform(F.array_compact(F.array(*found)), _matches_to_spans)
        )

    def add_features(span: Column) -> Column:
        features = F.when(~span["is_base"], _span_features(span)).alias("features")
        return F.struct(
            *(span[name].alias(name) for name in ("start", "end", "kind", "is_base")),
            features,
        )

    prefilter_flags = F.struct(
        *(
            text.rlike(pattern).alias(name)
            for name, pattern in PREFILTER_PATTERNS.items()
        )
    )
    return F.transform(let(prefilter_flags, find_spans), add_features)


def _find_matches(
    text: Column, generator: CandidateGenerator, passes_prefilter: Column
) -> Column:
    """Return a generator's matches and the text between them, or null if there are no matches."""

    def with_gaps(matches: Column) -> Column:
        fields = [
            F.lit(generator.kind).alias("kind"),
            F.lit(generator in STRICT_GENERATORS).alias("is_strict"),
        ]
        fields += [
            matches.alias("matches"),
            F.split(text, generator.pattern).alias("gaps"),
        ]
        return F.when(F.size(matches) > 0, F.struct(*fields))

    return F.when(
        passes_prefilter,
        let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), with_gaps),
    )


def _matches_to_spans(found: Column) -> Column:
    """Convert matches to spans, computing offsets from the lengths of the preceding gaps and matches."""
    matches, gaps = found["matches"], found["gaps"]

    def build_span(previous_end: Column, i: Column) -> Column:
        start = previous_end + F.length(gaps[i])
        return F.struct(
            start.alias("start"),
            (start + F.length(matches[i])).alias("end"),
            found["kind"].alias("kind"),
            (found["is_strict"] & _is_valid(found["kind"], matches[i])).alias(
                "is_base"
            ),
            matches[i].alias("value"),
            F.lower(F.right(gaps[i], F.lit(CONTEXT_CHARACTERS))).alias("before"),
            F.lower(F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS))).alias("after"),
        )

    strides = F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
    return F.transform(
        exclusive_scan(strides, lambda acc, stride: acc + stride), build_span
    )


def _is_valid(kind: Column, value: Column) -> Column:
    octets_valid = F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    return (
        F.when(kind == "ip", octets_valid)
        .when(kind == "card", let(_keep_chars(value, "0-9"), _is_card_number))
        .when(kind == "phone", F.length(_keep_chars(value, "0-9")).between(10, 15))
        .otherwise(True)
    )


def _is_card_number(digits: Column) -> Column:
    """Return whether the number has 14 to 19 digits and passes the Luhn check."""

    def to_luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), to_luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


def _span_features(span: Column) -> Column:
    """Build an integer feature vector from a span's kind, format and context."""
    kind, value, before, after = (
        span[name] for name in ("kind", "value", "before", "after")
    )
    features = [
        F.length(value),
        *(F.length(_keep_chars(value, char_class)) for char_class in CHARACTER_CLASSES),
    ]
    features += [
        F.length(F.regexp_extract(F.left(text, F.lit(20)), "[0-9]*", 0))
        for text in (value, F.reverse(value))
    ]
    for context, is_before in ((before, True), (after, False)):
        pii_distance = F.coalesce(
            *(
                F.when(kind == name, _keyword_distance(keywords, context, is_before))
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        )
        features += [
            pii_distance,
            pii_distance - _keyword_distance(NON_PII_KEYWORDS, context, is_before),
        ]
    flags = [
        *(kind == name for name in KINDS),
        value.rlike(KEY_PREFIXES),
        value.rlike(r"\A\(?0"),
        value.rlike(r"\A[1-9][0-9]{0,2}([ .][0-9]{3})++\z"),
        value.rlike(r"\A((19|20)[0-9]{2}[ -]*+)++\z"),
        before.rlike(r"[=:] ?[\"']?\z"),
        before.rlike(r"[$€£#] ?\z"),
        after.rlike(r"\A ?(%|€|k[gm]\b|usd|eur|bytes|people)"),
    ]
    return F.array(*features, *(flag.cast("int") for flag in flags))


def _keyword_distance(keywords: str, context: Column, is_before: bool) -> Column:
    """Return the character distance to the nearest keyword on one side of a span, or twice the context size if none."""
    pattern = rf"(?<!\p{{L}})(?:{keywords})(?!\p{{L}})"
    gap = F.regexp_replace(
        context, rf"(?s)\A.*{pattern}" if is_before else f"(?s){pattern}.*", ""
    )
    return F.when(context.rlike(pattern), F.length(gap)).otherwise(
        2 * CONTEXT_CHARACTERS
    )


def _keep_chars(value: Column, char_class: str) -> Column:
    return F.regexp_replace(value, f"[^{char_class}]+", "")
