"""Synthetic annotated sentences for bootstrapping a span model when no real annotations are available.

All values are randomly generated from templates, so no real personal data is used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The characters that each template placeholder is sampled from.
ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "?": string.ascii_letters + string.digits,
}

_NEUTRAL_PREFIXES = (
    "",
    "~~~~~ ~~ ",
    "and then ~~~~, ",
    "^~~~. ",
    "see: ",
    "~~~ = ",
    '~~~~ "',
    "~~~key ",
    "~~call ",
)
# Text that can appear between a keyword and its value.
_CONNECTORS = (
    " ",
    ": ",
    ". ",
    " ~~ ",
    " ~~ ~~ ",
    " ~~~~~~ is ",
    " ~~~ ~~~~~~ ~~ ",
    " ~~~ ~~~~~ ~~~~~~ ~~ ",
)
_ASSIGNMENTS = (": ", "=", ' = "', "='", " is ")


def _build_prefixes(
    keywords: str, connectors: tuple[str, ...] = _CONNECTORS
) -> tuple[str, ...]:
    return tuple(
        keyword + connector
        for keyword in keywords.split(", ")
        for connector in connectors
    )


_NON_PII_PREFIXES = (
    *_build_prefixes(
        "order, Invoice, ISBN, version, commit, sha1, serial, tracking", _CONNECTORS[:6]
    ),
    "$",
    'md5 = "',
)
_MISLEADING_PREFIXES = _build_prefixes(
    "call about order, key to the commit, card for invoice, born before version",
    _CONNECTORS[:3],
)
_DATES = ("1#/0#/19##", "19##-0#-1#", "2#.1#.20##", "0#.0#.19##", "#/#/##")
_UNAMBIGUOUS_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "(0##) #### ####",
)
_GROUPED_PHONES = (
    "0## #### ####",
    "0#### ######",
    "0### ### ####",
    "### ### ####",
    "###-####",
    "0## #######",
)
_DIGITS = ("#" * 7, "#" * 9, "#" * 10, "#" * 11)
_SMALL_NUMBERS = ("##", "###", "####", "#-#", "## ##", "#####")
_LONG_DIGITS = ("#" * 15, "#" * 16, "#### #### #### ####", "####-####-####-####")
_KEYS = ("%" * 32, "%" * 40, "%" * 64, "?" * 22 + "#", "#" + "?" * 39)
_PASSWORDS = (
    "~~~~~~#",
    "^~~~~~##!",
    "~~~~#~~~~#",
    "???????#",
    "~~~~~####",
    "??#???????????",
    "~~~~~~~~#~~~#",
)
_WORDS = ("~~~", "~~~~~", "~~~~~~~~", "^~~~~~", "~~~~~~~~~~~", "********", "#", "##")
_ISBNS = ("978-#-####-####-#", "#" * 13)
_AMOUNTS = (
    "19##-20##",
    "20##-20##",
    "20## - 20##",
    "1 ### ###",
    "2# ### ###",
    "5## ###",
    "3.###.###",
)
_NUMBERS = ("1#:##:##", "####.###", "9##.#.#.####", "## ## ###", *_AMOUNTS, *_ISBNS)
_NUMBER_ROWS = tuple(
    " ".join([cell] * n) for cell in ("#", "##", "#.#", "##.##") for n in (7, 12)
)
_OBFUSCATED_EMAILS = (
    "~~~~ [at] ~~~~~ [dot] ~~~",
    "~~~.~~~~~(at)~~~~.~~",
    "~~##[at]~~~.~~~",
)
_PHONE_PREFIXES = _build_prefixes("call, Phone, Tel, mobile, teléfono, reach")
_CARD_PREFIXES = _build_prefixes("card, Visa, Kreditkarte, carte, tarjeta")
_IDENTIFIERS = (
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~~-~~~~~~-~~~~~-20##",
    "~~~~~~_~~~~~~~~_~~~_v#",
)

# One entry per example group: PII kind (None for negative examples), prefix templates and value templates.
PATTERNS = (
    ("email", (*_NEUTRAL_PREFIXES, "mail: ", "write to "), _OBFUSCATED_EMAILS),
    (
        "ip",
        (*_NEUTRAL_PREFIXES, "host ", "IP address: "),
        ("2001:%%%:%%%%::%%%%", "fe80::%%%:%%%%", ":".join(["%%%%"] * 8)),
    ),
    ("card", _CARD_PREFIXES, _LONG_DIGITS),
    ("phone", _PHONE_PREFIXES, (*_UNAMBIGUOUS_PHONES, *_DIGITS)),
    ("phone", _PHONE_PREFIXES, _GROUPED_PHONES),
    ("phone", _NEUTRAL_PREFIXES, _UNAMBIGUOUS_PHONES),
    (
        "ssn",
        _build_prefixes("SSN, social security, insurance"),
        ("###-##-####", "### ## ####", "#" * 9),
    ),
    ("ssn", _NEUTRAL_PREFIXES, ("###-##-####",)),
    (
        "iban",
        (*_NEUTRAL_PREFIXES, "IBAN: ", "Konto "),
        ("DE##" + " ####" * 4 + " ##", "GB##^^^^" + "#" * 14, "ES" + "#" * 22),
    ),
    (
        "birthday",
        _build_prefixes("born, Date of birth, DOB, geboren, née le, nacido"),
        _DATES,
    ),
    (
        "secret",
        _build_prefixes(
            "token, api_key, secret, Bearer, password, the key",
            _ASSIGNMENTS + _CONNECTORS[:6],
        ),
        _KEYS,
    ),
    (
        "secret",
        _build_prefixes("password, Passwort, pwd, DB_PASSWORD", _ASSIGNMENTS),
        _PASSWORDS,
    ),
    (
        "secret",
        _NEUTRAL_PREFIXES,
        ("AKIA" + "^^^#" * 4, "ghp_#" + "?" * 35, "sk-#" + "?" * 31),
    ),
    (None, _NEUTRAL_PREFIXES, (*_DIGITS, *_LONG_DIGITS)),
    (None, _NEUTRAL_PREFIXES, (*_KEYS, *_IDENTIFIERS, "^^" + "#" * 10)),
    (
        None,
        (*_NEUTRAL_PREFIXES, "published ", "on ", "called on ", "reach ~~ by "),
        _DATES,
    ),
    (None, _NEUTRAL_PREFIXES, (*_NUMBERS, *_SMALL_NUMBERS)),
    (None, (*_PHONE_PREFIXES, *_CARD_PREFIXES), (*_AMOUNTS, *_SMALL_NUMBERS)),
    (None, _NEUTRAL_PREFIXES, _NUMBER_ROWS),
    (
        None,
        (*_NON_PII_PREFIXES, *_MISLEADING_PREFIXES),
        (*_DIGITS, *_LONG_DIGITS, *_NUMBERS),
    ),
    (
        None,
        (*_NON_PII_PREFIXES, *_MISLEADING_PREFIXES),
        (*_KEYS, *_IDENTIFIERS, "^^" + "#" * 14, *("###-###-####", "###-##-####") * 3),
    ),
    (None, _build_prefixes("password, Passwort", _ASSIGNMENTS), _WORDS),
    (
        None,
        _build_prefixes(
            "password ~~~~ ~~~. ^~~~, ~~~~~~~ ~~ password ~~~ ~~~~~~~ ~~~~",
            _ASSIGNMENTS,
        ),
        _PASSWORDS + _WORDS,
    ),
)
_PARTS = ("lead", "value", "ending")
_SUFFIXES = ("", " ~~~~ ~~.", '" ~~~', ", ~~~~~", "\n^~~~")
# Additional suffixes for specific kinds.
_SUFFIXES_BY_KIND = {
    None: (" km", " bytes", " EUR"),
    "phone": (" (mobile)", " or fax"),
    "secret": (" as the key",),
}


def generate_example_sentences(
    spark: SparkSession, n_examples: int = 8000, seed: int = 42
) -> DataFrame:
    """Generate rows of ``text`` and its PII ``spans`` (``kind, start, end``). Nearly half are negative examples."""

    def choose_random(options: Column, salt: str) -> Column:
        return options[
            F.pmod(F.xxhash64("id", F.lit(salt), F.lit(seed)), F.size(options))
        ]

    def fill_template(template: Column, part: str) -> Column:
        alphabets = F.create_map(
            *(F.lit(item) for entry in ALPHABETS.items() for item in entry)
        )

        def fill_placeholder(char: Column, position: Column) -> Column:
            alphabet = F.try_element_at(alphabets, char)
            index = F.pmod(
                F.xxhash64("id", F.lit(part), position, F.lit(seed)), F.length(alphabet)
            )
            return F.coalesce(F.substr(alphabet, index + 1, F.lit(1)), char)

        return F.array_join(
            F.transform(F.split(template, ""), fill_placeholder), ""
        ).alias(part)

    groups = [
        F.struct(
            F.lit(kind).cast("string").alias("kind"),
            *(
                F.split(F.lit("|".join(templates)), r"\|").alias(part)
                for part, templates in zip(
                    _PARTS,
                    (prefixes, values, _SUFFIXES + _SUFFIXES_BY_KIND.get(kind, ())),
                )
            ),
        )
        for kind, prefixes, values in PATTERNS
    ]
    examples = spark.range(n_examples).withColumn(
        "group", choose_random(F.array(*groups), "group")
    )
    parts = (
        fill_template(choose_random(F.col("group")[part], part), part)
        for part in _PARTS
    )
    start = F.length("lead")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return examples.select("group.kind", *parts).select(
        F.concat("lead", "value", "ending").alias("text"),
        F.filter(F.array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )
