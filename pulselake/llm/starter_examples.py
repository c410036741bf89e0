"""Synthetic labelled training data for the PII and secret span detectors.

Real personal data and live secrets cannot be distributed or stored as a training set, so every
name, number and key here is randomly generated. Each text consists of filler words around one or
two snippets, each containing either a sensitive value or a hard negative. A detector trained on
this data only covers these formats; add labelled texts from your own corpus to cover others.
"""

from collections.abc import Callable, Sequence
from functools import partial
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from pulselake.llm import personal_data, secret_scan
from pulselake.llm.spans import Span, generate_examples

# (kind, prefix, value, suffix), where kind is None for a negative example.
Snippet = tuple[str | None, str, str, str]

_HEX = "0123456789abcdef"
_BASE62 = ascii_letters + digits
_BASE64 = _BASE62 + "+/"
_ONSETS = [
    *"bcdfghjklmnpqrstvwzcdlmnprst",
    *"bl ch gr pr sp str th tr".split(),
    *[""] * 5,
]
_CODAS = [*"nnrrlstxm", *"ct ng nt st ck".split(), *[""] * 10]
_MONTHS = "January February March April May June July August September October November December"
_EMAIL_OBFUSCATIONS = [
    (" [at] ", " [dot] "),
    ("(at)", "."),
    (" at ", " dot "),
    (" @ ", "."),
]

# Format templates: # is any digit and % is a digit from 2 to 9.
_DISTINCTIVE_PHONE_FORMATS = [
    "(%##) ###-####",
    "%##-###-####",
    "%##.###.####",
    "+1 (###) ###-####",
]
_DISTINCTIVE_PHONE_FORMATS += [
    "+%# ## #### ####",
    "+%# # ## ## ## ##",
    "+%##########",
    "0% ## ## ## ##",
]
_DISTINCTIVE_PHONE_FORMATS += [
    "0%# #### ####",
    "01## ### ####",
    "07### ######",
    "(0%) #### ####",
]
_DISTINCTIVE_PHONE_FORMATS += [
    "04## ### ###",
    "0%# ### ## ##",
    "0%#-#######",
    "1-%##-###-####",
]
_AMBIGUOUS_PHONE_FORMATS = [
    "%#########",
    "###-####",
    "### ### ####",
    "0%## #######",
    "### ## ## ##",
]
_AMBIGUOUS_PHONE_FORMATS += ["0%########", "0%#########"]
_CARD_FORMATS = [
    "4##############",
    "5### #### #### ###",
    "4###-####-####-###",
    "37## ###### ####",
]
_CARD_FORMATS += ["37############", "6011.####.####.###", "4###########"]
_DATE_FORMATS = ["19##-0%-1#", "0%/1#/19##", "1#.0%.19##", "200#-0%-2#", "%/%/##"]
_NON_PII_NUMBER_FORMATS = [
    "978-#-####-####-#",
    "%## ### ###",
    "#.########",
    "19##-20##",
    "## ## ## ## ##",
]
_NON_PII_NUMBER_FORMATS += [
    "### #### ## # ####",
    "##.## ##.## ###.#",
    "1%########",
    "#### ####",
    "# # # # # # # #",
]

_SECRET_NAMES = """password passwd pwd pass passphrase secret client_secret secret_key api_key
    apikey token access_token auth_token private_key signing_key access_key credentials auth
    passwort"""
_NON_SECRET_NAMES = """id request_id uuid commit sha256 checksum etag digest integrity version name user
    path file host class model trace_id revision build color image public_key session_count"""
_PASSWORD_NAMES = "password passwd pwd pass passphrase passcode passwort"
_PROSE_NAMES = (
    "title label message description help text error alt class content summary hint"
)
_PLACEHOLDERS = """<your-key-here> ${SECRET_VALUE} xxxxxxxxxxxx ******** changeme YOUR_API_KEY
    os.environ[name] getPassword() undefined required REDACTED {{password}} process.env.TOKEN"""
_ASSIGNMENTS = [
    "{} = ",
    "{}=",
    "{}: ",
    '"{}": ',
    "--{}=",
    "{} := ",
    "'{}' => ",
    "'{}':      ",
]
_AUTHORIZATIONS = ["Bearer ", "Authorization: Bearer ", "Authorization: Basic ", "key "]
_LEET = str.maketrans("aeio", "4310")
_KEY_PREFIXES = ["ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza", "npm_", "hf_"]


def personal_data_examples(
    spark: SparkSession, seeds: range = range(6_000)
) -> DataFrame:
    """Generate texts covering every PII kind, with negatives such as order numbers and versions."""
    return generate_examples(
        spark, partial(_compose_example, [_pii_snippet, _non_pii_snippet]), seeds
    )


def secret_examples(spark: SparkSession, seeds: range = range(16_000)) -> DataFrame:
    """Generate texts with keys and passwords, plus hashes, placeholders and code as negatives."""
    return generate_examples(spark, _secret_example, seeds)


def _compose_example(
    snippet_factories: Sequence[Callable[[Random], Snippet]], rng: Random
) -> tuple[str, list[Span]]:
    text = _random_filler(rng, rng.randint(0, 8))
    spans = []
    for _ in range(rng.randint(1, 2)):
        kind, prefix, value, suffix = rng.choice(snippet_factories)(rng)
        text += prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += (
            value + suffix + rng.choice("  \n") + _random_filler(rng, rng.randint(5, 9))
        )
    return text[: rng.choice([None, text.rindex(value) + len(value + suffix)])], spans


def _random_word(rng: Random, vowels: str = "aeiou") -> str:
    syllables = (
        rng.choice(_ONSETS) + rng.choice([*vowels, "ea", "y"]) + rng.choice(_CODAS)
        for _ in range(rng.randint(1, 3))
    )
    return "".join(syllables)


def _random_filler(rng: Random, n_words: int) -> str:
    words = (_random_word(rng, "aaeeiioouéü") for _ in range(n_words))
    case_transforms = [str.lower] * 6 + [str.title, str.upper]
    return "".join(
        rng.choice(case_transforms)(word)
        + rng.choice([" "] * 9 + [", ", ". ", " | ", "! "])
        for word in words
    )


def _random_chars(
    rng: Random, alphabet: str, min_length: int, max_length: int = 0
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _random_formatted_number(rng: Random, formats: Sequence[str]) -> str:
    wildcards = {"#": digits, "%": digits[2:]}
    return "".join(
        rng.choice(wildcards.get(char, char)) for char in rng.choice(formats)
    )


def _random_cue(rng: Random, group: str, probability: float = 1.0) -> str:
    """Return a context keyword phrase for ``group`` with the given probability, otherwise "".

    An owner keyword followed only by a number keyword is treated as a phone cue.
    """
    keyword, owner, number = (
        rng.choice(personal_data.CONTEXT_KEYWORDS[name].split())
        for name in (group, "owner", "number")
    )
    phrases = [keyword] * 4 + [
        f"{owner} {keyword}",
        f"{keyword} {number}",
        f"{owner} {keyword} {number}",
    ]
    if group == "phone":
        phrases += [f"{owner} {number}"] * 2
    phrase = rng.choice([str.lower, str.capitalize])(rng.choice(phrases))
    separator = rng.choice(
        [": ", " ", " is ", " no. ", f" {_random_word(rng)} {_random_word(rng)} "]
    )
    return phrase + separator if rng.random() < probability else ""


def _random_date(rng: Random) -> str:
    month = rng.choice(_MONTHS.split())
    return _random_formatted_number(
        rng, [*_DATE_FORMATS, f"1# {month} 19##", f"{month} %, 19##"]
    )


def _random_dotted_number(
    rng: Random, n_parts: int, upper_bound: int, separator: str = "."
) -> str:
    return separator.join(str(rng.randrange(upper_bound)) for _ in range(n_parts))


def _pii_snippet(rng: Random) -> Snippet:
    """Generate a PII snippet. Values with an ambiguous format always get a context cue.

    Phone numbers are oversampled because they have the most formats and cues to learn.
    """
    kind = rng.choice([*personal_data.KINDS, "phone", "phone"])
    cue_probability = 0.4
    match kind:
        case "email":
            at, dot = rng.choice([("@", ".")] * 3 + _EMAIL_OBFUSCATIONS)
            local_part = _random_word(rng, "aeioué") + rng.choice(
                [
                    "",
                    f".{_random_word(rng)}",
                    _random_formatted_number(rng, ["##", ".##"]),
                ]
            )
            value = (
                local_part
                + at
                + dot.join([_random_word(rng), "example", "org"][: rng.randint(2, 3)])
            )
        case "ip":
            groups = [_random_chars(rng, _HEX, 1, 4) for _ in range(6)]
            ipv6_addresses = [
                f"2001:db8:{':'.join(groups)}",
                f"2001:db8::{groups[0]}:{groups[1]}",
            ]
            value = rng.choice(
                [_random_dotted_number(rng, 4, 256)] * 3
                + [_random_dotted_number(rng, 4, 256, "[.]"), *ipv6_addresses]
            )
        case "card":
            payload = _random_formatted_number(rng, _CARD_FORMATS)
            payload_digits = "".join(filter(str.isdigit, payload))
            value = payload + next(
                digit
                for digit in digits
                if personal_data.passes_luhn(payload_digits + digit)
            )
            cue_probability = 1 if len(value) < 15 else cue_probability
        case "phone":
            is_ambiguous = rng.random() < 0.4
            value = _random_formatted_number(
                rng,
                (
                    _AMBIGUOUS_PHONE_FORMATS
                    if is_ambiguous
                    else _DISTINCTIVE_PHONE_FORMATS
                ),
            )
            cue_probability = 1 if is_ambiguous else cue_probability
        case "national_id":
            value = _random_formatted_number(
                rng,
                [
                    "###-##-####",
                    "###-##-####",
                    "#########",
                    "### ## ####",
                    "###########",
                ],
            )
            cue_probability = cue_probability if "-" in value else 1
        case "iban":
            country, account_length = rng.choice(
                [("DE", 18), ("ES", 20), ("FR", 23), ("AT", 16)]
            )
            account = _random_chars(rng, digits, account_length)
            check_digits = 98 - personal_data.iban_remainder(f"{country}00{account}")
            value = f"{country}{check_digits:02}{account}"
            value = rng.choice(["", " "]).join(
                value[i : i + 4] for i in range(0, len(value), 4)
            )
        case "birth_date":
            value, cue_probability = _random_date(rng), 1
        case _:
            street_type = rng.choice(
                ["Street", "St", "Avenue", "Road", "Lane", "Drive"]
            )
            value = f"{rng.randint(1, 9999)} {_random_word(rng).title()} {street_type}"
    return (
        kind,
        _random_cue(rng, kind, cue_probability),
        value,
        rng.choice(["", "", ".", ",", "!"]),
    )


def _non_pii_snippet(rng: Random) -> Snippet:
    mention = _random_word(rng) + rng.choice(
        ["@", " @", " @ ", f" @{_random_word(rng)}."]
    )
    reference_code = _random_chars(rng, ascii_uppercase, 2) + _random_chars(
        rng, digits, 10, 22
    )
    prefix, value = rng.choice(
        [
            (_random_cue(rng, "business", 0.4), _random_chars(rng, digits, 7, 19)),
            (
                _random_cue(rng, "business", 0.2),
                _random_formatted_number(rng, [f"{card}#" for card in _CARD_FORMATS]),
            ),
            (
                _random_cue(rng, "business", 0.3),
                _random_formatted_number(rng, _NON_PII_NUMBER_FORMATS),
            ),
            (
                _random_cue(rng, "business", 0.5),
                _random_formatted_number(rng, _AMBIGUOUS_PHONE_FORMATS),
            ),
            (
                _random_cue(rng, "business"),
                _random_formatted_number(rng, ["%##-###-####", "###-##-####"]),
            ),
            (_random_cue(rng, "business", 0.5), reference_code),
            (
                rng.choice(["#", "$", "/items/", "?page=", "v", "img_"]),
                _random_chars(rng, digits, 7, 16),
            ),
            (_random_cue(rng, "technical"), _random_dotted_number(rng, 4, 20)),
            ("", f"{rng.randrange(100)}.{_random_chars(rng, digits, 7, 17)}"),
            ("", _random_dotted_number(rng, 6, 200)),
            ("", f"{_random_dotted_number(rng, 3, 30)}.{rng.randint(256, 9999)}"),
            (
                _random_cue(rng, "technical", 0.3),
                _random_formatted_number(rng, ["1#:3#:2#", "0a:1#:2c:3#:4e:5#"]),
            ),
            (_random_cue(rng, "event", 0.5), _random_date(rng)),
            (
                "",
                mention
                + rng.choice([_random_word(rng), _random_dotted_number(rng, 3, 20)]),
            ),
        ]
    )
    if personal_data.base_spans(value) and not prefix:
        return _non_pii_snippet(rng)
    return None, prefix, value, rng.choice(["", "", ".", ",", "!", "%"])


def _secret_example(rng: Random) -> tuple[str, list[Span]]:
    """Generate a text and label each candidate span that lies more than 80% inside a secret."""
    text, secret_spans = _compose_example(
        [_secret_snippet, _secret_snippet, _non_secret_snippet, _source_code_snippet],
        rng,
    )
    return text, [
        span
        for span in secret_scan.candidates(text)
        for secret in secret_spans
        if min(span.end, secret.end) - max(span.start, secret.start)
        > 0.8 * (span.end - span.start)
    ]


def _random_assignment(
    rng: Random, names: str, quotes: Sequence[str] = ("", '"', "'")
) -> tuple[str, str]:
    name = rng.choice(["", "", f"{_random_word(rng)}_"]) + rng.choice(names.split())
    name = rng.choice([name, name, name.upper(), name.title().replace("_", "")])
    quote = rng.choice(quotes)
    leading_whitespace = rng.choice(["", "\n" + " " * rng.randrange(32)])
    return leading_whitespace + rng.choice(_ASSIGNMENTS).format(name) + quote, quote


def _random_string(rng: Random) -> str:
    uuid = "-".join(_random_chars(rng, _HEX, length) for length in (8, 4, 4, 4, 12))
    hex_string = _random_chars(rng, _HEX, rng.choice([32, 40, 64]))
    return rng.choice(
        [
            uuid,
            hex_string,
            _random_chars(rng, _BASE62, 16, 48),
            _random_chars(rng, _BASE64, 22, 86) + "=",
        ]
    )


def _random_password(rng: Random) -> str:
    suffix = _random_chars(rng, digits, 2, 4) + rng.choice(["", "!", "#"])
    word_based = _random_word(rng).title() + _random_word(rng) + suffix
    first = _random_word(rng) + _random_word(rng)
    second = _random_word(rng)
    digit_separated = (
        first
        + _random_chars(rng, digits, 1, 2)
        + second
        + rng.choice(["", *digits[:3]])
    )
    leetspeak = f"{first}{rng.choice('!#$&')}{second}".translate(_LEET)
    fully_random = _random_chars(rng, _BASE62 + "!#$%&*", 8, 20)
    return rng.choice(
        [
            word_based,
            word_based.lower(),
            digit_separated,
            leetspeak,
            fully_random,
            fully_random,
        ]
    )


def _quoted_words(rng: Random, names: str) -> tuple[str, str, str]:
    prefix, quote = _random_assignment(rng, names, quotes="\"'")
    words = [_random_word(rng) for _ in range(rng.randint(3, 6))]
    return prefix, rng.choice("  -").join(words), quote


def _random_pem_block(rng: Random, labels: Sequence[str]) -> tuple[str, str, str]:
    label = rng.choice(labels)
    body = "\n".join(_random_chars(rng, _BASE64, 64) for _ in range(rng.randint(1, 2)))
    return f"-----BEGIN {label}-----\n", body, f"\n-----END {label}-----"


def _url_with_password(rng: Random, password: str) -> tuple[str, str, str]:
    scheme = rng.choice(["postgres", "mysql", "https", "redis", "ftp"])
    return (
        f"{scheme}://{_random_word(rng)}:",
        password,
        f"@{_random_word(rng)}.example/{_random_word(rng)}",
    )


def _secret_snippet(rng: Random) -> Snippet:
    prefix, quote = _random_assignment(rng, _SECRET_NAMES)
    password_prefix, password_quote = _random_assignment(rng, _PASSWORD_NAMES)
    api_token = rng.choice(
        [
            rng.choice(_KEY_PREFIXES) + _random_chars(rng, _BASE62, 20, 48),
            rng.choice(_KEY_PREFIXES) + _random_chars(rng, _BASE62, 36),
            "AKIA" + _random_chars(rng, ascii_uppercase + digits, 16),
            ".".join(
                start + _random_chars(rng, _BASE62, 17, 43)
                for start in ("eyJ", "eyJ", "")
            ),
        ]
    )
    snippets = [
        (prefix, _random_string(rng), quote),
        (prefix, _random_password(rng), quote),
        (prefix, rng.choice([api_token, _random_password(rng)]), quote),
        (quote, api_token, quote),
        (quote, api_token, quote),
        (rng.choice(_AUTHORIZATIONS), _random_chars(rng, _BASE62, 24, 64), ""),
        (password_prefix, _random_password(rng), password_quote),
        _quoted_words(rng, _PASSWORD_NAMES),
        _url_with_password(rng, _random_password(rng)),
        _random_pem_block(
            rng,
            [f"{key_type}PRIVATE KEY" for key_type in ("", "RSA ", "EC ", "OPENSSH ")],
        ),
    ]
    return "secret", *rng.choice(snippets)


def _non_secret_snippet(rng: Random) -> Snippet:
    words = [_random_word(rng) for _ in range(rng.randint(3, 6))]
    number = _random_chars(rng, digits, 1, 4)
    readable_value = rng.choice(
        [
            "".join(map(str.title, words)),
            words[0] + "".join(map(str.title, words[1:])) + rng.choice(["", number]),
            rng.choice("/._-").join(rng.sample([*words, number], len(words) + 1)),
            f"{words[0]}{rng.choice('@/ ')}{words[1]}{number}.{'.'.join(words[2:])}",
            f"https://{words[0]}.example/{'/'.join(words[1:])}/{number}",
            _random_formatted_number(
                rng,
                ["20##-0%-1#T1#:3#:2#.######Z", "#.##.#-rc#+build.########", "#" * 24],
            ),
        ]
    )
    prefix, quote = _random_assignment(rng, _NON_SECRET_NAMES)
    secret_prefix, secret_quote = _random_assignment(rng, _SECRET_NAMES)
    placeholder = rng.choice(_PLACEHOLDERS.split())
    bits = rng.choice([256, 384, 512])
    checksum = f"sha{bits}-{_random_chars(rng, _BASE64, -(-bits // 6))}" + "=" * (
        -bits // 8 % 3
    )
    checksum_prefix, checksum_quote = _random_assignment(
        rng, "integrity hash checksum digest"
    )
    snippets = [
        (checksum_prefix, checksum, checksum_quote),
        _quoted_words(rng, _PROSE_NAMES),
        (prefix, _random_string(rng), quote),
        (prefix, rng.choice([readable_value, words[0] + words[1], number * 6]), quote),
        (
            f"{words[0]}{rng.choice([': ', ' = '])}",
            rng.choice([str.lower, str.title])("".join(words[1:3])),
            "",
        ),
        (secret_prefix, placeholder, secret_quote),
        (quote, readable_value, quote),
        (quote, readable_value, quote),
        (
            rng.choice(["commit ", "sha256 ", "md5 ", ""]),
            _random_chars(rng, _HEX, rng.choice([32, 40, 64])),
            "",
        ),
        rng.choice(
            [
                _url_with_password(rng, rng.choice([placeholder, "password"])),
                _random_pem_block(rng, ["CERTIFICATE", "PUBLIC KEY"]),
                ("data:image/png;base64,", _random_chars(rng, _BASE64, 40, 140), ""),
            ]
        ),
    ]
    return None, *rng.choice(snippets)


def _source_code_snippet(rng: Random) -> Snippet:
    """Generate a negative snippet that assigns an expression, constant or standard identifier.

    The assignment target may have a secret-like name.
    """
    names = [
        _random_word(rng),
        _random_word(rng),
        "key",
        rng.choice(_SECRET_NAMES.split()),
    ]
    first, second, third = rng.sample(names, 3)
    acronym = _random_chars(rng, ascii_uppercase, 2, 4) + _random_formatted_number(
        rng, ["", "-#", "###", "####-#"]
    )
    expressions = [
        first + rng.choice(["", "_", "."]) + second,
        f"{first}_{second}({rng.choice(['', third, f'{third}({first})', '0'])})",
        f"self.{first}[{rng.choice([second, '1:', '-1'])}]",
        f"{first.title()}{second.title()}.{third.upper()}_{first.upper()}",
        f"{first}_{second}_{acronym}_{third}".upper(),
    ]
    constants = [
        acronym,
        f"{first[:2]}_{second[:2].upper()}.{acronym}",
        f"0x{_random_chars(rng, _HEX, 4, 16)}",
        f"{rng.random() * 10:.16e}",
    ]
    indent = " " * rng.randrange(32)
    quote = rng.choice(["", '"', "'"])
    template = rng.choice(_ASSIGNMENTS)
    if rng.random() < 0.6:
        return None, f"\n{indent}{template.format(third)}", rng.choice(expressions), ""
    prefix = template.format(_random_word(rng)) + rng.choice(["", indent]) + quote
    return None, prefix, rng.choice(constants), f"{quote},\n{indent}"
