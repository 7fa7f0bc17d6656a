"""Synthetic labelled findings for training the secret classifier before any reviewed findings exist.

Every value is generated from a seed, so none is a real credential. Supplement or replace these with
reviewed findings as soon as possible: the classifier only recognises the kinds it was trained on.
"""

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.secret_features import DICTIONARY, KEY_PREFIXES
from tabwright.runtime import bounds

FINDING_SCHEMA = "text string, path string, start int, end int, is_secret boolean"

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

# Variable names used in assignments of credentials, passwords and non-secret values.
_SECRET_NAMES = (
    "access_key access_token apiKey api_key apikey auth auth_token client_secret credentials key private_key secret "
    "secret_access_key token"
).split()
_PASSWORD_NAMES = "db_pass db_password passphrase passwd password pwd".split()
_NON_SECRET_NAMES = (
    "build card_number checksum commit digest etag file hash id md5 name order request_id revision sha256 token_id "
    "trace uuid version"
).split()
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    "{} = {}",
    "{}: {}",
    '"{}": "{}",',
    'export {}="{}"',
)
_SAMPLE_PATHS = ("docs/setup.md", "examples/client.py", "tests/fixtures/login.json")
_OTHER_PATHS = (
    "",
    "",
    "crawl/page.html",
    "src/main.py",
    "notes.txt",
    ".env",
    "config/prod.yaml",
)


def generate_synthetic_findings(
    spark: SparkSession, count: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings in the schema that ``train_secret_forest`` expects. About 40% are secrets."""
    rng = random.Random(seed)
    return bounds.local_table(
        spark, [_random_finding(rng) for _ in range(count)], FINDING_SCHEMA
    )


def _random_finding(rng: random.Random) -> tuple[str, str, int, int, bool]:
    is_secret = rng.random() < 0.4
    template, value = _random_secret(rng) if is_secret else _random_hard_negative(rng)
    prefix, _, suffix = template.partition("\0")
    prefix = _random_text(rng) + rng.choice(" \n") + prefix
    path = rng.choice(
        _SAMPLE_PATHS if rng.random() < (0.05 if is_secret else 0.2) else _OTHER_PATHS
    )
    return (
        prefix + value + suffix + rng.choice(" \n") + _random_text(rng),
        path,
        len(prefix),
        len(prefix) + len(value),
        is_secret,
    )


def _random_secret(rng: random.Random) -> tuple[str, str]:
    """Return a text template with a NUL placeholder, and the secret value to insert there."""
    kind = rng.choices(
        ["assigned", "service key", "password", "bearer", "url", "key block"],
        [10, 6, 3, 1, 1, 1],
    )[0]
    if kind == "assigned":
        return _random_assignment(
            rng, rng.choice(_SECRET_NAMES + _PASSWORD_NAMES)
        ), _random_token(rng)
    if kind == "service key":
        prefix = rng.choice(KEY_PREFIXES)
        if prefix.isupper():
            body = _random_string(rng, string.ascii_uppercase + string.digits, 16)
        else:
            body = _random_string(
                rng, _ALPHANUMERIC + rng.choice(["", "-_", "."]), rng.randint(20, 120)
            )
        return (
            rng.choice(
                [
                    "\0",
                    "\0",
                    _random_assignment(
                        rng, rng.choice(_SECRET_NAMES + _NON_SECRET_NAMES)
                    ),
                ]
            ),
            prefix + body,
        )
    if kind == "password":
        random_password = _random_string(
            rng, _ALPHANUMERIC + "!#$%*", rng.randint(8, 20)
        )
        memorable_password = (
            _random_word(rng).title()
            + str(rng.randint(10, 9999))
            + rng.choice(["", "!"])
        )
        return _random_assignment(rng, rng.choice(_PASSWORD_NAMES)), rng.choice(
            [random_password, memorable_password]
        )
    if kind == "bearer":
        return "Authorization: Bearer \0", _random_token(rng)
    if kind == "url":
        url_template = f"postgres://{_random_word(rng)}:\0@{_random_word(rng)}.invalid"
        return url_template, _random_string(rng, _ALPHANUMERIC, rng.randint(8, 24))
    body = "\n".join(
        _random_string(rng, _BASE64, 64) for _ in range(rng.randint(1, 12))
    )
    return "\0", f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"


def _random_hard_negative(rng: random.Random) -> tuple[str, str]:
    kind = rng.choice(
        ["digest", "placeholder", "identifier", "number", "address", "word"]
    )
    words = rng.sample(DICTIONARY, rng.randint(2, 5))
    non_secret_template = rng.choice(
        [
            "\0",
            "\0",
            _random_assignment(
                rng, rng.choice(_NON_SECRET_NAMES + [_random_word(rng)] * 6)
            ),
        ]
    )
    secret_template = _random_assignment(
        rng, rng.choice(_SECRET_NAMES + _PASSWORD_NAMES)
    )
    if kind == "digest":
        return non_secret_template, _random_token(rng)
    if kind == "placeholder":
        name = "_".join(words)
        placeholders = [
            name.upper(),
            f"<{name}>",
            f"${{{name.upper()}}}",
            rng.choice("x*0X") * rng.randint(8, 40),
        ]
        return rng.choice(
            [secret_template] * 7 + ["postgres://user:\0@localhost"]
        ), rng.choice([*placeholders, "-".join(words)])
    if kind == "identifier":
        camel_case = words[0] + "".join(word.title() for word in words[1:])
        return rng.choice([non_secret_template, secret_template]), rng.choice(
            [camel_case, ".".join(words), "_".join(words)]
        )
    if kind == "number":
        parts = [
            _random_string(rng, string.digits, rng.randint(3, 5)) for _ in range(4)
        ]
        return non_secret_template, rng.choice(["", "", "-", "."]).join(parts)
    if kind == "address":
        parts = [
            *words[:2],
            _random_word(rng),
            _random_word(rng),
            str(rng.randint(1, 9999)),
        ]
        return non_secret_template, rng.choice("/.-").join(
            rng.sample(parts, rng.randint(3, 5))
        )
    word = _random_word(rng) + _random_word(rng)
    numbered_word = f"{word}{rng.choice('._-')}{rng.randint(1, 99)}"
    return rng.choice([non_secret_template, "\0@example.com"]), rng.choice(
        [word, word.title(), numbered_word, numbered_word.upper()]
    )


def _random_assignment(rng: random.Random, name: str) -> str:
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice([name, name, name.upper()]), "\0"
    )


def _random_token(rng: random.Random) -> str:
    if rng.random() < 0.1:
        return str(uuid.UUID(int=rng.getrandbits(128)))
    alphabet = rng.choice([_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64])
    return _random_string(rng, alphabet, rng.choice([16, 20, 24, 32, 40, 44, 64]))


def _random_string(rng: random.Random, alphabet: str, count: int) -> str:
    return "".join(rng.choices(alphabet, k=count))


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bcdfghlmnprstv") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 5))
    )


def _random_text(rng: random.Random) -> str:
    count = rng.randint(0, 4)
    return " ".join(
        rng.choice(DICTIONARY) if rng.random() < 0.2 else _random_word(rng)
        for _ in range(count)
    )
