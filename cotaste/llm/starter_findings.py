"""Synthetic labelled findings to bootstrap the secret scanner until a team has triaged its own.

Each template describes a public credential format or a common false positive. Values are generated from hashes,
so they are deterministic, and none is a real credential.
"""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.sources.scratch import materialize
from cotaste.sources.tables import literal_table

_HEX_CHARS = [*digits, *"abcdef"]
_ALPHANUMERIC_CHARS = [*ascii_letters, *digits]
_BASE64_CHARS = [*_ALPHANUMERIC_CHARS, "+", "/"]
_SNAKE_CASE_WORDS = [
    "user_",
    "service_",
    "config_",
    "default_",
    "request_",
    "data_",
    "cache_",
    "v2_",
    "token_",
    "name_",
]
_CAMEL_CASE_WORDS = [
    "Get",
    "User",
    "Base64",
    "Stream",
    "Http2",
    "Client",
    "Factory",
    "String",
    "Handler",
    "Widget",
    "Sha1",
]
_SLUG_WORDS = [
    "how-",
    "to-",
    "2024-",
    "best-",
    "news/",
    "release-",
    "notes-",
    "10-",
    "garden-",
    "tips/",
    "img/",
]
_PROSE_SYLLABLES = [
    "inter",
    "nation",
    "al",
    "re",
    "quire",
    "ment",
    "ed",
    "con",
    "sider",
    "ing",
    "under",
    "stand",
]

_CREDENTIAL_NAMES = [
    "password=",
    "DB_PASSWORD=",
    'token = "',
    '"api_key": "',
    "secret: ",
    "?access_token=",
    "pwd='",
]
_HASH_NAMES = [
    "sha256: ",
    "commit ",
    'checksum = "',
    "md5=",
    '"etag": "',
    "revision ",
    "digest=",
    "hash ",
]
_ID_NAMES = ["request_id=", '"id": "', "trace-id: ", "uuid ", "order id "]
_PLAIN_NAMES = ["name=", "title: ", 'class="', "Note: ", "status = ", "path="]
_PROSE_CONTEXTS = ["", "we used ", "and then ", "see ", "it is ", "of the ", "\n"]
_TRAILING_CONTEXTS = [
    "",
    '"',
    '",',
    "\n",
    " and so on",
    " for the",
    "; ",
    " or mail jo@example.com",
]

_TEST_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "fixtures/users.json",
    "README.md",
]
_PRODUCTION_PATHS = [
    "",
    "web",
    "forum",
    "src/main.py",
    "config/settings.yml",
    ".env",
    "deploy/prod.sh",
    "notes.txt",
]


class _FindingTemplate(NamedTuple):
    """Template for a candidate made of `prefix` followed by `fewest` to `most` items sampled from `parts`."""

    secret: bool
    befores: list[str]
    prefix: str
    parts: list[str]
    fewest: int
    most: int
    afters: list[str] = _TRAILING_CONTEXTS
    paths: list[str] = _TEST_PATHS + _PRODUCTION_PATHS


_FINDING_TEMPLATES = [
    _FindingTemplate(
        True,
        _PROSE_CONTEXTS + _CREDENTIAL_NAMES + _ID_NAMES,
        "AKIA",
        [*ascii_uppercase, *"234567"],
        16,
        16,
    ),
    _FindingTemplate(
        True,
        _PROSE_CONTEXTS + _CREDENTIAL_NAMES,
        "AIza",
        [*_ALPHANUMERIC_CHARS, "-", "_"],
        35,
        35,
    ),
    _FindingTemplate(
        True, _PROSE_CONTEXTS + _CREDENTIAL_NAMES, "ghp_", _ALPHANUMERIC_CHARS, 36, 36
    ),
    _FindingTemplate(
        True,
        _PROSE_CONTEXTS + _CREDENTIAL_NAMES,
        "sk_live_",
        _ALPHANUMERIC_CHARS,
        24,
        34,
    ),
    _FindingTemplate(
        True,
        ["Authorization: Bearer ", *_CREDENTIAL_NAMES],
        "",
        _ALPHANUMERIC_CHARS,
        16,
        64,
    ),
    _FindingTemplate(True, _CREDENTIAL_NAMES, "", _HEX_CHARS, 12, 32),
    _FindingTemplate(True, _CREDENTIAL_NAMES, "", _HEX_CHARS, 32, 64),
    _FindingTemplate(
        True,
        _CREDENTIAL_NAMES,
        "",
        [*_ALPHANUMERIC_CHARS, *"!#$%*"],
        8,
        20,
        paths=_PRODUCTION_PATHS,
    ),
    _FindingTemplate(
        True,
        _CREDENTIAL_NAMES,
        "",
        [*ascii_lowercase, *digits],
        8,
        16,
        paths=_PRODUCTION_PATHS,
    ),
    _FindingTemplate(
        True,
        ["postgres://admin:", "https://bot:"],
        "",
        _ALPHANUMERIC_CHARS,
        10,
        24,
        afters=["@db:5432", "@host/x"],
    ),
    _FindingTemplate(
        True,
        ["PRIVATE KEY-----\n", "\n", *_CREDENTIAL_NAMES],
        "",
        _BASE64_CHARS,
        40,
        76,
    ),
    _FindingTemplate(False, _HASH_NAMES, "", _HEX_CHARS, 16, 64),
    _FindingTemplate(False, _PROSE_CONTEXTS + _ID_NAMES, "", _HEX_CHARS, 16, 40),
    _FindingTemplate(
        False, _PROSE_CONTEXTS + _ID_NAMES, "", [*_HEX_CHARS, "-", "-"], 36, 36
    ),
    _FindingTemplate(False, _ID_NAMES + _HASH_NAMES, "", _ALPHANUMERIC_CHARS, 12, 44),
    _FindingTemplate(
        False, ["data:image/png;base64,"], "iVBOR", _BASE64_CHARS, 60, 120
    ),
    _FindingTemplate(
        False, _PROSE_CONTEXTS + _ID_NAMES + _PLAIN_NAMES, "", [*digits], 8, 24
    ),
    _FindingTemplate(
        False, _PROSE_CONTEXTS + _PLAIN_NAMES, "20", [*digits, "-", "."], 8, 18
    ),
    _FindingTemplate(
        False,
        _PROSE_CONTEXTS + _PLAIN_NAMES + _CREDENTIAL_NAMES,
        "",
        _SNAKE_CASE_WORDS,
        2,
        5,
    ),
    _FindingTemplate(
        False,
        _PROSE_CONTEXTS + _PLAIN_NAMES + _CREDENTIAL_NAMES,
        "",
        _CAMEL_CASE_WORDS,
        3,
        5,
    ),
    _FindingTemplate(False, _PROSE_CONTEXTS + _PLAIN_NAMES, "", _SLUG_WORDS, 3, 9),
    _FindingTemplate(False, _PLAIN_NAMES + _PROSE_CONTEXTS, "", _PROSE_SYLLABLES, 3, 6),
    _FindingTemplate(
        False, ["password: ", "secret: ", "key: "], "", _PROSE_SYLLABLES, 2, 4
    ),
    _FindingTemplate(
        False,
        _CREDENTIAL_NAMES,
        "YOUR_",
        ["API_", "KEY_", "TOKEN_", "HERE_", "SECRET_"],
        1,
        3,
    ),
    _FindingTemplate(
        False, _CREDENTIAL_NAMES, "", ["xxxx", "XXXX", "****", "0000"], 2, 8
    ),
    _FindingTemplate(
        False,
        _PROSE_CONTEXTS + _CREDENTIAL_NAMES,
        "AKIAEXAMPLE",
        [*ascii_uppercase],
        9,
        9,
    ),
    _FindingTemplate(
        False,
        _CREDENTIAL_NAMES,
        "",
        [*ascii_lowercase, *digits],
        8,
        11,
        paths=_TEST_PATHS,
    ),
]
_TEMPLATE_SCHEMA = (
    "secret boolean, befores array<string>, prefix string, parts array<string>, fewest int, most int, "
    "afters array<string>, paths array<string>, kind int"
)


def generate_synthetic_findings(
    spark: SparkSession, per_kind: int = 150, seed: int = 0
) -> DataFrame:
    """Generate `per_kind` rows of (path, before, candidate, after, secret) for each template."""
    templates_df = literal_table(
        spark,
        [
            template._asdict() | {"kind": index}
            for index, template in enumerate(_FINDING_TEMPLATES)
        ],
        _TEMPLATE_SCHEMA,
    )

    def sample_int(upper_bound: Column, salt: Column | str) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), "kind", "draw", F.lit(salt)), upper_bound
        ).cast("int")

    def sample_element(array_column: str, salt: Column | str) -> Column:
        return F.get(array_column, sample_int(F.size(array_column), salt))

    positions = F.sequence(
        F.lit(1), F.col("fewest") + sample_int(F.expr("most - fewest + 1"), "length")
    )
    body = F.array_join(
        F.transform(positions, lambda position: sample_element("parts", position)), ""
    )
    return materialize(
        templates_df.withColumn(
            "draw", F.explode(F.sequence(F.lit(1), F.lit(per_kind)))
        ).select(
            sample_element("paths", "path").alias("path"),
            sample_element("befores", "before").alias("before"),
            F.concat("prefix", body).alias("candidate"),
            sample_element("afters", "after").alias("after"),
            "secret",
        )
    )
