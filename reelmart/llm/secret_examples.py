"""Synthetic labelled findings to bootstrap the classifier until real labelled data is available.

All values come from a seeded random generator; none is a real credential.
"""

import random
import uuid
from collections.abc import Collection
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_HEX = "0123456789abcdef"
_ALPHANUMERIC = ascii_letters + digits
# Published credential formats: prefix, alphabet and number of random characters.
_ISSUER_FORMATS = [
    ("AIza", _ALPHANUMERIC + "-_", 35),
    ("AKIA", ascii_uppercase + digits, 16),
    ("ASIA", ascii_uppercase + "234567", 16),
    ("eyJ", _ALPHANUMERIC + "-_", 120),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + digits + "--", 44),
]
# Typical key names for credentials, harmless identifiers and other settings.
_CREDENTIAL_NAMES = (
    "access_token api_key apiKey auth_token client_secret DB_PASSWORD passwd password pwd secret SECRET_KEY token"
).split()
_IDENTIFIER_NAMES = "build_id checksum commit digest etag hash id integrity md5 public_key request_id sha256".split()
_OTHER_NAMES = (
    "author class contact description host License name Note phone title url".split()
)
_ASSIGNMENTS = [
    "{}={}",
    "{} = {}",
    "{}: {}",
    '{} = "{}"',
    '{}="{}"',
    '"{}": "{}",',
    "export {}='{}'",
]
_PATHS = [
    "",
    "web",
    "forum/thread",
    "src/app.py",
    "config/settings.yml",
    ".env",
    "deploy/run.sh",
]
_HARMLESS_PATHS = [
    "docs/guide.md",
    "tests/fixtures/user.json",
    "examples/sample.conf",
    "package-lock.json",
]


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Collection[str], num_rows: int = 8000
) -> DataFrame:
    """Generate secrets and false positives as ``path``, ``before``, ``value``, ``after`` and ``is_secret``."""
    generator = _FindingGenerator(sorted(dictionary))
    return spark.createDataFrame(
        pa.Table.from_pylist([generator.finding(i % 5 < 2) for i in range(num_rows)])
    )


class _FindingGenerator(random.Random):
    """Seeded random generator of labelled findings."""

    def __init__(self, words: list[str]) -> None:
        super().__init__(0)
        self._words = words

    def finding(self, is_secret: bool) -> dict[str, object]:
        template, value = self._secret() if is_secret else self._look_alike()
        before, after = template.split("{}")
        before = f"{self._prose()} {before}"
        after = f"{after} {self._prose()}"
        if self.random() < 0.1:
            before = before.upper()
            value = value.upper()
            after = after.upper()
        path = self.choice(
            _HARMLESS_PATHS if self.random() < (0.05 if is_secret else 0.2) else _PATHS
        )
        return {
            "path": path,
            "before": before,
            "value": value,
            "after": after,
            "is_secret": is_secret,
        }

    def _secret(self) -> tuple[str, str]:
        assignment = self._assigned(_CREDENTIAL_NAMES)
        prefix, alphabet, length = self.choice(_ISSUER_FORMATS)
        issuer_token = prefix + self._string(alphabet, length)
        password = self._string(
            self.choice([_ALPHANUMERIC, _ALPHANUMERIC + "!#%&*", _HEX]),
            self.randint(8, 24),
        )
        key_body = self._string(_ALPHANUMERIC + "+/\n", self.randint(40, 800))
        options = [
            ("{}", issuer_token),
            (
                self.choice(
                    ["{}", assignment, self._assigned(_OTHER_NAMES + ["access_key_id"])]
                ),
                issuer_token,
            ),
            (assignment, self._random_value()),
            (
                self.choice(
                    [assignment, "Authorization: Bearer {}", "my secret key is {}"]
                ),
                self._random_value(),
            ),
            (assignment, password),
            (
                self.choice([assignment, "postgres://app:{}@db/main"]),
                self.choice([password, self._memorable()]),
            ),
            (
                self.choice(["{}", assignment]),
                f"-----BEGIN PRIVATE KEY-----\n{key_body}\n-----END PRIVATE KEY-----",
            ),
        ]
        return self.choices(options, [4, 4, 4, 3, 4, 3, 1])[0]

    def _look_alike(self) -> tuple[str, str]:
        generic_template = self.choice(
            ["{}", "{}", self._assigned(_OTHER_NAMES), self._assigned([self._word()])]
        )
        id_template = self.choice(
            [self._assigned(_IDENTIFIER_NAMES), "commit {}", "request id {}"]
        )
        phrase = [self.choice(self._words) for _ in range(self.randint(1, 5))]
        name = self.choice(["_", "-", "/", ".", ""]).join(
            self.choice([phrase, list(map(str.title, phrase))])
        )
        masked_values = [
            self.choice("x*0") * self.randint(6, 32),
            self.choice(_ISSUER_FORMATS)[0] + "EXAMPLE" * 3,
            "[REDACTED]",
        ]
        dummy_values = [
            f"your_{phrase[0]}_here",
            f"<{name}>",
            f"${{{name.upper()}}}",
            "changeme",
            "1234567890",
        ]
        placeholder = self.choice(masked_values + dummy_values)
        foreign_text = "".join(self._foreign_word() for _ in range(self.randint(1, 6)))
        number = self._string(
            digits * 3 + self.choice(["", "-", "."]), self.randint(6, 28)
        )
        email = f"{self._word()}.{self.randint(1, 99)}@{self._word()}{self.randint(1, 9)}.org"
        url_path = f"org/{self._word()}/{self.randint(1, 9999)}/{self._word()}-{self.randint(1, 9)}"
        options = [
            (id_template, self._random_value()),
            (
                self.choice([id_template, "{}"]),
                str(uuid.UUID(int=self.getrandbits(128))),
            ),
            ("{}", self._string(_HEX, self.choice([32, 40, 64]))),
            (self._assigned(_CREDENTIAL_NAMES), placeholder),
            (
                self.choice([generic_template, self._assigned(_CREDENTIAL_NAMES)]),
                self.choice([name, name, placeholder]),
            ),
            (generic_template, self.choice([foreign_text, foreign_text.title()])),
            (generic_template, self.choice([number, email, url_path])),
        ]
        return self.choices(options, [3, 1, 1, 2, 4, 4, 3])[0]

    def _assigned(self, names: list[str]) -> str:
        return self.choice(_ASSIGNMENTS).format(self.choice(names), "{}")

    def _random_value(self) -> str:
        alphabet = self.choice(
            [_HEX, _HEX, _ALPHANUMERIC, _ALPHANUMERIC + "+/", ascii_lowercase + digits]
        )
        return self._string(alphabet, self.choice([16, 20, 24, 32, 40, 44, 64]))

    def _memorable(self) -> str:
        return f"{self._word().title()}{self.randint(1, 9999)}{self.choice(['', '!', '#'])}"

    def _prose(self) -> str:
        return " ".join(self._word() for _ in range(self.randint(0, 4)))

    def _word(self) -> str:
        return self.choice([self.choice(self._words), self._foreign_word()])

    def _foreign_word(self) -> str:
        """Generate a pronounceable pseudo-word to simulate out-of-vocabulary words from other languages."""
        return "".join(self.choice(self._words)[1:4] for _ in range(self.randint(1, 3)))

    def _string(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))
