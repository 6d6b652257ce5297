"""Find candidate credentials in text and extract their features for classification."""

import math
import re
from collections import Counter
from collections.abc import Collection
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

from tokenizers import Tokenizer

# Candidate patterns in priority order. They favour recall, since the classifier filters false positives.
# Each captures the candidate in group 1 and is compatible with both Python's re and RE2.
SECRET_PATTERNS = {
    # Match through the END line or, for a truncated key, to the end of the base64 body.
    "private_key": (
        r"(-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----"
        r"(?:[^-]*(?:-[^-]+)*-----END [A-Z ]*-----|(?:(?:\s+|\\n)[A-Za-z0-9+/=]{16,})+))"
    ),
    "url_password": r"://[^\s/:@]*:([^\s/@]{3,})@",
    "assignment": r"""(?:=>?|:=?)[ \t]*["'`]?([^\s"'`=/][^\s"'`,;]{5,})""",
    "token": r"([A-Za-z0-9_+/-]{20,}(?:\.[A-Za-z0-9_-]{10,})*={0,2})",
}
# Context keywords that indicate a credential or a harmless identifier, respectively.
CREDENTIAL_WORDS = frozenset(
    "apikey auth authorization bearer credential credentials key pass passphrase passwd password "
    "private pwd secret token".split()
)
IDENTIFIER_WORDS = frozenset(
    "build checksum commit digest etag fingerprint guid hash id integrity md order public request "
    "revision serial sha trace uuid version".split()
)
# Substrings that mark a value as a placeholder.
PLACEHOLDERS = re.compile(
    r"example|sample|dummy|placeholder|change_?me|your|redacted|xxxx|^[<{\[]|^\$[{(]",
    re.I,
)
# Known issuer-specific credential prefixes.
ISSUER_PREFIXES = (
    "-----BEGIN",
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xox",
)
# Path keywords for tests and examples, configuration, and generated checksum files, respectively.
PATH_WORDS = (
    frozenset(
        "docs example examples fixture fixtures mock sample spec test tests".split()
    ),
    frozenset(
        "conf config credentials deploy env ini properties secrets settings".split()
    ),
    frozenset("lock manifest sum".split()),
)

_CONTEXT_CHARS = 60
_WORD_LENGTHS = range(12, 3, -1)
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Candidate(NamedTuple):
    """A possible credential with its ``[start, end)`` span in code points and its surrounding context."""

    kind: str
    start: int
    end: int
    before: str
    value: str
    after: str


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidates ordered by position. Overlaps are kept so a false positive cannot hide a secret."""
    by_span = {}
    for kind, pattern in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            value = match[1].rstrip(".:)") or match[1]
            start = match.start(1)
            end = match.start(1) + len(value)
            before = text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
            after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
            by_span.setdefault(
                (start, end), Candidate(kind, start, end, before, value, after)
            )
    # The colon before a URL password also matches the assignment pattern, so drop those matches.
    url_password_starts = {
        c.start for c in by_span.values() if c.kind == "url_password"
    }
    return [
        c
        for _, c in sorted(by_span.items())
        if not (c.kind == "assignment" and c.start in url_password_starts)
    ]


def build_dictionary(tokenizer_path: Path | str) -> frozenset[str]:
    """Build a set of common words from the whole-word tokens of a byte-level tokenizer."""
    word_prefix = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"
    vocab = Tokenizer.from_file(str(tokenizer_path)).get_vocab()
    return frozenset(
        token[1:] for token in vocab if re.fullmatch(f"{word_prefix}[a-z]{{4,}}", token)
    )


def extract_features(
    before: str, value: str, after: str, path: str, dictionary: Collection[str]
) -> list[float]:
    """Return a finding's feature vector: length, character transitions, dictionary coverage, path and context."""
    path_words = set(_words(path))
    features = [
        len(value),
        *_character_features(value),
        _dictionary_coverage(value.lower(), dictionary),
        bool(PLACEHOLDERS.search(value)),
        value.startswith(ISSUER_PREFIXES),
        *(not path_words.isdisjoint(keywords) for keywords in PATH_WORDS),
        *_context_features(before, after),
    ]
    return list(map(float, features))


def _character_features(value: str) -> list[float]:
    """Return the Shannon entropy, character class ratios and transition frequencies."""
    length = max(len(value), 1)
    classes = [
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.isalpha() else "#"
        )
        for char in value
    ]
    class_counts = Counter(classes)
    transitions = Counter(map("".join, pairwise(classes)))
    codepoint_deltas = Counter(
        ord(right) - ord(left) for left, right in pairwise(value)
    )
    counts = [
        *(class_counts[char_class] for char_class in "9Aa#"),
        sum(char in "0123456789abcdefABCDEF" for char in value),
        sum(count for pair, count in transitions.items() if pair[0] != pair[1]),
        transitions["aA"],
        transitions["a9"] + transitions["9a"] + transitions["A9"] + transitions["9A"],
        codepoint_deltas[0],
        codepoint_deltas[1],
    ]
    entropy = -sum(
        count / length * math.log2(count / length) for count in Counter(value).values()
    )
    return [entropy, *(count / length for count in counts)]


def _dictionary_coverage(value: str, dictionary: Collection[str]) -> float:
    """Return the fraction of characters covered by dictionary words, using greedy longest match."""
    pos = covered = 0
    while pos < len(value):
        substrings = (value[pos : pos + length] for length in _WORD_LENGTHS)
        word = next(
            (substring for substring in substrings if substring in dictionary), ""
        )
        covered += len(word)
        pos += len(word) or 1
    return covered / max(len(value), 1)


def _context_features(before: str, after: str) -> list[float]:
    """Return keyword proximity on each side, and whether the value is assigned, quoted or a URL password."""
    context_words = _words(before)[::-1], _words(after)
    proximity = [
        next(
            (
                1 / distance
                for distance, word in enumerate(words[:4], 1)
                if word in keywords
            ),
            0,
        )
        for words in context_words
        for keywords in (CREDENTIAL_WORDS, IDENTIFIER_WORDS)
    ]
    in_url = "://" in before and before.endswith(":") and after.startswith("@")
    return [
        *proximity,
        before.rstrip(" \t\"'`").endswith(("=", ":", "=>")),
        before.endswith(tuple("\"'`")),
        in_url,
    ]


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]
