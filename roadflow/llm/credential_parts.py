"""Extract credential parts (identifiers, secrets and endpoints) and their scopes from a text."""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

# Maps each match kind to its role in a credential. Strong kinds are reported without corroboration.
STRONG_ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"}
WEAK_ROLES = {
    "account": "identifier",
    "passphrase": "secret",
    "random": "secret",
    "endpoint": "endpoint",
}
ROLES = STRONG_ROLES | WEAK_ROLES

PART_FIELDS = (
    "kind: string, start: int, end: int, role: string, is_strong: boolean, scope: int"
)
MIN_BITS_PER_CHAR = 3.5

# Strong patterns: secret assignments, cloud access key ids and long hex strings.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

# Weak patterns. Each capture group is named after the kind of span it matches.
_VALUE_PATTERN = r"""[^\s"',;&]++"""
_SETTING_PATTERN = re.compile(
    rf"""(?:user(?:_?name|_?id)?|login|uid|account(?:_?name)?|(?:client|app|key)[_-]?id)
            ["']?\ *[:=]\ *["']?(?P<account>{_VALUE_PATTERN})
       | (?:pass(?:word|wd|phrase)?|pwd|secret|token|key)
            ["']?\ *[:=]\ *["']?(?P<passphrase>{_VALUE_PATTERN})
       | (?:host(?:name)?|server|endpoint)["']?\ *[:=]\ *["']?(?!\w+://)(?P<endpoint>{_VALUE_PATTERN})""",
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_URL_PATTERN = re.compile(
    r"://(?:(?P<account>[^\s/:@]++)(?::(?P<passphrase>[^\s/@]++))?@)?"
    r"(?P<endpoint>[\w-]++(?:\.[\w-]++)*+(?::[0-9]++)?)"
)
_LONG_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_PLACEHOLDER_PATTERN = re.compile(
    r"[$%<{*]|(?:x+|none|null|true|false)$", re.IGNORECASE
)

# A scope ends at a blank line, a section header or a dashed separator.
_SCOPE_BREAK_PATTERN = re.compile(
    r"\n[ \t\r]*+(?=\n|\[[^\]\n]++\][ \t\r]*+(?:\n|$)|---)"
)


def find_parts(text: str) -> Iterator[tuple]:
    """Yield ``PART_FIELDS`` for all strong matches and weak ones that overlap no earlier part."""
    parts, covered = [], bytearray(len(text))
    for kind, start, end in _find_matches(text):
        if kind in STRONG_ROLES or covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            parts.append((kind, start, end))
    scope_breaks = (
        [match.end() for match in _SCOPE_BREAK_PATTERN.finditer(text)] if parts else []
    )
    for kind, start, end in parts:
        yield kind, start, end, ROLES[kind], kind in STRONG_ROLES, bisect_right(
            scope_breaks, start
        )


def _find_matches(text: str) -> Iterator[tuple[str, int, int]]:
    has_settings = ":" in text or "=" in text
    tokens = list(_LONG_TOKEN_PATTERN.finditer(text))
    if has_settings:
        yield from (
            ("assign", *m.span())
            for m in _ASSIGNMENT_PATTERN.finditer(text)
            if len(m[2]) >= 8
        )
    yield from (
        ("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)
    )
    for token in tokens:
        yield from (
            ("hex", *match.span())
            for match in _HEX_PATTERN.finditer(text, *token.span())
        )
    if has_settings:
        for match in [*_URL_PATTERN.finditer(text), *_SETTING_PATTERN.finditer(text)]:
            for kind, value in match.groupdict().items():
                if value and not _PLACEHOLDER_PATTERN.match(value):
                    yield kind, *match.span(kind)
    yield from (
        ("random", *token.span()) for token in tokens if _has_high_entropy(token[0])
    )


def _has_high_entropy(token: str) -> bool:
    if not (any(map(str.isdigit, token)) and any(map(str.isalpha, token))):
        return False
    probabilities = [count / len(token) for count in Counter(token).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= MIN_BITS_PER_CHAR
