"""Detect PII in a text: high-confidence *seeds*, and candidates that need further evidence."""

import re
from collections.abc import Iterator

KINDS = ["email", "ip", "card", "phone"]
CONTEXT_CHARS = 48

# Seed patterns. Emails are matched by domain and then scanned backwards from the @, and the
# other patterns never restart within a run of digits, so scanning takes linear time.
_LOCAL_PART_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser candidate patterns and their possible kinds: obfuscated or dotless email addresses,
# alphanumeric codes, and numbers of seven or more digits with any separators.
_CANDIDATE_PATTERN = re.compile(
    r"""(?<![\w.%+-])(?:
        (?P<address>[\w.%+-]++(?:@|\ ?[\[(]at[\])]\ ?)[\w-]++
            (?:(?:\.|\ ?[\[(]dot[\])]\ ?)[\w-]++)*+)
      | (?P<number>\+?\(?\d(?:[ ()./-]{0,2}\d){6,}+(?!\w))
      | (?<!\w:)(?P<code>(?=[^\W\d]*+(?:[:.-]++[^\W\d]*+){0,8}\d)(?=[\w:.-]{6})
            \w++(?:[:.-]++\w++)*+)
    )""",
    re.VERBOSE,
)
_CANDIDATE_KINDS = {
    "address": ["email"],
    "number": ["ip", "card", "phone"],
    "code": ["email", "ip"],
}
_PREFILTER_PATTERN = re.compile(r"[\d@\[(]")
_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")

MENTION_FIELDS = (
    "seed_kind: string, start: int, end: int, value: string,"
    " kinds: array<string>, patterns: array<string>"
)


def find_mentions(text: str) -> Iterator[tuple]:
    """Yield ``MENTION_FIELDS`` for each seed and each candidate that does not overlap a seed."""
    if not _PREFILTER_PATTERN.search(text):
        return
    seed_mask = bytearray(len(text))
    for kind, start, end in find_seeds(text):
        seed_mask[start:end] = b"\1" * (end - start)
        yield kind, start, end, _normalise_identifier(text[start:end]), [
            kind
        ], _extract_context_patterns(text, start, end)
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span()
        if seed_mask.find(1, start, end) < 0:
            kinds = _CANDIDATE_KINDS[match.lastgroup]
            yield None, start, end, _normalise_identifier(
                match[0]
            ), kinds, _extract_context_patterns(text, start, end)


def find_seeds(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches that pass validation, for each of ``KINDS``."""
    yield from (("email", *span) for span in _find_emails(text))
    checks = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in checks:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        local_part = _LOCAL_PART_PATTERN.match(
            text[search_start : domain.start()][::-1]
        )
        if local_part:
            yield domain.start() - local_part.end(), domain.end()
        search_start = domain.end() if local_part else domain.start()


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= sum(map(str.isdigit, value)) <= 15


def _normalise_identifier(value: str) -> str:
    """Lowercase an identifier and strip separators to get its canonical form."""
    return re.sub(r"[ ()/+-]", "", value.lower())


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return patterns of the words around a span on the same line, with ``_`` replacing the span."""
    before = text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    after = text[end : end + CONTEXT_CHARS].partition("\n")[0]
    left = _CONTEXT_WORD_PATTERN.findall(before.lower())
    right = _CONTEXT_WORD_PATTERN.findall(after.lower())
    return [
        " ".join([*left[len(left) - n_left :], "_", *right[:n_right]])
        for n_left, n_right in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_left <= len(left) and n_right <= len(right)
    ]
