"""Grammar, renderer and parser for the chat template.

    chat := turn*
    turn := "<<SYS>>" text "<</SYS>>"  |  "[INST]" text "[/INST]"  |  "<s>" text "</s>"
          | "[ROLE]" text "[SAYS]" text "[/ROLE]"

The first three forms are system, user and assistant turns; the last encodes any other role. Within
a text, a control string is escaped by inserting a backslash after its first character, and one that
already looks escaped gets an extra backslash. This ensures that a tokenizer only sees control
strings emitted by the template.
"""

import re
from typing import NamedTuple

MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
FALLBACK_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
CONTROL_STRINGS = [
    marker for markers in (*MARKERS.values(), FALLBACK_MARKERS) for marker in markers
]
LOSS_ROLE = "assistant"


def _compile_escape_pattern(suffix: str) -> re.Pattern:
    """Compile a regex for a control string's first character, escaped or not, plus ``suffix``."""
    alternatives = (
        rf"{re.escape(marker[0])}(?=\\*{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return re.compile(f"({'|'.join(alternatives)}){suffix}")


_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_TO_ESCAPE = _compile_escape_pattern("")
_ESCAPED = _compile_escape_pattern(r"\\")
_ROLES_BY_OPENING_MARKER = {
    markers[0]: (role, markers)
    for role, markers in (MARKERS | {None: FALLBACK_MARKERS}).items()
}


class ParsedTurn(NamedTuple):
    """A turn's role and unescaped text, with the text's offsets in the rendered chat."""

    role: str
    text: str
    start: int
    end: int


def render(turns: list[tuple[str, str]]) -> tuple[str, list[ParsedTurn], int]:
    """Render ``turns`` and return the chat, its parsed turns and the number of escaped turns.

    Turns are first rendered verbatim. Those that fail to round-trip on their own are then escaped
    until the whole chat parses back to exactly ``turns``.
    """
    rendered = [_write(*turn) for turn in turns]
    escaped = set()
    while (parsed := _verify_round_trip("".join(rendered), turns)) is None:
        conflicts = {
            i
            for i, turn in enumerate(turns)
            if _verify_round_trip(rendered[i], [turn]) is None
        }
        if conflicts <= escaped:
            raise ValueError("the template cannot express these turns")
        for i in conflicts:
            rendered[i] = _write(
                *(_TO_ESCAPE.sub(r"\1\\", field) for field in turns[i])
            )
        escaped |= conflicts
    return "".join(rendered), parsed, len(escaped)


def parse(chat: str) -> list[ParsedTurn]:
    """Parse a chat into turns from left to right. Raises ``ValueError`` if it is malformed."""
    turns = []
    control_matches = _CONTROL_PATTERN.finditer(chat)
    pos = 0
    for opener in control_matches:
        if opener.start() != pos or opener[0] not in _ROLES_BY_OPENING_MARKER:
            break
        (role, markers), pos, fields = (
            _ROLES_BY_OPENING_MARKER[opener[0]],
            opener.end(),
            [],
        )
        for expected in markers[1:]:
            match = next(control_matches, None)
            if not match or match[0] != expected:
                raise ValueError(f"expected {expected} after character {pos}")
            fields.append(slice(pos, match.start()))
            pos = match.end()
        role = role or unescape(chat[fields[0]])
        text_slice = fields[-1]
        turns.append(
            ParsedTurn(
                role, unescape(chat[text_slice]), text_slice.start, text_slice.stop
            )
        )
    if pos != len(chat):
        raise ValueError(f"expected a turn at character {pos}")
    return turns


def unescape(text: str) -> str:
    """Reverse the control string escaping applied during rendering."""
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def _write(role: str, text: str) -> str:
    if role in MARKERS:
        return text.join(MARKERS[role])
    opener, separator, closer = FALLBACK_MARKERS
    return f"{opener}{role}{separator}{text}{closer}"


def _verify_round_trip(
    chat: str, turns: list[tuple[str, str]]
) -> list[ParsedTurn] | None:
    try:
        parsed = parse(chat)
    except ValueError:
        return None
    return parsed if [(turn.role, turn.text) for turn in parsed] == turns else None
