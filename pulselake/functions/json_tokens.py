"""JSON tokenizer that supports arbitrary nesting depth and duplicate keys.

The Spark and Python parsers are both recursive and have a depth limit. This tokenizer tracks open
containers on an explicit stack instead.
"""

import json
import re
from collections.abc import Iterator

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_VALUE = rf"{_SPACE}({_NUMBER}|[\[{{]|{_STRING}|true|false|null)"
_ITEM = rf"(){_VALUE}"
_MEMBER = rf"{_SPACE}({_STRING}){_SPACE}:{_VALUE}"

_ROOT = re.compile(_ITEM)
_END = re.compile(rf"{_SPACE}\Z")

# Two patterns per opening bracket: one to match after the bracket, one to match after each child.
_CHILDREN = {
    opening: [
        re.compile(rf"{prefix}{child}|{_SPACE}\{closing}")
        for prefix in ("", f"{_SPACE},")
    ]
    for opening, child, closing in [("[", _ITEM, "]"), ("{", _MEMBER, "}")]
}


class MalformedJson(ValueError):
    """Raised when the input is not exactly one strictly valid JSON value."""


def tokenize(text: str) -> Iterator[tuple[str | None, str | None]]:
    """Yield ``(quoted key, scalar text or opening bracket)`` for each value.

    The key is empty outside objects, and ``(None, None)`` marks the end of a container.
    Raises :class:`MalformedJson` when iteration reaches invalid input.
    """
    pattern, pattern_stack, position = _ROOT, [], 0
    while token_match := pattern.match(text, position):
        position = token_match.end()
        token = token_match[2]
        yield token_match.groups()
        if token in _CHILDREN:
            pattern, sibling_pattern = _CHILDREN[token]
            pattern_stack.append(sibling_pattern)
            continue
        if token is None:
            pattern_stack.pop()
        if not pattern_stack:
            break
        pattern = pattern_stack[-1]
    if not token_match or not _END.match(text, position):
        raise MalformedJson(f"unexpected text after character {position}")


def content(token: str) -> str:
    """Decode a string token. Unpaired surrogates become question marks, as in Spark."""
    if "\\" not in token:
        return token[1:-1]
    return json.loads(token).encode(errors="replace").decode()
