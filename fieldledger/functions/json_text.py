"""Changing single values of a JSON text while every other character stays as it is."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\],:]|[^\s{}\[\],:"]+', re.DOTALL)

Span = tuple[int, int]


def json_objects(text: str | None) -> Iterator[tuple[tuple, dict[str, list[Span]]]]:
    """Each object of a JSON text as (path, fields), inner ones first; nothing if the text is not JSON.

    The path holds the names that lead to the object, None for a place in a list. ``fields`` has the places of the values
    that are neither objects nor lists, more than one if a name is repeated.
    """
    try:
        json.loads(text or "")
    except (ValueError, RecursionError):
        return
    opened: list[tuple[tuple, dict[str, list[Span]]]] = []
    names: list[str | None] = []
    last = ""
    for token in _TOKEN.finditer(text):
        match token[0]:
            case "{" | "[":
                opened.append(((*opened[-1][0], names[-1]) if opened else (), {}))
                names.append(None)
            case "}":
                yield opened.pop()
                names.pop()
            case "]":
                opened.pop()
                names.pop()
            case ":":
                names[-1] = json.loads(last)
            case ",":
                names[-1] = None
            case value:
                last = value
                if names and names[-1] is not None:
                    opened[-1][1].setdefault(names[-1], []).append(token.span())


def plain_value(text: str, span: Span) -> str | None:
    """A value as text: strings without their quotes, numbers as written, null as None."""
    value = json.loads(written := text[slice(*span)])
    return value if value is None or isinstance(value, str) else written


def with_values(text: str, values: dict[Span, str]) -> str:
    """The text with other strings at the given places."""
    parts, at = [], 0
    for (start, end), value in sorted(values.items()):
        parts += [text[at:start], json.dumps(value, ensure_ascii=False)]
        at = end
    return "".join([*parts, text[at:]])
