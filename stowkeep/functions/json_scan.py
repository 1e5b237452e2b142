"""Non-recursive fallback JSON scanner for the rare documents that exceed Spark's parser limits."""

import json
import re

from stowkeep.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Spark's parser allows up to 1,000 nesting levels or digits, so shorter valid JSON always parses.
ALWAYS_PARSED_BYTES = 1_000

# Beyond this depth, no job reads object fields or distinguishes between nested lists.
_MAX_OUTLINE_DEPTH = 8

_TOKEN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        | (?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)
        | (?P<word>true|false|null) | (?P<opening>[\[{]) | (?P<sign>[\]}:,]) | (?P<end>\Z))""",
    re.VERBOSE,
)
_VALUE_TOKEN_KINDS = ("string", "number", "word", "opening")
_CLOSING = {"[": "]", "{": "}"}


def scan_object(text: str) -> tuple[str, dict[str, str]] | None:
    """Return a JSON object's outline and the raw text of each value, or None if not an object.

    The outline is a depth-limited copy of the JSON with every number replaced by 0. Beyond the
    depth limit, lists are flattened into their parent list and objects are emptied.
    """
    return _scan(text, "{")


def scan_list(text: str) -> list[str] | None:
    """Return the raw text of each element of a JSON list, or None if not a list."""
    result = _scan(text, "[")
    return result and list(result[1].values())


def extract_raw_values(text: str) -> dict[str, str]:
    """Return the raw text of each value of a JSON object, or an empty dict if not an object."""
    return result[1] if (result := scan_object(text)) else {}


def as_string(text: str) -> str | None:
    """Convert a raw JSON value the way Spark does when reading it into a string column."""
    return (
        _decode_string(text)
        if text.startswith('"')
        else None if text == "null" else text
    )


def _scan(text: str, opening_bracket: str) -> tuple[str, dict] | None:
    outline, raw_values = [], {}
    # One entry per open list or object: its closing bracket and its container in the outline.
    stack: list[tuple[str, list | dict]] = [("end", outline)]
    expected = (opening_bracket,)
    key = None
    position = 0
    while match := _TOKEN.match(text, position):
        kind = match.lastgroup
        token = match[match.lastgroup]
        position = match.end()
        if kind == "string" and "key" in expected:
            key, expected = _decode_string(token), (":",)
            continue
        if kind not in expected and token not in expected:
            break
        if kind == "end":
            return json.dumps(outline[0]), raw_values
        if token in ":,":
            expected = (
                ("key",) if token == "," and stack[-1][0] == "}" else _VALUE_TOKEN_KINDS
            )
            continue
        if kind == "sign":
            stack.pop()
        else:
            if len(stack) == 2:
                top_key = key if opening_bracket == "{" else len(raw_values)
                start = match.start(kind)
            container = _add_to_outline(
                kind, token, key, stack[-1][1], len(stack) > _MAX_OUTLINE_DEPTH
            )
        if kind == "opening":
            stack.append((_CLOSING[token], container))
            expected = ("key", "}") if token == "{" else (*_VALUE_TOKEN_KINDS, "]")
        else:
            expected = (",", stack[-1][0]) if len(stack) > 1 else ("end",)
            if len(stack) == 2:
                raw_values[top_key] = text[start:position]
    return None


def _add_to_outline(
    kind: str, token: str, key: str, parent: list | dict, exceeds_max_depth: bool
) -> list | dict:
    """Add a value to the outline and return the container for its children."""
    if exceeds_max_depth and token == "[" and isinstance(parent, list):
        return parent
    value = 0 if kind == "number" else json.loads(token + _CLOSING.get(token, ""))
    if isinstance(parent, list):
        parent.append(value)
    else:
        parent[key] = value
    return {} if exceeds_max_depth else value


def _decode_string(token: str) -> str:
    """Decode a JSON string token, replacing unpaired surrogates with `?` as Spark does."""
    return json.loads(token).encode(errors="replace").decode()
