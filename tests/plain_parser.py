"""Pure-Python reference parser used to verify the Spark parsing expressions."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

_TOKEN = re.compile(
    r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|/\*.*?\*/|//[^\r\n]*|[-+.\w]+|[ \t\r\n]+|.""",
    re.DOTALL,
)


def parse_review(payload: str | None) -> tuple[str | None, int | None, str | None]:
    """Parse a review payload and return (url, score, rejection reason)."""
    text = (payload or "").strip(" \t\r\n")
    if not text:
        return None, None, "empty"
    try:
        record = json.loads(
            _normalize_json(text),
            parse_int=str,
            parse_float=str,
            parse_constant=int,
            strict=False,
        )
    except ValueError:
        return None, None, "malformed"
    if not isinstance(record, dict) or _TOKEN.findall(text)[-1] != "}":
        return None, None, "malformed"

    url = record.get("url")
    score = record.get("page_score")
    if isinstance(url, bool):
        url = json.dumps(url)
    if not isinstance(url, str):
        return None, None, "bad_url"
    if score is None:
        return None, None, "missing_score"
    try:
        number = Decimal(score if isinstance(score, str) else "no number")
        if -(2**31) <= number < 2**31 and number == int(number):
            return url, int(number), None
    except InvalidOperation:
        pass
    return None, None, "bad_score"


def _normalize_json(text: str) -> str:
    tokens = [
        token
        for token in _TOKEN.findall(text)
        if not re.match(r"[ \t\r\n]|/[*/]", token)
    ]
    for i, token in enumerate(tokens):
        if len(token) > 1 and token[0] in "\"'":
            replacements = {"\\'": "'", '"': '\\"'}
            body = re.sub(
                r'\\.|"',
                lambda match: replacements.get(match[0], match[0]),
                token[1:-1],
            )
            tokens[i] = f'"{body}"'
        elif token == '"':
            raise ValueError("a string does not end")
        elif tokens[i + 1 : i + 2] == [":"] and re.fullmatch(r"[-+\w]+", token):
            tokens[i] = f'"{token}"'
    return " ".join(tokens)
