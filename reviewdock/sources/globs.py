"""Match files against a path or glob, and identify those that Spark's file listing would skip.

A glob must match a file's full path. `*` and `?` match within a path segment, `**` matches across
segments, and all match a leading `_` or dot; `[a-z]`, `{a,b}` and backslash escapes work as in
Hadoop. A path without wildcards matches a file, or everything under a folder except writers'
metadata and temporary files.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

_TOKEN = re.compile(r"\\.|\*\*|\[[^\]]*\]|.", re.DOTALL)
_WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]", "{": "(?:"}

# Metadata and temporary files or folders created by Hadoop, Spark and this library.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc|.*\._COPYING_"
    r"|_journal|_retired|_expired|_staged-.*|\..*\.draft"
)


@dataclass(frozen=True)
class FileGlob:
    """A fully qualified glob `pattern`. Paths passed to its methods must be fully qualified too."""

    pattern: str

    @cached_property
    def has_wildcards(self) -> bool:
        return any(map(_is_wildcard, self._tokens))

    @cached_property
    def is_deep(self) -> bool:
        """Whether the pattern is recursive, so files below `roots` can also match."""
        return "**" in self._tokens or not self.has_wildcards

    @cached_property
    def roots(self) -> str:
        """A Hadoop glob for the files and folders that cover all possible matches."""
        if "**" not in self._tokens:
            return self.pattern
        prefix = "".join(self._tokens[: self._tokens.index("**")])
        return prefix.removesuffix("/") if prefix.endswith("/") else f"{prefix}*"

    @cached_property
    def base(self) -> str:
        """The unescaped path up to the first segment that contains a wildcard."""
        masked_path = "".join(
            "\0" if _is_wildcard(token) else token[-1] for token in self._tokens
        )
        return re.sub(r"(?s)/[^/]*\0.*", "", masked_path)

    @cached_property
    def regex(self) -> str:
        """The equivalent regular expression, valid in both Python and Java."""
        parts, open_braces = [], 0
        for token in self._tokens:
            if token in _WILDCARDS:
                parts.append(_WILDCARDS[token])
                open_braces += token == "{"
            elif open_braces and token in ",}":
                parts.append("|" if token == "," else ")")
                open_braces -= token == "}"
            elif _is_wildcard(token):
                parts.append("(?!/)" + token.replace("[!", "[^", 1))
            else:
                parts.append(re.escape(token[-1]))
        return f"(?s)^{''.join(parts)}{'' if self.has_wildcards else '(?:/.*)?'}(?!.)"

    def matches(self, path: str) -> bool:
        if not self.has_wildcards and self.is_bookkeeping(path):
            return False
        return re.match(self.regex, path) is not None

    def is_bookkeeping(self, path: str) -> bool:
        return any(
            map(_METADATA_FILE_PATTERN.fullmatch, path[len(self.base) :].split("/"))
        )

    def is_in_hidden_folder(self, path: str) -> bool:
        """Return whether the file is in a folder that Spark skips when listing `roots`."""
        folders = path.split("/")[self.roots.count("/") + 1 : -1]
        exempt_prefixes = ("_metadata", "_common_metadata")
        return any(
            has_hidden_name(name) and not name.startswith(exempt_prefixes)
            for name in folders
        )

    @cached_property
    def _tokens(self) -> list[str]:
        return _TOKEN.findall(self.pattern)


def has_hidden_name(path: str) -> bool:
    """Return whether Spark's readers skip this file even when given its exact path."""
    name = path.rpartition("/")[2]
    return (
        (name[0] == "_" and "=" not in name)
        or name[0] == "."
        or name.endswith("._COPYING_")
    )


def _is_wildcard(token: str) -> bool:
    return token in _WILDCARDS or (token[0] == "[" and len(token) > 1)
