"""Mask quoted and bracketed SQL so that regular expressions match one nesting level at a time."""

from __future__ import annotations

import re

from gridspark.errors import CellError

PLACEHOLDER = r"§\d+"
IDENTIFIER = rf"(?:[^\W\d]\w*|`{PLACEHOLDER}`)"
QUALIFIED_IDENTIFIER = rf"{IDENTIFIER}(?:\.{IDENTIFIER})*"

_CLOSING_BRACKETS = {"(": ")", "[": "]", "{": "}"}
_TOKEN_PATTERN = re.compile(
    r"""(?P<comment>--[^\n]*|/\*(?!\+).*?\*/)
      | (?P<quoted>'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.)*"|`(?:[^`]|``)*`)
      | [^-/'"`()\[\]{}]+ | .""",
    re.VERBOSE | re.DOTALL,
)


class Fragments:
    """Masks `f(a, 'x') + 1` as `f(§1) + 1` and stores the text behind each placeholder."""

    def __init__(self):
        self._hidden: dict[str, str] = {}
        self._quoted: set[str] = set()

    def __getitem__(self, placeholder: str) -> str:
        return self._hidden[placeholder]

    def __setitem__(self, placeholder: str, text: str) -> None:
        self._hidden[placeholder] = self.fold(text)

    def fold(self, sql: str) -> str:
        """Strip comments and mask quoted and bracketed text, preserving existing placeholders."""
        stack = [[""]]
        for match in _TOKEN_PATTERN.finditer(sql):
            token = " " if match["comment"] else match[0]
            if token in _CLOSING_BRACKETS:
                stack.append([token])
            elif token in _CLOSING_BRACKETS.values():
                open_bracket, *inner_tokens = stack.pop()
                if _CLOSING_BRACKETS.get(open_bracket) != token:
                    raise CellError(f"The SQL has an unmatched '{token}'")
                stack[-1].append(
                    open_bracket + self._hide("".join(inner_tokens)) + token
                )
            elif match["quoted"]:
                self._quoted.add(placeholder := self._hide(token[1:-1]))
                stack[-1].append(token[0] + placeholder + token[0])
            else:
                stack[-1].append(token)
        if len(stack) > 1:
            raise CellError(f"The SQL has an unmatched '{stack[-1][0]}'")
        return "".join(stack[0])

    def unfold(self, text: str) -> str:
        """Recursively expand all placeholders in `text`."""
        return re.sub(PLACEHOLDER, lambda match: self._reveal(match[0]), text)

    def name(self, text: str) -> str:
        """Expand an identifier and remove any backtick quoting."""
        expanded = self.unfold(text).strip()
        return (
            expanded[1:-1].replace("``", "`") if expanded.startswith("`") else expanded
        )

    def string(self, text: str) -> str:
        """Return a string literal's unescaped value, or the expanded text if it is not a literal."""
        expanded = self.unfold(text).strip()
        if not expanded.startswith(("'", '"')):
            return expanded
        return re.sub(r"\\([\\'\"])|'(')", r"\1\2", expanded[1:-1])

    def _hide(self, text: str) -> str:
        if text in self._hidden:
            return text
        self._hidden[placeholder := f"§{len(self._hidden):06d}"] = text
        return placeholder

    def _reveal(self, placeholder: str) -> str:
        return (
            self[placeholder]
            if placeholder in self._quoted
            else self.unfold(self[placeholder])
        )


def split_list(text: str) -> list[str]:
    """Split a comma-separated list already masked by `Fragments.fold` into its non-empty items."""
    return [item.strip() for item in text.split(",") if item.strip()]


def string_literal(value: str) -> str:
    return "'" + re.sub(r"[\\']", r"\\\g<0>", value) + "'"
