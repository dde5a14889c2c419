"""Chat templates: the markers that delimit each turn, and escaping that prevents marker injection."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc

_ESCAPE_CHAR = "\\"
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    """A template that formats each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    ``controls`` are the strings that a tokenizer treats as special tokens, and each marker must begin with one. In
    roles and texts, backslashes are doubled and control strings are escaped with a backslash after their first
    character. That character must not appear later in any control string, so none can form across a text boundary.
    """

    def __init__(
        self, turn_start: str, role_end: str, turn_end: str, controls: Sequence[str]
    ):
        self.markers = (turn_start, role_end, turn_end)
        self.controls = tuple(controls)
        first_chars = {control[:1] for control in controls}
        if any(
            len(control) < 2
            or _ESCAPE_CHAR in control
            or first_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "Control strings need two characters or more, no backslash and no inner opener."
            )
        if not all(marker.startswith(self.controls) for marker in self.markers):
            raise ValueError("Every marker must begin with a control string.")
        self._turn = re.compile("(.*?)".join(map(re.escape, self.markers)), re.DOTALL)

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape all backslashes and control strings in the texts."""
        texts = pc.replace_substring(texts, _ESCAPE_CHAR, 2 * _ESCAPE_CHAR)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + _ESCAPE_CHAR + control[1:]
            )
        return texts

    @staticmethod
    def unescape(text: str) -> str:
        """Undo :meth:`escape`."""
        return _ESCAPE_SEQUENCE_PATTERN.sub(r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn."""
        pos = 0
        while pos < len(formatted):
            if not (turn_match := self._turn.match(formatted, pos)):
                raise ValueError(f"No turn starts at character {pos}.")
            yield self.unescape(turn_match[1]), self.unescape(turn_match[2])
            pos = turn_match.end()


BRACKET_TEMPLATE = ChatTemplate(
    "<s>[INST]", "[/INST]", "</s>", ["<s>", "</s>", "[INST]", "[/INST]"]
)
HEADER_TEMPLATE = ChatTemplate(
    "<|start_header_id|>",
    "<|end_header_id|>\n\n",
    "<|eot_id|>",
    [
        "<|begin_of_text|>",
        "<|end_of_text|>",
        "<|start_header_id|>",
        "<|end_header_id|>",
        "<|eot_id|>",
    ],
)
