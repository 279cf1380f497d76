"""A chat template grammar, with a parser and a renderer that validates its output by round trip.

    transcript = turn*
    turn       = opening role separator content closing newline

Role and content cannot contain an unescaped marker, and a role cannot contain an unescaped
separator. A backslash escapes another backslash or the last character of a marker or the separator.
Any other backslash is literal. Escaping therefore splits a marker, so a tokenizer cannot mistake it
for a real one either. Text without conflicts is left unchanged.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    content: str


class ParsedTurn(NamedTuple):
    """A turn and the offsets of its escaped content in the transcript."""

    turn: Turn
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Return the rendered transcript and its parsed turns, verified to equal ``turns``."""
        transcript = "".join(self._write(*turn) for turn in turns)
        parsed = self._parse_as(transcript, turns)
        if parsed is None:
            transcript = "".join(map(self._write_until_identical, turns))
            parsed = self._parse_as(transcript, turns)
        if parsed is None:
            raise ValueError(f"{self} is ambiguous")
        return transcript, parsed

    def parse(self, transcript: str) -> list[ParsedTurn]:
        """Parse a transcript in one left-to-right pass. Raise ValueError if it is malformed."""
        parsed, position = [], 0
        while position < len(transcript):
            match = self._turn.match(transcript, position)
            if not match:
                raise ValueError(f"no well-formed turn at position {position}")
            parsed.append(
                ParsedTurn(Turn(*map(self.unescape, match.groups())), *match.span(2))
            )
            position = match.end()
        return parsed

    def unescape(self, escaped: str) -> str:
        return re.sub(rf"\\({self._escapable})", r"\1", escaped)

    def _write(self, role: str, content: str) -> str:
        return f"{self.opening}{role}{self.separator}{content}{self.closing}\n"

    def _parse_as(
        self, transcript: str, expected_turns: Sequence[Turn]
    ) -> list[ParsedTurn] | None:
        try:
            parsed = self.parse(transcript)
        except ValueError:
            return None
        return (
            parsed if [item.turn for item in parsed] == list(expected_turns) else None
        )

    def _write_until_identical(self, turn: Turn) -> str:
        """Render a turn with progressively more escaping until it round-trips.

        Tries no escaping, then markers, then markers and backslashes, then all escapable characters.
        """
        markers = (self.opening, self.closing)
        for patterns in zip(
            self._conflicts(*markers, self.separator), self._conflicts(*markers)
        ):
            rendered = self._write(*map(re.sub, patterns, [r"\\\g<0>"] * 2, turn))
            if self._parse_as(rendered, [turn]):
                break
        return rendered

    def _conflicts(self, *markers: str) -> list[str]:
        marker_ends = "|".join(
            f"{re.escape(marker[-1])}(?<={re.escape(marker)})" for marker in markers
        )
        return ["(?!)", marker_ends, rf"{marker_ends}|\\", self._escapable]

    @cached_property
    def _escapable(self) -> str:
        return rf"[\\{re.escape(self.opening[-1] + self.separator[-1] + self.closing[-1])}]"

    @cached_property
    def _turn(self) -> re.Pattern:
        def build_field_pattern(*markers: str) -> str:
            plain = rf"[^\\{re.escape(''.join(marker[0] for marker in markers))}]++"
            return rf"((?:{plain}|\\{self._escapable}|(?!{'|'.join(map(re.escape, markers))}).)*+)"

        opening, separator, closing = map(
            re.escape, (self.opening, self.separator, self.closing)
        )
        role = build_field_pattern(self.opening, self.closing, self.separator)
        content = build_field_pattern(self.opening, self.closing)
        return re.compile(f"{opening}{role}{separator}{content}{closing}\n", re.DOTALL)


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")
