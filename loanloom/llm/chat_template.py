"""Declarative chat templates that define turn markers and the allowed role transitions."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPE = "\\"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class Role:
    """A role's turn markers, allowed next roles and loss mask settings."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A state machine over roles, together with the text that each transition emits.

    The state is the role of the previous turn. A conversation must start with a role in ``first``,
    follow ``Role.followed_by``, and end with a role in ``last``. A role that is not in ``roles``
    is rendered by name, with the three ``other`` markers placed before the name, between the name
    and the text, and after the text.

    ``controls`` are the model's control strings, and every marker starts with one. Within a text
    they are escaped with a backslash after their first character, and existing backslashes are
    doubled. This prevents text from injecting a turn and keeps the escaping reversible.
    """

    roles: Mapping[str, Role]
    first: tuple[str, ...]
    last: tuple[str, ...]
    controls: tuple[str, ...]
    other: tuple[str, str, str]
    begin: str = ""

    def __post_init__(self) -> None:
        next_roles = (name for role in self.roles.values() for name in role.followed_by)
        if unknown := {*self.first, *self.last, *next_roles} - set(self.roles):
            raise ValueError(
                f"the template does not define the roles {sorted(unknown)}"
            )
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        openings = sorted(
            [self.other[0], *(role.opening for role in self.roles.values())]
        )
        if any(
            current.startswith(previous)
            for previous, current in zip(openings, openings[1:])
        ):
            raise ValueError("no opening marker may begin with another")

        prefixes = tuple(
            control[:k] for control in self.controls for k in range(1, len(control))
        )
        suffixes = tuple(
            control[k:] for control in self.controls for k in range(1, len(control))
        )
        for marker in (
            *openings,
            *self.other,
            *(role.closing for role in self.roles.values()),
        ):
            if not marker.startswith(self.controls):
                raise ValueError(
                    f"the marker {marker!r} does not begin with a control string"
                )
            if marker.startswith(suffixes) or marker.endswith(prefixes):
                raise ValueError(
                    f"{marker!r} could form a control string with the text beside it"
                )

    def escape(self, text: Column) -> Column:
        """Escape all backslashes and control strings in ``text``."""
        first_chars = re.escape("".join(control[0] for control in self.controls))
        control_pattern = "|".join(map(re.escape, self.controls))
        backslash_escaped = F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE))
        return F.regexp_replace(
            backslash_escaped, f"(?s)(?=[{first_chars}])(?={control_pattern}).", r"$0\\"
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape``."""
        return _ESCAPED.sub(r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a formatted conversation or conversation part."""
        pos = len(self.begin) if formatted.startswith(self.begin) else 0

        def read_until(marker: str) -> str:
            nonlocal pos
            start, end = pos, formatted.index(marker, pos)
            pos = end + len(marker)
            return self.unescape(formatted[start:end])

        while pos < len(formatted):
            opening = next(
                (o for o in self._names if formatted.startswith(o, pos)), None
            )
            if opening is None:
                raise ValueError(f"no turn begins at character {pos}")
            pos += len(opening)
            if (name := self._names[opening]) is None:
                yield read_until(self.other[1]), read_until(self.other[2])
            else:
                yield name, read_until(self.roles[name].closing)

    @cached_property
    def _names(self) -> dict[str, str | None]:
        return {role.opening: name for name, role in self.roles.items()} | {
            self.other[0]: None
        }


INSTRUCT = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", followed_by=("user",)),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",)),
        "assistant": Role("[REPLY]", "</s>", followed_by=("user", "tool"), loss=True),
        "tool": Role("[TOOL]", "[/TOOL]", followed_by=("assistant", "tool")),
    },
    first=("system", "user"),
    last=("assistant",),
    controls=(
        *("<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "[REPLY]"),
        *("[TOOL]", "[/TOOL]", "[ROLE]", "[TEXT]", "[/TEXT]"),
    ),
    other=("[ROLE]", "[TEXT]", "[/TEXT]"),
    begin="<s>",
)
