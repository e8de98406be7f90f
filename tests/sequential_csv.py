"""Sequential CSV parser used as a reference implementation for the parallel reader."""

import re

from loanloom.sources.csv_files import NULL_TOKENS

_FIELD_PATTERN = re.compile(r' *+(?:"((?:[^"]|"")*+)"|([^,"\r\n]*+))(,|\r\n|\r|\n|\Z)')
_LINE_PATTERN = re.compile(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+")


def parse_csv_sequentially(text: str, n_columns: int) -> list[tuple]:
    """Return each record's starting line number, line count, rejected flag and string fields."""
    lines = list(_LINE_PATTERN.finditer(text))
    records = []
    line_index = 1
    while line_index < len(lines):
        start, line_count = lines[line_index].start(), 1
        if lines[line_index][0].strip(" \r\n"):
            fields, stop = _fields(text, start)
            line_count = len(_LINE_PATTERN.findall(text[start:stop])) or 1
            rejected = not 0 < len(fields) <= n_columns
            values = (
                [] if rejected else [None if f in NULL_TOKENS else f for f in fields]
            )
            records.append(
                (
                    line_index + 1,
                    line_count,
                    rejected,
                    *values,
                    *[None] * (n_columns - len(values)),
                )
            )
        line_index += line_count
    return records


def _fields(text: str, start: int) -> tuple[list[str], int]:
    fields, pos = [], start
    while match := _FIELD_PATTERN.match(text, pos):
        fields.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        pos = match.end()
        if match[3] != ",":
            return fields, pos
    return [], start
