"""Parse dates in common written formats and render other dates in the same format."""

from __future__ import annotations

import datetime as dt
import re
from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass

# Month names by language.
_ENGLISH_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
).split()
_FRENCH_MONTHS = (
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
).split()
_SPANISH_MONTHS = (
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()
_ENGLISH_MONTH_ABBREVIATIONS = [name[:3] for name in _ENGLISH_MONTHS]
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}


def _compile_date_format(
    template: str, months: Sequence[str] = ()
) -> tuple[re.Pattern, Sequence[str]]:
    field_patterns = {
        "year": r"\d{4}",
        "month": "|".join(months) or r"\d\d?",
        "day": r"\d\d?",
        "ending": "st|nd|rd|th",
    }
    groups = {
        name: f"(?P<{name}>{pattern})" for name, pattern in field_patterns.items()
    }
    return re.compile(template.format(**groups), re.ASCII), months


# In priority order: the first format that yields a valid date is used.
_DATE_FORMATS = (
    *(
        _compile_date_format(sep.join(["{year}", "{month}", "{day}"]))
        for sep in ("-", "/")
    ),
    _compile_date_format(r"{day}\.{month}\.{year}"),
    _compile_date_format("{month}/{day}/{year}"),
    _compile_date_format("{day}/{month}/{year}"),
    _compile_date_format("{day}-{month}-{year}"),
    _compile_date_format("{month}-{day}-{year}"),
    *(
        _compile_date_format("{month} {day}{ending}?,? {year}", names)
        for names in (_ENGLISH_MONTHS, _ENGLISH_MONTH_ABBREVIATIONS)
    ),
    _compile_date_format(
        r"{month}\. {day}{ending}?,? {year}", _ENGLISH_MONTH_ABBREVIATIONS
    ),
    _compile_date_format("{day}{ending}? (?:of )?{month},? {year}", _ENGLISH_MONTHS),
    _compile_date_format(
        r"{day}{ending}?[ -]{month}\.?[ -]{year}", _ENGLISH_MONTH_ABBREVIATIONS
    ),
    _compile_date_format(r"{day}\. {month} {year}", _GERMAN_MONTHS),
    _compile_date_format("{day} {month} {year}", _FRENCH_MONTHS),
    _compile_date_format("{day} de {month} de {year}", _SPANISH_MONTHS),
)

# Regex that matches any supported date format, without capturing groups.
DATE_PATTERN = "|".join(
    re.sub(r"\?P<\w+>", "?:", pattern.pattern) for pattern, _ in _DATE_FORMATS
)


@dataclass(frozen=True)
class ParsedDate:
    """A parsed date and the regex match for its source text."""

    date: dt.date
    parts: re.Match
    months: Sequence[str]

    def spell(self, new_date: dt.date) -> str:
        """Format ``new_date`` with the original field order, language, punctuation and padding."""
        match, text = self.parts, self.parts.string
        month_name = self.months[new_date.month - 1] if self.months else None
        replacements = {
            "year": f"{new_date.year:04d}",
            "month": month_name or str(new_date.month).zfill(len(match["month"])),
            "day": str(new_date.day).zfill(len(match["day"])),
            "ending": _ORDINAL_SUFFIXES.get(new_date.day, "th"),
        }
        matched_groups = [name for name, value in match.groupdict().items() if value]
        for name in sorted(matched_groups, key=match.start, reverse=True):
            text = (
                text[: match.start(name)] + replacements[name] + text[match.end(name) :]
            )
        return text


def parse_date(text: str) -> ParsedDate | None:
    """Parse the entire string as a date, or return None if no format yields a valid date."""
    for pattern, months in _DATE_FORMATS:
        if match := pattern.fullmatch(text):
            month = months.index(match["month"]) + 1 if months else int(match["month"])
            try:
                date = dt.date(int(match["year"]), month, int(match["day"]))
            except ValueError:
                continue
            return ParsedDate(date, match, months)
    return None


def date_shape(date: dt.date) -> tuple[bool, int]:
    """Return a key shared by dates with the same digit counts and parse order in every format.

    The key encodes whether the month and day have two digits and whether the day could be a month.
    """
    return date.month > 9, bisect((10, 13), date.day)
