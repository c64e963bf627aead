"""CSV dialects and the shared grammar used to extract, validate and tokenize records."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import sql_text

_BYTE_ORDER_MARK = "\ufeff"
_NON_BLANK_PATTERN = r"[^\x00-\x20]"


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect; the default is RFC 4180 with a header and one record per line.

    A field is quoted only if it starts with a quote, and must then end with the closing quote.
    Records may end with any mix of LF, CRLF and CR. Blank lines are skipped.

    Attributes:
        quote: the quote character; an empty string disables quoting and treats quotes as literals.
        escape: the character that escapes a quote inside a quoted field; defaults to ``quote``.
        multiline: whether quoted fields may contain line breaks. Such files are not splittable, so
            each must fit in one task's memory. If false, a line break makes the record malformed.
        strict: whether a value that cannot be cast fails the job instead of becoming null.
    """

    header: bool = True
    separator: str = ","
    quote: str = '"'
    escape: str | None = None
    multiline: bool = False
    strict: bool = False

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or len(self.quote) > 1
            or len(self.escape or "") > 1
        ):
            raise InvalidRequest(
                "a separator, a quote and an escape are one character each"
            )
        if self.separator in (self.quote, "\r", "\n"):
            raise InvalidRequest(f"{self.separator!r} cannot separate fields")

    def options(self) -> dict[str, str]:
        """Return the options for Spark's CSV reader."""
        escape = self.escape or self.quote or "\0"
        return {
            "header": str(self.header).lower(),
            "sep": self.separator,
            "quote": self.quote,
            "escape": escape,
            # This defaults to NUL, which would strip NUL characters from quoted fields.
            "charToEscapeQuoteEscaping": escape,
            "multiLine": str(self.multiline).lower(),
            "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    def write_options(self) -> dict[str, str]:
        """Return Spark CSV writer options, overriding its double-quote default for empty values."""
        return self.options() | {"emptyValue": self.quote * 2}

    def standardised(self) -> CsvFormat:
        """Return the standard CSV format that can represent the same values."""
        return CsvFormat(multiline=self.multiline)

    def records_sql(self, content: str) -> str:
        """Return SQL that splits a file into records. An unclosed quote affects only its line."""
        record_or_line_pattern = (
            rf"(?=[^\r\n])(?:{self._record()}(?![^\r\n])|[^\r\n]++)"
        )
        without_bom = f"trim(LEADING {sql_text(_BYTE_ORDER_MARK)} FROM {content})"
        matches = (
            f"regexp_extract_all({without_bom}, {sql_text(record_or_line_pattern)}, 0)"
        )
        return (
            f"filter({matches}, record -> record RLIKE {sql_text(_NON_BLANK_PATTERN)})"
        )

    def fields_sql(self, record: str) -> str:
        """Return SQL that splits a record into raw fields, or null if its quoting is invalid."""
        separator = re.escape(self.separator)
        split_sql = f"split({record}, {sql_text(separator)})"
        if not self.quote:
            return split_sql
        prefixed_record = f"concat({sql_text(self.separator)}, {record})"
        field_pattern = sql_text(f"{separator}({self._field()})")
        record_pattern = sql_text(rf"\A{self._record()}\z")
        return (
            f"CASE WHEN NOT contains({record}, {sql_text(self.quote)}) THEN {split_sql} "
            f"WHEN {record} RLIKE {record_pattern} THEN regexp_extract_all({prefixed_record}, {field_pattern}, 1) END"
        )

    def value_sql(self, field: str) -> str:
        """Return SQL that unquotes and unescapes a raw field, or null if it is empty."""
        if not self.quote:
            return f"CASE WHEN {field} != '' THEN {field} END"
        unquoted = f"substr({field}, 2, length({field}) - 2)"
        unescaped = (
            f"regexp_replace({unquoted}, {sql_text(self._escaped())}, {sql_text('$1')})"
        )
        return (
            f"CASE WHEN {field} IN ('', {sql_text(self.quote * 2)}) THEN NULL "
            f"WHEN startswith({field}, {sql_text(self.quote)}) THEN {unescaped} ELSE {field} END"
        )

    def column_names(self, header: str) -> list[str]:
        """Parse a header into column names, suffixing empty or duplicate ones with their index."""
        if not re.fullmatch(self._record(), header):
            raise InvalidRequest("a header line has broken quoting")
        field_pattern = f"{re.escape(self.separator)}({self._field()})"
        names = [
            (
                re.sub(self._escaped(), r"\1", field[1:-1])
                if field and field[0] == self.quote
                else field
            )
            for field in re.findall(field_pattern, self.separator + header)
        ]
        name_counts = Counter(name.lower() for name in names)
        return [
            (
                name
                if name and name_counts[name.lower()] == 1
                else f"{name or '_c'}{position}"
            )
            for position, name in enumerate(names)
        ]

    def _record(self) -> str:
        return f"{self._field()}(?:{re.escape(self.separator)}{self._field()})*+"

    def _field(self) -> str:
        unquoted_pattern = rf"[^{re.escape(self.separator)}\r\n]*+"
        if not self.quote:
            return unquoted_pattern
        quote = re.escape(self.quote)
        escape = re.escape(self.escape or self.quote)
        quoted_content_pattern = (
            f"[^{quote}{escape}]++|{escape}[{quote}{escape}]|[^{quote}]"
        )
        return f"(?:{quote}(?:{quoted_content_pattern})*+{quote}|(?!{quote}){unquoted_pattern})"

    def _escaped(self) -> str:
        quote = re.escape(self.quote)
        escape = re.escape(self.escape or self.quote)
        return f"{escape}([{quote}{escape}])"


STANDARD_CSV = CsvFormat()
# Use for values that may contain line breaks, i.e. from any source but a line-delimited file.
MULTILINE_CSV = CsvFormat(multiline=True)
