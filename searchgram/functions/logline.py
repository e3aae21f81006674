"""Expressions over one access-log line.

A collected event carries its log line as raw bytes. The line is read as
UTF-8; bytes that are not valid UTF-8 make the line null, so such events
never match a search or yield a time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 (controls and space): what Java's String.trim()
# removes at both ends of a line.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Web-server time inside the first bracketed field, e.g.
# [02/Mar/2026:07:45:29 +0800]; English month abbreviations, numeric offset.
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"


def decode_body(body: Column) -> Column:
    """The body as a UTF-8 string, or null when its bytes are not valid UTF-8."""
    return F.try_validate_utf8(body.cast("string"))


def strip_controls(line: Column) -> Column:
    """Remove characters up to U+0020 at both ends (tabs, CR, LF, NUL, ...)."""
    return F.btrim(line, F.lit(CONTROL_AND_SPACE))


def log_time_of(line: Column) -> Column:
    """The instant of the line's first bracketed field; null if absent or bad."""
    field = F.regexp_extract(line, r"\[([^\]]*)\]", 1)
    return F.try_to_timestamp(field, F.lit(LOG_TIME_PATTERN))


def client_of(line: Column) -> Column:
    """Text before the line's first space; null when the line has no space."""
    return F.when(F.instr(line, " ") > 0, F.substring_index(line, " ", 1))


def status_of(line: Column) -> Column:
    """HTTP status: the three digits at the first `" NNN ` in the line."""
    digits = F.regexp_extract(line, r'" ([0-9]{3}) ', 1)
    return F.when(digits != "", digits.cast("int"))
