"""Log text parsing: line splitting, tokenization, severity classification and message patterns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

# Characters treated as line terminators in container output.
LINE_BREAKS = "\n\r\x0b\x0c\x1c\x1d\x1e\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
TRACEBACK_HEADER = "Traceback (most recent call last):"
WILDCARD = "<*>"

_LINE = "[^" + "".join(f"\\u{ord(char):04x}" for char in LINE_BREAKS) + "]+"
_SPACE = r"\s\p{Z}\x{FEFF}"

# Patterns that classify a line as an error or a warning. The first match takes precedence.
SEVERITY_RULES = (
    (r"(?i)\[(ERROR|CRITICAL|FATAL)\]", "error"),
    (r"(?i)\[(WARN|WARNING)\]", "warn"),
    (r"^Traceback \(most recent call last\):", "error"),
    (r"^[A-Z]\w*(Error|Exception):", "error"),
    (r"^[A-Z]\w*Warning:", "warn"),
    (rf"^[{_SPACE}]*(ERROR|CRITICAL|FATAL)[{_SPACE}:]", "error"),
    (rf"^[{_SPACE}]*(WARN|WARNING)[{_SPACE}:]", "warn"),
)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def non_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def command_line(command: Column | str) -> Column:
    """Join a command array with spaces, returning '' if it is null or empty."""
    return concat_ws(" ", command)


def byte_count(text: Column | str) -> Column:
    """Return the length of the text in UTF-8 bytes."""
    return octet_length(text).cast("long")


def split_lines(text: Column | str) -> Column:
    """Split text into non-empty lines."""
    return regexp_extract_all(text, lit(_LINE), 0)


def is_line_break(char: Column) -> Column:
    """Check whether a single character is a line terminator."""
    return char.isin(*LINE_BREAKS)


def severity(line: Column) -> Column:
    """Classify a line as 'error', 'warn' or null by its text alone, since many programs log everything to stderr."""
    return coalesce(
        *(when(line.rlike(pattern), level) for pattern, level in SEVERITY_RULES)
    )


def token_text(line: Column | str) -> Column:
    """Normalize a line to lowercase alphanumeric tokens separated by single spaces."""
    return lower(array_join(regexp_extract_all(line, lit(r"[\p{L}\p{N}]+"), 0), " "))


def tokens(line: Column | str) -> Column:
    """Tokenize a line into search terms, preserving their order."""
    return array_remove(split(token_text(line), " "), "")


def alphabetic_tokens(line: Column | str) -> Column:
    """Extract the purely alphabetic tokens of a line, dropping numbers and ids."""
    return regexp_extract_all(lower(line), lit(r"(?<![\p{L}\p{N}])\p{L}++(?!\p{N})"), 0)


def words(line: Column | str) -> Column:
    """Split a line into words on spaces and tabs."""
    return regexp_extract_all(line, lit(r"[^ \t]+"), 0)


def message_pattern(line: Column | str) -> Column:
    """Build a log template by replacing each word that contains a digit or a slash with a wildcard."""
    variable_word = r"(?<![^ \t])[^ \t0-9/]*+[0-9/][^ \t]*+"
    return array_join(words(regexp_replace(line, variable_word, WILDCARD)), " ")
