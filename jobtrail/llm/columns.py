"""Column expressions and column-renaming helpers shared by the operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    translate,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"

# Composite document key: rows with the same id are the same document only if their texts also match.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Extract all matches of `pattern`, by default the tokens separated by ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def document_key_columns(doc_id: Column, text: Column) -> list[Column]:
    """Build the `DOCUMENT_KEY` columns from a document's id and text."""
    return [doc_id.alias("doc_id"), xxhash64(or_empty(text)).alias("text_hash")]


class PassthroughColumns:
    """Aliases a DataFrame's columns by position so that an operator can add columns without name collisions."""

    def __init__(self, rows: DataFrame):
        self._names = rows.columns
        self.seats = [f"_passenger{index}" for index in range(len(rows.columns))]
        self.rows = rows.toDF(*self.seats)

    def seat(self, name: str) -> str:
        """Return the positional alias of the input column `name`."""
        return self.seats[self._names.index(name)]

    def seats_except(self, *names: str) -> dict[str, str]:
        """Map positional aliases to original column names, excluding `names` (case-insensitive)."""
        excluded = {name.lower() for name in names}
        return {
            alias: name
            for alias, name in zip(self.seats, self._names)
            if name.lower() not in excluded
        }

    def __getitem__(self, name: str) -> Column:
        return col(self.seat(name))

    def restore(self, rows: DataFrame) -> DataFrame:
        """Select only the input columns and restore their original names."""
        return rows.select(*self.seats).toDF(*self._names)
