"""How delimited text is read, so that every text field comes back as it was written."""

from __future__ import annotations

# Doubled quotes inside quoted fields, outer spaces kept. An empty field is NULL and a quoted
# empty one is empty text: Spark tells them apart only if its mark for NULL isn't empty itself.
READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "\0",
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
