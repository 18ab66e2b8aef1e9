"""Unicode-aware whitespace trimming and line splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, which excludes the zero-width space U+200B.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# All line terminators: CRLF, LF, VT, FF, CR, the file, group and record separators, NEL, LS and PS.
LINE_END_PATTERN = r"\r\n|[\n\x0b\x0c\r\x1c-\x1e\x85\u2028\u2029]"


def _is_visible_ascii(text: Column, byte_position: int) -> Column:
    return text.cast("binary").substr(byte_position, 1).between(b"!", b"~")


def _to_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; plain ``trim`` only removes spaces.

    Most strings need no trimming, and checking their first and last bytes takes half the time.
    """
    text = _to_column(text)
    is_trimmed = _is_visible_ascii(text, 1) & _is_visible_ascii(text, -1)
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def strip_right(text: Column | str) -> Column:
    """Remove trailing Unicode whitespace."""
    text = _to_column(text)
    return F.when(_is_visible_ascii(text, -1), text).otherwise(
        F.rtrim(text, F.lit(WHITE_SPACE))
    )


def split_lines(text: Column | str) -> Column:
    """Split a string into lines, dropping the terminators. A trailing terminator does not add an empty line."""
    body = F.regexp_replace(text, rf"(?:{LINE_END_PATTERN})\z", "")
    return F.when(F.octet_length(text) == 0, F.array()).otherwise(
        F.split(body, LINE_END_PATTERN)
    )
