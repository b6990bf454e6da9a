"""Text cleaning and parsing for journal lines and manually maintained lookup tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from edpulse.functions.columns import ColumnLike, any_of, column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The journal's escape sequences and their replacements, in decoding order.
ESCAPES = {"/nl/": "\\n", "@047@": "/", "@059@": ";", "@092@": "\\"}

PATIENT_NUMBER_WIDTH = 9


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def decode(text: ColumnLike) -> Column:
    """Collapse each run of Unicode whitespace to one space, then decode escape sequences. Does not trim."""
    text = column(text)
    decoded = F.regexp_replace(text, r"(?U)\s+", " ")
    for escape, replacement in ESCAPES.items():
        decoded = F.replace(decoded, F.lit(escape), F.lit(replacement))
    # Nearly all lines are single-spaced printable ASCII without escapes; checking is far cheaper than rewriting.
    may_need_decoding = any_of(
        F.contains(text, F.lit(marker)) for marker in ("  ", "/nl/", "@0")
    )
    return F.when(may_need_decoding | ~text.rlike(r"\A[ -~]*\z"), decoded).otherwise(
        text
    )


def pad_patient_number(number: ColumnLike) -> Column:
    """Left-pad with zeros to nine characters. Longer numbers are never truncated."""
    number = column(number)
    return F.lpad(
        number, F.greatest(F.length(number), F.lit(PATIENT_NUMBER_WIDTH)), F.lit("0")
    )


def extract_patient_number(visit_key: ColumnLike) -> Column:
    """Extract the patient number from a ``<patient>-<visit>`` key without normalising it."""
    return F.substring_index(visit_key, "-", 1)


def visit_number(visit_key: ColumnLike) -> Column:
    """Extract the visit number from a ``<patient>-<visit>`` key, or null if it is not 1 to 18 digits."""
    return _extract_integer(visit_key, r"\A[^-]*-([0-9]{1,18})(?:-|\z)")


def first_number(text: ColumnLike) -> Column:
    """Extract the first run of digits as an integer, or null if there is none or it exceeds 18 digits."""
    return _extract_integer(text, r"\A[^0-9]*([0-9]{1,18})(?![0-9])")


def _extract_integer(text: ColumnLike, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).cast("bigint")
