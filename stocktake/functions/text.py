"""Unicode-aware text cleaning for manually entered names and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

SNIPPET_LENGTH = 200


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace. Spark's built-in `trim` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def extract_first_match(text: Column | str, pattern: str) -> Column:
    """Return group 1 of the first match of `pattern`, or null if there is none."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def to_single_line(text: Column | str) -> Column:
    """Replace line breaks with a space so the text is safe to embed in a SQL `--` comment."""
    return F.regexp_replace(text, r"\v+", " ")


def snippet(text: Column | str) -> Column:
    """Truncate text for logging, appending an ellipsis if it was truncated."""
    suffix = F.when(F.length(text) > SNIPPET_LENGTH, "...").otherwise("")
    return F.concat(F.substring(text, 1, SNIPPET_LENGTH), suffix)


# Skip lines until the first "Caused by" header or end-of-search marker, then capture the cause.
_CAUSE_HEADER_PATTERN = r"(?=.*Caused by).*+\n[^\S\n]*+(?!Technical Details:)(?=\S)"
_SEARCH_END_PATTERN = r".*Technical Details:|[^\S\n]*+at [^\S\n]*+\S"
_CAUSE_PATTERN = rf"(?dU)\A(?:(?!{_CAUSE_HEADER_PATTERN}|{_SEARCH_END_PATTERN}).*+\n)*+{_CAUSE_HEADER_PATTERN}(.*)"


def error_brief(message: Column | str) -> Column:
    """Extract the line that states the cause from a multi-line error message.

    Return the line after "Caused by" if it precedes the technical details and the stack trace.
    Otherwise, fall back to the first line.
    """
    return strip(
        F.coalesce(
            extract_first_match(message, _CAUSE_PATTERN),
            F.substring_index(message, "\n", 1),
        )
    )
