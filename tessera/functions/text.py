"""Text helpers: NULL-propagating concatenation, name casing, array literals,
hashed keys and tokenising, all as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def concat_text(*parts) -> Column:
    """Concatenate columns (names or Columns; wrap literals in ``F.lit``).
    Any NULL part makes the result NULL, unlike ``concat_ws``."""
    return F.concat(*[_c(p) for p in parts])


def full_name(first, last, sep: str = " ") -> Column:
    return F.concat(_c(first), F.lit(sep), _c(last))


def capitalize_first(col) -> Column:
    """First character upper-cased, the rest lower-cased ('MARY-JO' -> 'Mary-jo')."""
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.lit(2 ** 31 - 1))))


def array_literal_text(arr) -> Column:
    """An array of strings as PostgreSQL array-literal text: {a,"b c"}.

    Elements with a space, comma, double quote, backslash or brace are quoted,
    with quotes and backslashes escaped; an empty array gives '{}' and a NULL
    array NULL.
    """
    quoted = F.transform(
        _c(arr),
        lambda x: F.when(
            x.rlike(r'[\s,"{}\\]') | (x == F.lit("")),
            F.concat(F.lit('"'),
                     F.regexp_replace(F.regexp_replace(x, r"\\", r"\\\\"), '"', r'\\"'),
                     F.lit('"')),
        ).otherwise(x),
    )
    return F.concat(F.lit("{"), F.array_join(quoted, ",", "NULL"), F.lit("}"))


def session_time_key(session_id, start_time) -> Column:
    """Lower-case hex MD5 of the session id followed directly by the second
    'yyyy-MM-dd HH:mm:ss'; NULL when either part is NULL."""
    return F.md5(F.concat(_c(session_id).cast("string"),
                          F.date_format(_c(start_time), "yyyy-MM-dd HH:mm:ss")))


def ascii_terms(text) -> Column:
    """Maximal runs of a-z and 0-9 in the lower-cased text, as an array."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(r"([a-z0-9]+)"), 1)


# The whitespace characters that cut tokens: space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITESPACE_RUN = r"[ \t\n\u000B\f\r]+"


def whitespace_tokens(text) -> Column:
    """Pieces of the text between maximal whitespace runs, empty pieces kept."""
    return F.split(_c(text), WHITESPACE_RUN, -1)
