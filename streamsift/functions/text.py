"""Text columns: UTF-8 decoding, UTF-16 length, space tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Bytes to text as UTF-8, each invalid byte sequence becoming U+FFFD.

    A null stays null; valid text passes through unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def utf16_units(col: Column | str) -> Column:
    """Length in UTF-16 code units, the way JVM strings count it.

    A character outside the basic multilingual plane counts 2, any other 1.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def space_tokens(col: Column | str) -> Column:
    """Split text at single spaces after removing trailing spaces.

    Mirrors a JVM ``split(" ")``: trailing empty tokens are dropped, leading
    and inner ones kept.  '' gives one empty token and '  ' gives none.
    Only U+0020 is a separator; tabs and newlines stay inside tokens.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c)
    # An all-space line trims to '' but must give no token, unlike a line
    # that was empty to begin with.
    return (
        F.when(c.isNull(), F.lit(None))
        .when((F.length(c) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


# Single quotes are no JSON; the parser takes them by default.
STRICT_JSON = {"allowSingleQuotes": "false"}


def is_json_object(text: Column | str) -> Column:
    """Whether the text is one JSON object and nothing else.

    The parser stops at the end of the first value, so text after it is found
    by wrapping: as an array the payload must be one element, and as a member
    of an object it must leave that object with one key.
    """
    t = F.col(text) if isinstance(text, str) else text
    strict = F.from_json(t, "map<string,string>", STRICT_JSON).isNotNull()
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}"))) == F.array(F.lit("v"))
    return F.coalesce(F.json_object_keys(t).isNotNull() & strict & alone & closed, F.lit(False))


# A private-use character before each number that is kept as written.
NUMBER_MARK = "\ue000"
_UP_TO_A_NUMBER = r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def marked_numbers(text: Column | str) -> Column:
    """JSON text with every number as a string of its digits after ``NUMBER_MARK``.

    The parser renders numbers anew, such as 1e3 as 1000.0.  As strings they
    pass through it unchanged, and ``as_written`` turns them back.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, F.lit(_UP_TO_A_NUMBER), F.lit(f'$1"{NUMBER_MARK}$2"'))


def numbers_as_written(text: Column | str) -> Column:
    """JSON text to parse in place of ``text``, so that ``as_written`` finds its numbers unchanged.

    Integers without a sign before a zero need no mark, since the parser keeps them.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike("[0-9][.eE]|-0"), marked_numbers(t)).otherwise(t)


def as_written(value: Column | str) -> Column:
    """A parsed string, or the JSON text of an array or object, with its numbers as they were written."""
    v = F.col(value) if isinstance(value, str) else value
    plain = F.regexp_replace(v, F.lit(f'^{NUMBER_MARK}|"{NUMBER_MARK}([^"]*+)"'), F.lit("$1"))
    return F.when(v.contains(NUMBER_MARK), plain).otherwise(v)
