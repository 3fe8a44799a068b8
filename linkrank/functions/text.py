"""Column expressions over dump lines: triple patterns, names and white space.

All of these are built-in Spark expressions (Java regular expressions run
inside whole-stage code generation); nothing here calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The predicate that marks a wiki page link triple.
LINK_PREDICATE = "http://dbpedia.org/ontology/wikiPageWikiLink"

# ASCII white space as the searching parser sees it: space, tab, LF, CR, FF, VT.
ASCII_WS_CLASS = " \\t\\n\\r\\f\\x0B"

# Unicode white space: the Unicode White_Space property (the ASCII set plus
# NEL, no-break space, Ogham space, U+2000 to U+200A, the line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space), as the anchored parser, the token parser and the
# sampler see it. Java's regular expressions name the property directly,
# which is much faster than listing its characters in a class.
UNICODE_WS_CLASS = "\\p{IsWhite_Space}"

# One IRI term: '<', one or more characters other than '>', then '>'.
TERM = "<([^>]+)>"


def triple_pattern(ws_class: str, anchored: bool) -> str:
    """Three terms separated by runs of the given white-space class."""
    sep = f"[{ws_class}]+"
    return ("^" if anchored else "") + TERM + sep + TERM + sep + TERM


SEARCH_TRIPLE = triple_pattern(ASCII_WS_CLASS, anchored=False)
ANCHORED_TRIPLE = triple_pattern(UNICODE_WS_CLASS, anchored=True)


def triple_match(value: Column, anchored: bool = False) -> Column:
    """The text of the first triple match in the line, or '' when there is none."""
    return F.regexp_extract(value, ANCHORED_TRIPLE if anchored else SEARCH_TRIPLE, 0)


def _ws_chars(anchored: bool) -> str:
    """The separator characters themselves, for trimming."""
    if not anchored:
        return " \t\n\r\f\x0b"
    spaces = "".join(chr(c) for c in range(0x2000, 0x200B))
    return " \t\n\r\f\x0b\x85\xa0\u1680" + spaces + "\u2028\u2029\u202f\u205f\u3000"


def with_triple(df: DataFrame, name: str = "t", anchored: bool = False,
                value: str = "value") -> DataFrame:
    """Add ``name`` = struct(subject, predicate, object) of the first triple in ``value``.

    The column is null when the line holds no triple. The line is searched
    once; terms hold no '>', so the matched text splits at its '>'
    characters with plain string functions. Each step is its own projection
    whose results are used more than once, so Catalyst keeps them apart and
    every expression is evaluated once per row.
    """
    ws = F.lit(_ws_chars(anchored))
    m, f, p, o = (f"_{name}_{x}" for x in ("m", "f", "p", "o"))
    matched = df.withColumn(m, triple_match(F.col(value), anchored))
    first = F.substring_index(F.col(m), ">", 1)                    # '<subject'
    two = F.substring_index(F.col(m), ">", 2)                      # '<subject> <predicate'
    pieces = matched.select(
        "*", first.alias(f),
        F.ltrim(two.substr(F.length(first) + 2, F.length(two)), ws).alias(p),
        F.ltrim(F.substring_index(F.col(m), ">", -2), ws).alias(o))  # '<object>'
    terms = F.struct(
        F.col(f).substr(F.lit(2), F.length(f)).alias("subject"),
        F.col(p).substr(F.lit(2), F.length(p)).alias("predicate"),
        F.col(o).substr(F.lit(2), F.length(o) - 2).alias("object"))
    # A one-element explode ends the chain: filters on the result refer to
    # generator output, so the optimizer cannot push them below it and
    # re-inline the search into each filter condition.
    rest = [c for c in pieces.columns if c not in (m, f, p, o)]
    return pieces.select(*rest, F.explode(F.array(F.when(F.col(m) != "", terms))).alias(name))


def local_name(iri: Column) -> Column:
    """Text after the last '/', or the whole IRI when it has none."""
    return F.substring_index(iri, "/", -1)


def is_blank(value: Column) -> Column:
    """True for the empty line and lines made only of Unicode white space."""
    return ~value.rlike(f"[^{UNICODE_WS_CLASS}]")


def is_comment(value: Column) -> Column:
    """True for lines whose first character is '#'."""
    return value.startswith("#")


def starts_with_ws(value: Column) -> Column:
    """True when the first character is Unicode white space."""
    return value.rlike(f"^[{UNICODE_WS_CLASS}]")


# The first three white-space-delimited tokens of a line (leading white space
# skipped); lines with fewer tokens do not match.
FIRST_THREE_TOKENS = (f"^[{UNICODE_WS_CLASS}]*([^{UNICODE_WS_CLASS}]+)[{UNICODE_WS_CLASS}]+"
                      f"([^{UNICODE_WS_CLASS}]+)[{UNICODE_WS_CLASS}]+([^{UNICODE_WS_CLASS}]+)")


def token(value: Column, i: int) -> Column:
    """Token ``i`` (1 to 3) of the line, or '' when the line has fewer than three.

    The pattern is anchored and stops after the third token, so only the
    start of a long line is read.
    """
    return F.regexp_extract(value, FIRST_THREE_TOKENS, i)


def first_token(value: Column) -> Column:
    """The first Unicode-white-space-delimited token, or '' when none."""
    return F.regexp_extract(value, f"^[{UNICODE_WS_CLASS}]*([^{UNICODE_WS_CLASS}]+)", 1)


def strip_angle(value: Column) -> Column:
    """Remove all leading and trailing '<' and '>' characters."""
    return F.regexp_replace(value, "^[<>]+|[<>]+$", "")


def file_name(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


# The part of a run file's stem that numbers the repeats of one configuration.
REPEAT_NUMBER = "[0-9]$"


def run_group(path: Column, repeat: str = REPEAT_NUMBER) -> Column:
    """Configuration of a run file: its stem without one trailing ASCII digit.

    The stem is the file name without its last '.' and what follows. Another
    pattern for the part to leave out can be given as ``repeat``.
    """
    stem = F.regexp_replace(file_name(path), "\\.[^.]*$", "")
    return F.regexp_replace(stem, repeat, "")
