"""Column expressions for wiki titles, link targets and the line formats.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: what a "strip" removes from both ends of a
# title, link or piece of a line (the classic trim of Java strings).
_STRIPPED = "".join(map(chr, range(0x21)))
# The six ASCII whitespace characters of the link rules: space, tab, newline,
# vertical tab, form feed and carriage return.
_WHITESPACE = " \t\n\x0B\f\r"
# A wiki link: two opening brackets, anything but a colon or closing bracket,
# two closing brackets.
LINK_RE = r"\[\[[^:\]]*\]\]"
# Longest accepted link, brackets and label included, in UTF-16 code units.
MAX_LINK_UNITS = 100


def evaluated_once(col: Column) -> Column:
    """``col`` as a row generator with exactly one row, for a costly value that later filters use.

    Spark moves filters ahead of a projection and puts a copy of the whole expression into each; a generator stays.
    """
    return F.explode(F.array(col))


def strip_controls(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.btrim(col, F.lit(_STRIPPED))


def is_blank(col: Column) -> Column:
    """True for an empty string or one made only of characters up to U+0020."""
    return F.regexp_like(col, F.lit(r"\A[\x00-\x20]*\z"))


def decode_entities(col: Column) -> Column:
    """Decode ``&amp;`` and then ``&quot;``; no other entity is decoded.

    The order matters: ``&amp;quot;`` becomes a double quote.
    """
    return F.replace(F.replace(col, F.lit("&amp;"), F.lit("&")), F.lit("&quot;"), F.lit('"'))


def normalise_title(raw: Column) -> Column:
    """Page title as the graph keys it: entities decoded, spaces turned to ``_``."""
    return F.replace(decode_entities(raw), F.lit(" "), F.lit("_"))


def normalise_target(inner: Column) -> Column:
    """Link target from the text inside the brackets.

    Cut at the first pipe, turn each ASCII whitespace character into ``_``,
    decode entities, then strip control characters and spaces at both ends.
    """
    target = F.substring_index(inner, "|", 1)
    target = F.translate(target, _WHITESPACE, "_" * len(_WHITESPACE))
    return strip_controls(decode_entities(target))


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("long")


def utf16_length_at_most(col: Column, limit: int) -> Column:
    """``utf16_length(col) <= limit``, encoding only when the character count cannot decide.

    A string of n code points has between n and 2n UTF-16 code units.
    """
    chars = F.length(col)
    return (
        F.when(chars > limit, F.lit(False))
        .when(chars * 2 <= limit, F.lit(True))
        .otherwise(utf16_length(col) <= limit)
    )


def link_inner(match: Column) -> Column:
    """Text between the ``[[`` and ``]]`` of a whole link match."""
    return match.substr(F.lit(3), F.length(match) - 4)


def float_text(col: Column) -> Column:
    """Shortest decimal text that reads back as the same 32-bit float.

    Plain notation for magnitudes from 0.001 up to 10^7, computerised
    scientific notation (``1.0E-4``) otherwise, always with a digit after the
    point. Spark's own cast already prints that below 10^7; above it the
    shortest of ``%.pE`` for p = 0..8 that round-trips is chosen.
    """
    f = col.cast("float")
    candidates = []
    for p in range(9):
        printed = F.format_string(f"%.{p}E", f)
        mantissa = F.substring_index(printed, "E", 1)
        if p == 0:
            mantissa = F.concat(mantissa, F.lit(".0"))
        exponent = F.substring_index(printed, "E", -1).cast("int").cast("string")
        text = F.concat(mantissa, F.lit("E"), exponent)
        candidates.append(F.when(printed.cast("float") == f, text))
    return (
        F.when(f.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(f) | (F.abs(f) < F.lit(1e7)) | (F.abs(f) == F.lit(float("inf"))), f.cast("string"))
        .otherwise(F.coalesce(*candidates, f.cast("string")))
    )


def timestamp(record: Column) -> Column:
    """Text between the first ``<timestamp>`` and the next ``</timestamp>``; null when either is missing."""
    start = F.instr(record, "<timestamp>") + 11
    end = F.call_function("locate", F.lit("</timestamp>"), record, start)
    return F.when((start > 11) & (end > 0), F.substring(record, start, end - start))
