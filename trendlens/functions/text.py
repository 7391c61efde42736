"""Column expressions over post text fields: tag lists, mentions, white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlens.functions.common import as_col

# Characters the tag cleaner deletes from a printed tag list such as "['#AI', '#b']".
HASHTAG_DELETED_CHARS = "[]#'\""

# The Unicode White_Space characters: tab, LF, VT, FF, CR, space, U+0085, U+00A0,
# U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def lower_hashtags(col) -> Column:
    """Lower-case the whole printed tag list, unsplit; null stays null."""
    return F.lower(as_col(col))


def strip_tag(col) -> Column:
    """Strip Unicode white space (tab, U+00A0, U+3000, ...) from both ends."""
    return F.btrim(as_col(col), F.lit(UNICODE_WHITE_SPACE))


def clean_hashtags(col, trim: bool = False, drop_empty: bool = False) -> Column:
    """Printed tag list to an array of tags.

    Lower-cases, deletes the characters ``[ ] # ' "`` and splits on every comma,
    keeping empty pieces and inner spaces: ``['#AI', '#Spark']`` gives
    ``["ai", " spark"]`` and ``[]`` gives ``[""]``. Null gives an empty array.
    ``trim`` strips Unicode white space from each piece and ``drop_empty``
    then removes empty pieces; order and repeats are kept.
    """
    pieces = F.split(F.translate(F.lower(as_col(col)), HASHTAG_DELETED_CHARS, ""), ",", -1)
    tags = F.coalesce(pieces, F.array().cast("array<string>"))
    if trim:
        tags = F.transform(tags, strip_tag)
    if drop_empty:
        tags = F.filter(tags, lambda t: t != F.lit(""))
    return tags


def first_mention(col) -> Column:
    """Text between the first ``username='`` and the next ``',`` after it.

    Null when the input is null, lacks either marker, or the name is empty.
    """
    name = F.regexp_extract(as_col(col), r"(?s)username='(.*?)',", 1)
    return F.nullif(name, F.lit(""))
