"""Text expressions: cleaning rules, tokens and word counts, all as JVM regexes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Maximal runs of Unicode letters, combining marks or digits: one token each.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
# Tokens for the stand-in text vector: runs of Unicode letters or digits.
LETTER_DIGIT_PATTERN = r"[\p{L}\p{N}]+"
_LETTER_DIGIT = regex.compile(LETTER_DIGIT_PATTERN)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def word_count(text: Column | str) -> Column:
    """Pieces of ``text`` split on runs of white space.

    A leading blank yields an empty first piece that counts; a trailing one does
    not; the empty string has 0 words and null has none (null).
    """
    t = _c(text)
    pieces = F.size(F.split(t, r"\s+"))
    trailing = F.when(t.rlike(r"\s$"), F.lit(1)).otherwise(F.lit(0))
    return F.when(t.isNull(), F.lit(None).cast("int")).when(t == "", F.lit(0)).otherwise(pieces - trailing)


def clean_headline(text: Column | str) -> Column:
    """Lower-case; delete ``http`` links with their trailing blanks, then Unicode
    digits, then Unicode punctuation."""
    t = F.lower(_c(text))
    t = F.regexp_replace(t, r"http\S+\s*", "")
    t = F.regexp_replace(t, r"\p{Nd}", "")
    return F.regexp_replace(t, r"\p{P}", "")


def clean_transcript(text: Column | str) -> Column:
    """Lower-case; HTML tags, digit runs and Unicode punctuation each become one
    space; white-space runs are squeezed to one space and the ends trimmed."""
    t = F.lower(_c(text))
    t = F.regexp_replace(t, r"<[^>]*>", " ")
    t = F.regexp_replace(t, r"\p{Nd}+", " ")
    t = F.regexp_replace(t, r"\p{P}", " ")
    t = F.regexp_replace(t, r"\s+", " ")
    return F.trim(t)


def tokens(text: Column | str) -> Column:
    """Array of tokens (runs of letters, marks or digits) in order, duplicates kept."""
    return F.regexp_extract_all(_c(text), F.lit(TOKEN_PATTERN), 0)


def _length_shares(texts: pd.Series, width: int) -> pd.Series:
    out = []
    zeros = [0.0] * width
    for t in texts:
        toks = _LETTER_DIGIT.findall(t.lower()) if isinstance(t, str) else []
        if not toks:
            out.append(zeros)
            continue
        counts = np.bincount(np.minimum([len(x) for x in toks], width), minlength=width + 1)[1:]
        out.append((counts / len(toks)).tolist())
    return pd.Series(out, index=texts.index)


def length_share_vector(text: Column | str, width: int = 16) -> Column:
    """Stand-in text vector: element i (1-based) is the share of the text's tokens
    (lower-cased runs of letters or digits) of length i, lengths above ``width``
    counted as ``width``; all zeros when the text is null or has no token.

    An Arrow-batched pandas UDF: a per-token histogram is a single pass in Python,
    while the equivalent nest of SQL lambdas re-scans every token array ``width``
    times and measured about fifteen times slower.
    """
    udf = F.pandas_udf(lambda s: _length_shares(s, width), ArrayType(DoubleType()))
    return udf(_c(text))
