"""Tokenising exported series lines and formatting labelled output lines.

An exported line is a name followed by numbers, separated by runs of space,
tab, CR, LF or form feed (a no-break space is *not* a separator). Parsing
stays in the JVM: ``regexp_extract_all`` tokenises, an anchored pattern
validates each number and ``try_cast`` reads it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

# A token is a maximal run of characters other than space, tab, CR, LF, FF.
TOKEN = r"[^ \t\r\n\f]+"
# A number: optional sign, digits with an optional fraction or a bare
# fraction, then an optional exponent. \z, unlike $, does not match before a line end.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spellings of non-finite values that count as such rather than as bad tokens.
NON_FINITE_WORDS = ["NaN", "Infinity", "+Infinity", "-Infinity"]


def tokens(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(c, F.lit(TOKEN), 0)


def line_reason(toks: Column, dim: int) -> Column:
    """The first rule a tokenised line fails, or null when it is valid.

    Order: 'blank', 'no_numbers', 'not_finite', 'bad_number', 'wrong_length'.
    """
    nums = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))
    non_finite = F.exists(
        nums,
        lambda t: t.isin(*NON_FINITE_WORDS)
        | (t.rlike(NUMBER) & (F.abs(t.try_cast("double")) == F.lit(float("inf")))),
    )
    bad = F.exists(nums, lambda t: ~t.rlike(NUMBER) | t.try_cast("double").isNull())
    return (
        F.when(F.size(toks) == 0, F.lit("blank"))
        .when(F.size(toks) == 1, F.lit("no_numbers"))
        .when(non_finite, F.lit("not_finite"))
        .when(bad, F.lit("bad_number"))
        .when(F.size(nums) != F.lit(dim), F.lit("wrong_length"))
    )


def numbers(toks: Column) -> Column:
    """The numeric tokens of a valid line as ``array<double>``."""
    nums = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))
    return F.transform(nums, lambda t: t.try_cast("double"))


def shortest_decimal(x: float) -> str:
    """Shortest decimal that reads back to ``x``, positional, with at least
    one digit after the point: 12.0, 37.5, 99.25, 0.00001."""
    return np.format_float_positional(x, unique=True, trim="0")


@arrow_udf(T.StringType())
def format_vector(features: pa.Array) -> pa.Array:
    """``[v1, v2, ...]`` with each value as :func:`shortest_decimal`."""
    values = features.flatten().cast(pa.float64())
    texts = pc.cast(values, pa.string())
    texts = pc.if_else(pc.match_substring(texts, "."), texts, pc.binary_join_element_wise(texts, ".0", ""))
    size = np.abs(values.to_numpy(zero_copy_only=False))
    plain = (size == 0) | (size >= 1e-4) & (size < 1e14)  # Arrow writes others with an exponent
    if not plain.all():
        others = [shortest_decimal(x) for x in values.to_numpy(zero_copy_only=False)[~plain]]
        texts = pc.replace_with_mask(texts, pa.array(~plain), pa.array(others, pa.string()))
    sizes = pc.fill_null(pc.list_value_length(features), 0).to_numpy(zero_copy_only=False)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), texts)
    lines = pc.binary_join_element_wise("[", pc.binary_join(lists, ", "), "]", "")
    return pc.if_else(features.is_null(), pa.scalar(None, pa.string()), lines)


def format_line(name: Column | str, features: Column | str, cluster: Column | str) -> Column:
    """``name [v1, v2, ...]<TAB>cluster``; a null name is written empty."""
    n = F.col(name) if isinstance(name, str) else name
    f = F.col(features) if isinstance(features, str) else features
    c = F.col(cluster) if isinstance(cluster, str) else cluster
    return F.concat(F.coalesce(n, F.lit("")), F.lit(" "), format_vector(f), F.lit("\t"), c.cast("string"))
