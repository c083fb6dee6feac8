"""Native string similarity: longest common subsequence and a 0-100 score.

score(a, b) = round(200 * L / (len a + len b)), halves to even, where L is the
longest common subsequence of the two normalized strings. Everything is built
from Spark's higher-order functions, so it runs in the JVM with no Python
worker. For strings up to 62 characters the LCS uses the bit-parallel method
(one bit per character of ``b``, one 64-bit update per character of ``a``);
longer strings use the classic dynamic-programming rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions._util import col
from starloom.functions.text import strip

# Bit-parallel LCS keeps one bit per character of b, plus headroom for the add.
MAX_BIT_LENGTH = 62


def _bit(position) -> Column:
    """A bigint with only bit ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def normalize_for_match(c) -> Column:
    """Lower-case, turn every character that is not a letter or digit into a space, strip."""
    return strip(F.regexp_replace(F.lower(col(c)), r"[^\p{L}\p{N}]", " "))


def chars(c) -> Column:
    """Array of the characters of a string; empty array for ''."""
    c = col(c)
    return F.when(F.length(c) > 0, F.split(c, "")).otherwise(F.array().cast("array<string>"))


def char_masks(b_chars) -> Column:
    """Map each distinct character of ``b`` to the bit mask of its positions."""
    b_chars = col(b_chars)
    n = F.size(b_chars)
    zero = F.lit(0).cast("bigint")

    def mask_of(ch):
        return F.aggregate(
            F.sequence(F.lit(0), n - 1), zero,
            lambda acc, i: acc.bitwiseOR(
                F.when(b_chars[i] == ch, _bit(i)).otherwise(zero)))

    entries = F.transform(F.array_distinct(b_chars), lambda ch: F.struct(ch.alias("k"), mask_of(ch).alias("v")))
    return F.when((n > 0) & (n <= MAX_BIT_LENGTH), F.map_from_entries(entries))


def _lcs_bits(a_chars: Column, b_len: Column, b_masks: Column) -> Column:
    full = _bit(b_len) - F.lit(1)
    zero = F.lit(0).cast("bigint")

    def step(v, x):
        u = v.bitwiseAND(F.coalesce(F.try_element_at(b_masks, x), zero))
        return (v + u).bitwiseOR(v - u).bitwiseAND(full)

    rest = F.aggregate(a_chars, full, step)
    return b_len - F.bit_count(rest)


def _lcs_rows(a_chars: Column, b_chars: Column) -> Column:
    nb = F.size(b_chars)

    def next_row(prev, x):
        return F.aggregate(
            F.sequence(F.lit(1), nb), F.array(F.lit(0)),
            lambda cur, j: F.concat(cur, F.array(
                F.when(b_chars[j - 1] == x, prev[j - 1] + 1)
                 .otherwise(F.greatest(prev[j], cur[j - 1])))))

    last = F.aggregate(a_chars, F.array_repeat(F.lit(0), nb + 1), next_row)
    return F.element_at(last, nb + 1)


def lcs_length(a_chars, b_chars, b_masks=None) -> Column:
    """Length of the longest common subsequence of two character arrays."""
    a_chars, b_chars = col(a_chars), col(b_chars)
    b_masks = char_masks(b_chars) if b_masks is None else col(b_masks)
    na, nb = F.size(a_chars), F.size(b_chars)
    return (F.when((na == 0) | (nb == 0), F.lit(0))
             .when(nb <= MAX_BIT_LENGTH, _lcs_bits(a_chars, nb, b_masks))
             .otherwise(_lcs_rows(a_chars, b_chars)))


def lcs_score(a_chars, b_chars, b_masks=None) -> Column:
    """0-100 similarity of two character arrays; two empty strings score 0."""
    a_chars, b_chars = col(a_chars), col(b_chars)
    total = F.size(a_chars) + F.size(b_chars)
    ratio = F.lit(200.0) * lcs_length(a_chars, b_chars, b_masks) / total
    return F.when(total == 0, F.lit(0)).otherwise(F.bround(ratio, 0).cast("int"))


def letter_pairs(text_chars) -> Column:
    """The pairs of neighbouring characters, numbered where one repeats, so that equal entries count shared pairs."""
    a = col(text_chars)
    pairs = F.when(F.size(a) > 1, F.zip_with(F.slice(a, 1, F.size(a) - 1), F.slice(a, 2, F.size(a) - 1),
                                             lambda x, y: F.concat(x, y))).otherwise(F.array().cast("array<string>"))
    return F.transform(pairs, lambda pair, i: F.struct(
        pair.alias("pair"), F.size(F.filter(F.slice(pairs, 1, i), lambda before: before == pair)).alias("nth")))


def highest_score(shared_pairs, na, nb) -> Column:
    """The highest ``lcs_score`` that texts of ``na`` and ``nb`` characters with so many shared pairs can have.

    A common subsequence of L characters has L - 1 neighbouring pairs. Each of
    the na + nb - 2 L characters outside it parts at most one of them, so at
    least 3 L - 1 - na - nb pairs stay whole in both texts and are shared.
    """
    shared_pairs, na, nb = col(shared_pairs), col(na), col(nb)
    longest = F.least(na, nb, F.floor((shared_pairs + 1 + na + nb) / 3))
    return F.when(na + nb == 0, F.lit(0)).otherwise(F.bround(F.lit(200.0) * longest / (na + nb), 0).cast("int"))
