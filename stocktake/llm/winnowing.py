"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in SQL functions.

A text is read as lower-cased tokens: runs of letters and digits, single pictographs, and single
characters of scripts that are written without spaces. If it has none of these, each character
other than white space is a token. Every k tokens in a row get a Karp-Rabin hash. Of each window of
hashes the smallest is kept, the rightmost among equals, together with its position in tokens.

Two texts that share `k + window - 1` tokens in a row are sure to share a hash, whose positions lie
in that passage. Shared runs of under k tokens go unnoticed.

Everything happens within a row, without a shuffle. A text of fewer than k tokens is one k-gram, and
fewer hashes than a window are one window. Only a null or blank text has an empty fingerprint.
Equal texts have equal fingerprints, and an empty table gives no rows. A very long text is read
whole, and must fit in a task's memory with its tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.nested import bind

K = 3
WINDOW = 4

# The largest primes below 2**48 and 2**14: no step of the hash can overflow a long.
MODULUS = 2**48 - 59
BASE = 2**14 - 3

# Thai and Lao, kana, and the common Han characters.
_UNSPACED = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_TOKEN = rf"[{_UNSPACED}\p{{So}}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]++"


def token_hashes(text: Column | str) -> Column:
    """A hash below `MODULUS` for each token of the text."""
    words, marks = (
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
        for pattern in (_TOKEN, r"(?U)\S")
    )
    tokens = bind(
        words, lambda found: F.when(F.size(found) > 0, found).otherwise(marks)
    )
    return F.transform(
        tokens, lambda token: F.pmod(F.xxhash64(F.lower(token)), F.lit(MODULUS))
    )


def _window_starts(items: Column, length: int) -> Column:
    """The items at which a run of this length begins; the first item even if there are fewer."""
    return F.slice(items, 1, F.greatest(F.size(items) - (length - 1), F.lit(1)))


def gram_hashes(tokens: Column, k: int = K) -> Column:
    """The rolling hash at each position: the next k token hashes as digits to the base `BASE`.

    An array function cannot carry a value from one element to the next, so each position gets the
    value of the rolling update by Horner's rule.
    """

    def at(hashes: Column, value: Column, position: Column) -> Column:
        for step in range(1, k):
            value = (
                value * BASE + F.coalesce(F.get(hashes, position + step), F.lit(0))
            ) % MODULUS
        return value

    return bind(
        tokens,
        lambda all_: F.transform(_window_starts(all_, k), lambda x, i: at(all_, x, i)),
    )


def winnow(hashes: Column, window: int = WINDOW) -> Column:
    """The `hash` and `position` of the rightmost minimum of each window, once each, in order."""
    if not 1 <= window <= BASE:
        raise ValueError(f"window must be from 1 to {BASE}")

    def minimum_from(grams: Column, start: Column) -> Column:
        # The distance from the window's right edge is the lowest digit, and so breaks ties.
        last = start + (window - 1)
        keys = [F.get(grams, last - back) * window + back for back in range(window)]
        return last - ((F.least(*keys) if window > 1 else keys[0]) % window).cast("int")

    def chosen(grams: Column) -> Column:
        minima = F.transform(
            _window_starts(grams, window), lambda _, i: minimum_from(grams, i)
        )
        return F.transform(
            F.array_distinct(minima),
            lambda at: F.struct(F.get(grams, at).alias("hash"), at.alias("position")),
        )

    return bind(hashes, chosen)


def fingerprint(text: Column | str, k: int = K, window: int = WINDOW) -> Column:
    """The fingerprint of a whole text: an array of `hash` and `position`."""
    return winnow(gram_hashes(token_hashes(text), k), window)


def with_fingerprints(docs: DataFrame, k: int = K, window: int = WINDOW) -> DataFrame:
    """Add the `fingerprint` of `text` to every row, replacing a column of that name."""
    return docs.withColumn("fingerprint", fingerprint("text", k, window))


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The Jaccard similarity of the hashes of two fingerprints; 1 if both are empty."""
    shared = F.size(F.array_intersect(one["hash"], other["hash"]))
    either = F.size(F.array_union(one["hash"], other["hash"]))
    return F.coalesce(F.try_divide(shared, either), F.lit(1.0))


def binary_search_right(ordered: Column, value: Column) -> Column:
    """The last place in a sorted array that holds at most the value, or 0; by binary search."""

    def advance(at: Column, step: Column) -> Column:
        return F.when(F.get(ordered, at + step) <= value, at + step).otherwise(at)

    count = F.log2(F.size(ordered) + 1).cast("int") + 1
    steps = F.slice(F.lit([2**power for power in reversed(range(31))]), -count, count)
    return F.aggregate(steps, F.lit(0), advance)


def matching_positions(one: Column, other: Column) -> Column:
    """The positions, in the first fingerprint's text, of the hashes that the other has too."""

    def among(theirs: Column) -> Column:
        return F.filter(
            one,
            lambda kept: F.get(theirs, binary_search_right(theirs, kept["hash"]))
            == kept["hash"],
        )

    return bind(F.sort_array(other["hash"]), among)["position"]
