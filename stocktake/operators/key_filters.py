"""Filter rows by key in the scan stage.

Intended for rows that are much larger than their keys, such as whole sheets. A plain semi-join
shuffles every row once the key set is too large to broadcast, so a strategy is chosen by size:

1. Small key sets are broadcast directly.
2. Larger sets use a Bloom filter cascade: each filter stores the false positives of the previous
   one, until few remain (Larisch et al., 2017). The cascade is exact for the keys present in the
   input and takes about two bytes per key of the smaller side.
3. If the cascade is too large, a size-capped filter prefilters the scan before an exact join.

Only the last strategy shuffles full rows. Rows with a null in any key column never match.
"""

from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.names import column_named
from stocktake.functions.nested import bind
from stocktake.sources.scratch import materialize

BROADCAST_BYTES = 16 * 2**20
MAX_FILTER_BYTES = 256 * 2**20
MAX_PREFILTER_BYTES = 8 * 2**20

# Each key sets five bits in one word. Four keys per word gives a false positive rate of 1 in 200.
_BITS_PER_KEY = 5
_KEYS_PER_WORD = 4
_PAGE_WORDS = 64
_PAGE_BYTES = 8 * _PAGE_WORDS
_BYTES_PER_ROW = 16


def _probe(names: list[str], seed: int, n_pages: int) -> tuple[Column, Column, Column]:
    """Hash a row's key to a page index, a word index within that page, and a bitmask."""
    page_hash, bit_hash = (
        F.xxhash64(F.lit(2 * seed + offset), *names) for offset in (0, 1)
    )
    mask = F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit = F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    word = F.pmod(F.shiftright(bit_hash, 6 * _BITS_PER_KEY), F.lit(_PAGE_WORDS)).cast(
        "int"
    )
    return F.pmod(page_hash, F.lit(n_pages)), word, mask


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a table of pages, built on the executors and probed with a join."""

    pages: DataFrame
    n_pages: int
    names: list[str]
    seed: int

    @classmethod
    def of(cls, keys_df: DataFrame, n_pages: int, seed: int = 0) -> "BloomFilter":
        """Build a filter with `n_pages` pages from the given keys."""
        page, word, mask = _probe(keys_df.columns, seed, n_pages)
        word_indices = F.sequence(F.lit(0), F.lit(_PAGE_WORDS - 1))
        dense_words = bind(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))),
            lambda sparse_words: F.transform(
                word_indices, lambda i: F.coalesce(sparse_words[i], F.lit(0))
            ),
        )
        pages_df = (
            keys_df.groupBy(page.alias("page"), word.alias("word"))
            .agg(F.bit_or(mask).alias("bits"))
            .groupBy("page")
            .agg(dense_words)
        )
        return cls(
            materialize(pages_df.toDF("_page", "_words"), "bloom"),
            n_pages,
            keys_df.columns,
            seed,
        )

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a flag column that is true for all keys in the filter and a few false positives."""
        page, word, mask = _probe(self.names, self.seed, self.n_pages)
        return (
            df.join(F.broadcast(self.pages), page == F.col("_page"), "left")
            .withColumn(
                flag_column, F.get("_words", word).bitwiseAND(mask).eqNullSafe(mask)
            )
            .drop("_page", "_words")
        )

    def thin(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, including false positives."""
        return self.mark(df, "_held").filter("_held").drop("_held")


@dataclass(frozen=True)
class KeySet:
    """Keys to filter by, in a narrow DataFrame that is cheap to rescan and may have duplicates.

    Any DataFrame being filtered must contain the key columns with matching types.
    """

    keys: DataFrame

    @cached_property
    def _size(self) -> tuple[int, int]:
        key_bytes = F.octet_length(F.concat_ws("", *self.keys.columns)) + _BYTES_PER_ROW
        key_count, total_bytes = self.keys.agg(F.count("*"), F.sum(key_bytes)).first()
        return key_count, total_bytes or 0

    @property
    def _is_small(self) -> bool:
        return self._size[1] <= BROADCAST_BYTES

    @property
    def _pages(self) -> int:
        return ceil(self._size[0] / (_KEYS_PER_WORD * _PAGE_WORDS))

    def bloom_filter(self) -> BloomFilter:
        """Build a filter of all keys; false positives rise once capped at `MAX_FILTER_BYTES`."""
        n_pages = min(self._pages, MAX_FILTER_BYTES // _PAGE_BYTES)
        return BloomFilter.of(self.keys, max(n_pages, 1))

    def thin(self, df: DataFrame) -> DataFrame:
        """Return all matching rows, possibly with false positives, to reduce a join's input."""
        if self._is_small:
            return self._semi_join(df, F.broadcast(self.keys))
        return self.bloom_filter().thin(df)

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Like `thin`, but broadcast a filter of at most `MAX_PREFILTER_BYTES`, never the keys.

        Uses a semi-join, which Spark pushes down below a repartition of the input.
        """
        n_pages = max(min(self._pages, MAX_PREFILTER_BYTES // _PAGE_BYTES), 1)
        pages_df = BloomFilter.of(self.keys, n_pages).pages
        page, word, mask = _probe(self.keys.columns, 0, n_pages)
        might_contain = (page == F.col("_page")) & (
            F.get("_words", word).bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(pages_df), might_contain, "left_semi")

    def keep(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match a key (semi-join), with their columns unchanged."""
        if self._is_small:
            return self.thin(df)
        complement = self._others_in(df)
        smaller, larger = sorted([self, complement], key=lambda key_set: key_set._size)
        marked_df = smaller._mark_against(larger, df.dropna(subset=self.keys.columns))
        if marked_df is None:
            return self._semi_join(self.thin(df), self.keys)
        return marked_df.filter(F.col("_member") == (smaller is self)).drop("_member")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that `keep` excludes (anti-join)."""
        if self._is_small:
            return self._semi_join(df, F.broadcast(self.keys), "left_anti")
        marked_df = self._mark_against(self._others_in(df), df)
        if marked_df is None:
            return self._semi_join(df, self.keys, "left_anti")
        has_null_key = " OR ".join(f"{name} IS NULL" for name in self.keys.columns)
        return marked_df.filter(f"NOT _member OR {has_null_key}").drop("_member")

    def _semi_join(
        self, df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return df.join(keys_df, self.keys.columns, how).select(
            *map(column_named, df.columns)
        )

    def _others_in(self, df: DataFrame) -> "KeySet":
        """Return the non-null keys in `df` that are not in this set, reading only key columns."""
        input_keys_df = df.select(*self.keys.columns).dropna().distinct()
        return KeySet(
            materialize(
                input_keys_df.join(self.keys, self.keys.columns, "left_anti"), "keys"
            )
        )

    def _mark_against(self, complement: "KeySet", df: DataFrame) -> DataFrame | None:
        """Add a `_member` flag using a filter cascade that separates these keys from `complement`.

        Return None if the cascade would exceed `MAX_FILTER_BYTES`.
        """
        included = self
        excluded = complement
        layers = []
        remaining_bytes = MAX_FILTER_BYTES
        while not included._is_small:
            remaining_bytes -= included._pages * _PAGE_BYTES
            if remaining_bytes < 0:
                return None
            layers.append(
                BloomFilter.of(included.keys, included._pages, seed=len(layers))
            )
            included, excluded = (
                KeySet(materialize(layers[-1].thin(excluded.keys), "keys")),
                included,
            )

        residual_keys_df = F.broadcast(
            included.keys.distinct().withColumn("_member", F.lit(True))
        )
        marked_df = df.join(residual_keys_df, self.keys.columns, "left").fillna(
            False, "_member"
        )
        for layer in reversed(layers):
            marked_df = layer.mark(marked_df, "_held")
            marked_df = marked_df.withColumn("_member", F.expr("_held AND NOT _member"))
        return marked_df.select(*map(column_named, df.columns), "_member")
