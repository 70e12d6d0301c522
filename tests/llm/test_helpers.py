"""Tests for the shared helpers, using plain Python as the reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from stocktake.llm import batches, frames
from stocktake.sources.paths import exists
from tests.support import assert_rows

quick_settings = settings(deadline=None, database=None)


@quick_settings
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from([0, 1, 2**30, 2**62]))))
def test_factorize_rows_returns_distinct_rows_and_codes(rows):
    columns, codes = batches.factorize_rows(np.array(rows, np.int64).reshape(-1, 2).T)
    distinct = list(zip(*columns))
    assert distinct == sorted(set(rows)) and [distinct[code] for code in codes] == rows


@quick_settings
@given(st.lists(st.none() | st.text(max_size=300)))
def test_slices_cover_every_row_once(texts):
    slices = batches.iter_slices(pa.array(texts, pa.string()), 200)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts


def test_span_hashes_depend_only_on_content():
    data = b"ab\0ab\0\0aab"
    spans = [(start, end) for end in range(len(data) + 1) for start in range(end + 1)]
    hashes = batches.make_span_hasher(np.frombuffer(data, np.uint8))(*np.array(spans).T)
    texts = [data[start:end] for start, end in spans]
    assert len(set(hashes)) == len(set(texts)) == len(set(zip(hashes, texts)))


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(400_000).selectExpr("id", "sha2(string(id), 256) AS ballast")
    numbered_df = frames.numbered(df, [F.desc("id")], "place")
    assert len(numbered_df.inputFiles()) > 1
    assert_rows(numbered_df.selectExpr("id + place").distinct(), [(399_999,)])


def test_temporary_table_is_deleted_on_exit(spark):
    with frames.stored_meanwhile(spark.range(3), "passing") as df:
        files = df.inputFiles()
        assert df.count() == 3
    assert not exists(spark, files[0])


def test_memory_pool_is_restored_after_exception():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(ZeroDivisionError), batches.reusing_freed_memory():
        assert pa.default_memory_pool().backend_name == "system"
        raise ZeroDivisionError
    assert pa.default_memory_pool().backend_name == original_backend


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    original_value = spark.conf.get(frames._SHUFFLE_CLEANUP_KEY)
    first = frames.releasing_shuffles(spark)
    second = frames.releasing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(frames._SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(frames._SHUFFLE_CLEANUP_KEY) == original_value


def test_helpers_are_picklable(spark):
    with frames.releasing_shuffles(spark):
        assert cloudpickle.dumps([frames.stored, frames.with_lookup])
