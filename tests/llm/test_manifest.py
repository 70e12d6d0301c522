"""Tests for the Merkle manifest, using sort-based reference trees. All documents are synthetic."""

from dataclasses import replace
from random import Random

import pytest

from stocktake.llm.manifest import tiles
from stocktake.llm.manifest.merkle import Manifest, build_manifest, hash_proof
from tests.llm import plain_merkle
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_rows


def expected_verified_rows(rows):
    records = plain_merkle.records(rows)
    return [(doc_id, *record, record[2], True) for doc_id, record in records.items()]


def test_matches_reference_tree_for_arbitrary_ids_and_group_sizes(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_LEVELS", 3)
    rng = Random(1)
    ids = {-(2**63), 2**63 - 1, *range(-70, 70), *range(4000, 4400, 3)}
    ids = sorted(ids | {rng.randrange(-(2**63), 2**63) for _ in range(100)})
    sizes = {
        None: 9,
        "": 1,
        "b": 2,
        "B": 3,
        "é": 8,
        "￿": 64,
        "😀": 65,
        "y": 16,
        "z": 17,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    langs += ["hot"] * (len(ids) - len(langs))
    texts = [*EDGE_CASE_TEXTS, "long " * 400_000]
    rows = [
        (
            doc_id,
            texts.pop() if texts else "tie",
            lang,
            rng.choice([None, "-"]),
            doc_id % 3 or None,
        )
        for doc_id, lang in zip(rng.sample(ids, len(ids)), langs)
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS group", "2 AS id"
    )

    assert_rows(build_manifest(docs).verify(docs), expected_verified_rows(rows))


def test_saved_manifest_detects_changed_and_unknown_rows(spark, tmp_path):
    rows = [(3 * i, f"text {i}", "en", "web", i) for i in range(300)]
    lowest_hash_row = min(
        rows[7],
        (21, "same id", "en", "web", 7),
        key=lambda row: plain_merkle.leaf_hash(*row),
    )
    recorded = [*rows[:7], lowest_hash_row, *rows[8:]]
    folder = str(tmp_path / "manifest")
    edge_cases = [rows[0], (21, "same id", "en", "web", 7), (None, "no id", "en")]
    build_manifest(documents(spark, rows + edge_cases), folder)
    manifest = Manifest.read(spark, folder)
    records = plain_merkle.records(recorded)

    changed = (897, "text 299!", "en", "web", 299)
    recomputed_root = plain_merkle.fold(
        plain_merkle.leaf_hash(*changed), records[897][3]
    )
    unknown = [
        (1, "gap", "en"),
        (10**9, "beyond", "en"),
        (0, "text 0", "de"),
        edge_cases[2],
    ]
    result_df = manifest.verify(
        documents(spark, [*recorded, rows[0], changed, *unknown])
    )
    assert_rows(
        result_df,
        [
            *expected_verified_rows(recorded),
            expected_verified_rows(recorded)[0],
            (897, *records[897], recomputed_root, False),
            *[
                (row[0], None, None, manifest.root, None, None, False)
                for row in unknown
            ],
        ],
    )
    assert_rows(
        result_df.filter("doc_id = 3").select(hash_proof("proof")),
        [(plain_merkle.digest(*map("".join, records[3][3])),)],
    )


def test_reports_manifest_changes_and_missing_documents(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_LEVELS", 4)
    ids = [-(2**63), *range(-70, 70), *range(4000, 4400, 3), 2**63 - 1]
    old = [
        (doc_id, f"text {doc_id}", [None, "en", "de"][doc_id % 3], "web", 1)
        for doc_id in ids
    ]
    new = [row for row in old[1:-1] if row[0] not in (6, 9, 4396)]
    new += [(6, "edited", None, "web", 1), (9, "text 9", "fr", "web", 1), new[0]]
    new += [(10**12, None, "en", None, None)]
    before, after = (
        {(row[2], row[0]): plain_merkle.leaf_hash(*row) for row in rows}
        for rows in (old, new)
    )
    change_types = {
        (True, True): "changed",
        (True, False): "removed",
        (False, True): "added",
    }
    old_manifest, new_manifest = (
        build_manifest(documents(spark, rows)) for rows in (old, new)
    )

    assert_rows(
        new_manifest.changes_since(spark, Manifest.read(spark, old_manifest.folder)),
        [
            (
                *key,
                change_types[key in before, key in after],
                before.get(key),
                after.get(key),
            )
            for key in before | after
            if before.get(key) != after.get(key)
        ],
    )
    assert_rows(
        old_manifest.missing(with_conflicting_columns(documents(spark, new))),
        before.keys() - after.keys(),
    )
    assert_rows(
        old_manifest.missing(documents(spark, [(None, "no id", "en")])), before.keys()
    )
    assert new_manifest.changes_since(spark, new_manifest).isEmpty()
    with pytest.raises(ValueError, match="same fields"):
        new_manifest.changes_since(spark, replace(old_manifest, group_by="source"))


def test_single_leaf_is_root_and_empty_table_has_no_root(spark, tmp_path):
    docs = documents(spark, [(5, None, None)])
    manifest = build_manifest(docs)
    empty_manifest = build_manifest(docs.limit(0))
    assert_rows(manifest.verify(docs), expected_verified_rows([(5, None, None)]))
    assert_rows(empty_manifest.verify(docs), [(5, *[None] * 5, False)])
    assert_rows(
        manifest.changes_since(spark, empty_manifest),
        [(None, 5, "added", None, manifest.root)],
    )
    assert empty_manifest.missing(docs).isEmpty()
    with pytest.raises(FileNotFoundError):
        Manifest.read(spark, str(tmp_path))
