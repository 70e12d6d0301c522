"""CSV parsing against a character-by-character reference parser. Malformed inputs are synthetic."""

import os
from datetime import datetime
from random import Random

from stocktake.operators.sheets.downloads import assess, readable, fetch_download_texts
from stocktake.sources.sheet_csv import NULL_MARKERS, read_sheet_files, split_cells
from tests.support import assert_rows, table


def parse_csv_reference(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return None if it is blank or malformed."""
    records = []
    fields = [""]
    line = ""
    state = "start"
    for char in text + "\n":
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char in "\r\n":
            records += [fields] * bool(line.strip(" \t"))
            fields, line, state = [""], "", "start"
            continue
        else:
            fields[-1], state = fields[-1] + char, "plain"
        line += char
    well_formed = (
        records and state != "quoted" and max(map(len, records)) == len(records[0])
    )
    return records if well_formed else None


def test_split_cells_matches_reference_parser(spark):
    rng = Random(3)
    tokens = [*',,,,""\n\r \tab\\é', '""', "\r\n", "NA", "#N/A", "\u2028", "\x85"]
    texts = [
        rng.choice(["", ",,,,,,\n"])
        + "".join(rng.choices(tokens, k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    texts += [",".join(['"1,0"'] * 30_000), '"' + 'x""\n' * 50_000 + '"']
    fetched_at = datetime(2025, 10, 1)
    downloads = table(
        spark,
        "sheet_downloads",
        [(i, "Ash", fetched_at, 200, t) for i, t in enumerate(texts)],
    )
    parsed = {
        download_id: parse_csv_reference(text) for download_id, text in enumerate(texts)
    }

    readable_downloads = fetch_download_texts(readable(assess(downloads)), downloads)
    assert_rows(
        readable_downloads.select("download_id"), [(i,) for i in parsed if parsed[i]]
    )
    assert_rows(
        split_cells(readable_downloads.select("download_id", "csv_text")),
        [
            (download_id, row_index, column_index, field)
            for download_id, records in parsed.items()
            for row_index, record in enumerate(records or ())
            for column_index, field in enumerate(record)
            if field not in NULL_MARKERS
        ],
    )


def test_files_are_read_as_downloads(spark, tmp_path):
    path = tmp_path / "São Tomé + 5%.csv"
    path.write_bytes('\ufeffa,"b\r\nc"\r\n'.encode())
    os.utime(path, (86_400, 86_400))
    (tmp_path / "notes.txt").write_text("ignored")

    assert_rows(
        read_sheet_files(spark, str(tmp_path)).drop("download_id", "origin"),
        [("São Tomé + 5%", datetime(1970, 1, 2), 200, 'a,"b\r\nc"\r\n')],
    )
