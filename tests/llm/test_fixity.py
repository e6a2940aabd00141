"""Test WARC files and their fixity audit, using synthetic pages and deliberately injected corruption."""

import gzip
import io
import shutil
from collections import Counter
from datetime import datetime
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from ledeline.llm.fixity import (
    TREE_LEVELS,
    FixityTree,
    audit_replica,
    locate_corruption,
)
from ledeline.llm.warc import scan_file, write_warc
from tests.llm.corpus import random_text

PAGES = "page_id long, url string, html string, file string, text string"
NOW = datetime(2020, 1, 2)
WARC_RECORD = b"WARC/1.0\r\nwarc-target-uri: x\r\nContent-Length: 12\r\n\r\nWARC/1.0\r\nab\r\n\r\n"


def edge_case_pages() -> list[tuple]:
    rng = Random(0)
    pages = [
        (n, f"http://a.example/{n}", random_text(rng, rng.randint(1, 3000)))
        for n in range(60)
    ]
    pages += [
        pages[0],
        (None, None, None),
        (61, "a\r\n\r\nb é", WARC_RECORD.decode()),
        (62, "long", random_text(rng, 60_000)),
    ]
    return [(*page, "extra", "extra") for page in pages]


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_pages_round_trip_via_record_offsets(spark, tmp_path, gzip_level):
    records = write_warc(
        spark.createDataFrame(edge_case_pages(), PAGES), str(tmp_path), NOW, gzip_level
    ).collect()
    bodies = Counter()
    for record in records:
        record_bytes = (tmp_path / record.file).read_bytes()[
            record.offset : record.offset + record.length
        ]
        header, _, body = (
            gzip.decompress(record_bytes) if gzip_level else record_bytes
        ).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(body) - 4)
        )
        bodies[record.page_id, body[:-4].decode()] += 1
    assert bodies == Counter((page[0], page[2] or "") for page in edge_case_pages())

    contents = {file.name: file.read_bytes() for file in tmp_path.iterdir()}
    scanned = [
        (name, *leaf[:2])
        for name, data in contents.items()
        for leaf in scan_file(io.BytesIO(data), len(data))
    ]
    assert sorted(scanned) == sorted(record[1:] for record in records)


@settings(deadline=None)
@given(
    st.sampled_from([WARC_RECORD, gzip.compress(WARC_RECORD)]),
    st.binary(max_size=30),
    st.integers(0, 40),
)
def test_scan_covers_every_byte_and_resyncs_after_corruption(
    record, noise, truncate_at
):
    data = record + record[:truncate_at] + noise + record
    offsets, lengths, _, _, target_uris = zip(*scan_file(io.BytesIO(data), len(data)))
    assert [*offsets, len(data)] == [sum(lengths[:n]) for n in range(len(lengths) + 1)]
    assert (target_uris[0], target_uris[-1], lengths[-1]) == ("x", "x", len(record))


def test_locates_corruption_and_skips_matching_subtrees(spark, tmp_path, monkeypatch):
    original = tmp_path / "original"
    replica = tmp_path / "replica"
    pages_df = spark.createDataFrame(edge_case_pages(), PAGES).repartition(4)
    records = sorted(
        write_warc(pages_df, str(original), NOW).collect(),
        key=lambda record: record[1:],
    )
    corrupted, truncated, missing, intact = (
        [r for r in records if r.file == file.name]
        for file in sorted(original.iterdir())
    )
    shutil.copytree(original, replica, ignore=shutil.ignore_patterns(missing[0].file))
    with (replica / corrupted[0].file).open("r+b") as file:
        for record, relative_offset in (
            (corrupted[2], 0),
            (corrupted[7], 40),
            (corrupted[8], 40),
        ):
            file.seek(record.offset + relative_offset)
            file.write(b"rot")
    with (replica / truncated[0].file).open("r+b") as file:
        file.truncate(truncated[-2].offset + 30)
    (replica / "stray.warc").touch()

    trees = [
        FixityTree.build(spark, str(directory), f"{directory}-tree")
        for directory in (original, replica)
    ]
    # Corrupt the intact file's leaf digests so that the audit reports them if it fails to prune that subtree.
    *inner_levels, leaves_df = map(trees[1].nodes, range(len(TREE_LEVELS) + 1))
    leaves_df = leaves_df.withColumn(
        "digest", when(col("file") == intact[0].file, "0").otherwise(col("digest"))
    )
    monkeypatch.setattr(
        trees[1], "nodes", lambda depth: [*inner_levels, leaves_df][depth]
    )
    expected = [
        (r.file, r.offset, "altered")
        for r in (corrupted[2], corrupted[7], corrupted[8], truncated[-2])
    ]
    expected += [(r.file, r.offset, "missing") for r in (truncated[-1], *missing)] + [
        ("stray.warc", 0, "unexpected")
    ]
    findings = locate_corruption(*trees).collect()
    assert sorted(row[:3] for row in findings) == sorted(expected)
    assert all(row.record_id for row in findings if row.finding != "unexpected")
    assert (
        locate_corruption(trees[0], FixityTree(spark, f"{original}-tree")).collect()
        == []
    )


def test_audit_of_empty_collections_returns_no_findings(spark, tmp_path):
    assert write_warc(spark.createDataFrame([], PAGES), str(tmp_path), NOW).isEmpty()
    assert audit_replica(spark, str(tmp_path), str(tmp_path)).collect() == []
