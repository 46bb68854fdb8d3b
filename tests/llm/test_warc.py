"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib
import io
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from spendloom.errors import ConcurrentWriteError, MissingInputError
from spendloom.llm.warc import (
    ArchiveLayout,
    read_manifest,
    read_warc,
    write_warc,
    writer,
)
from spendloom.llm.warc.records import (
    DamagedArchiveError,
    PageRef,
    build_response_record,
    parse_records,
)
from spendloom.runtime import BROADCAST_BYTES, session_setting
from spendloom.sources.files import HadoopFiles
from tests.llm.support import random_text, with_colliding_columns
from tests.support.tables import assert_rows, frame, collect_rows

LAYOUT = ArchiveLayout(file_bytes=4000, min_shards=3)
PAGES = [
    (n, f"http://host{n % 7}.example/{n}", random_text(random.Random(n % 25), 60))
    for n in range(40)
]


def make_pages_df(spark, rows):
    return with_colliding_columns(
        frame(spark, "page_id long, url string, html string", rows)
    )


def read_archives(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive") / "crawl 1")
    write_warc(make_pages_df(spark, PAGES), archive_dir, LAYOUT)
    return archive_dir


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    files = read_archives(archive)
    records = [
        record.fields
        for data in files.values()
        for record in parse_records(io.BytesIO(gzip.decompress(data)))
    ]
    response_ids = {
        fields["WARC-Record-ID"]
        for fields in records
        if fields["WARC-Type"] == "response"
    }

    assert [
        f["WARC-Target-URI"] for f in records if f["WARC-Type"] != "warcinfo"
    ] == sorted(url for _, url, _ in PAGES)
    assert len(response_ids) == 25
    assert {
        fields["WARC-Refers-To"]
        for fields in records
        if fields["WARC-Type"] == "revisit"
    } < response_ids
    assert len(files) > LAYOUT.min_shards
    assert max(map(len, files.values())) <= LAYOUT.file_bytes
    assert_rows(
        read_manifest(spark, archive).select("file", "n_bytes", "sha256"),
        [
            (name, len(data), hashlib.sha256(data).hexdigest())
            for name, data in files.items()
        ],
    )


def test_uncommitted_write_is_not_visible_and_retry_is_byte_identical(
    spark, archive, tmp_path, monkeypatch
):
    shuffled_df = make_pages_df(spark, PAGES[::-1]).repartition(5)
    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(HadoopFiles, "move", lambda *_: False)
        write_warc(shuffled_df, str(tmp_path), LAYOUT)
    with pytest.raises(MissingInputError):
        read_warc(spark, str(tmp_path))

    write_warc(shuffled_df, str(tmp_path), LAYOUT)
    assert read_archives(tmp_path) == read_archives(archive)
    with pytest.raises(ConcurrentWriteError, match="already"):
        write_warc(shuffled_df, str(tmp_path), LAYOUT)

    next(tmp_path.glob("*.warc.gz")).write_bytes(gzip.compress(b""))
    with pytest.raises(PythonException, match="holds 0 pages"):
        collect_rows(read_warc(spark, str(tmp_path)))


def test_payloads_are_compressed_and_shuffled_once_without_broadcast(
    spark, archive, tmp_path, monkeypatch, capsys
):
    write_shards = writer._write_shards

    def explain_and_write_shards(records_df, *args):
        records_df.explain("formatted")
        return write_shards(records_df, *args)

    monkeypatch.setattr(writer, "_write_shards", explain_and_write_shards)
    auto_broadcast_key = "spark.sql.autoBroadcastJoinThreshold"
    with session_setting(spark, BROADCAST_BYTES, -1), session_setting(
        spark, auto_broadcast_key, -1
    ):
        write_warc(make_pages_df(spark, PAGES), str(tmp_path), LAYOUT)

    shuffled_columns = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    )
    assert (shuffled_columns.count("payload#"), shuffled_columns.count("record#")) == (
        0,
        1,
    )
    assert read_archives(tmp_path) == read_archives(archive)


def test_revisit_does_not_replace_different_payload_with_same_id_and_url(
    spark, tmp_path, either_scale
):
    write_warc(
        make_pages_df(
            spark, [(1, "u", "a" * 100), (2, "u", "a" * 100), (2, "u", "b" * 101)]
        ),
        str(tmp_path),
        LAYOUT,
    )
    actual_df = read_warc(spark, str(tmp_path)).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert_rows(actual_df, [(1, 100, None), (2, 100, 1), (2, 101, None)])


def test_edge_case_pages_round_trip(spark, tmp_path, either_scale):
    warc_like_html = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = random_text(random.Random(1), 200_000)
    htmls = [
        None,
        "",
        "a" * 99,
        "a" * 99,
        "é" * 50,
        "é" * 50,
        warc_like_html,
        long_html,
    ]
    rows = [
        (n, ["http://a b/\r\nWARC-Type: x", None][n % 2], html)
        for n, html in enumerate(htmls)
    ]
    rows.append(rows[5])
    write_warc(make_pages_df(spark, rows), str(tmp_path), LAYOUT)

    def make_expected_row(page_id, url, html):
        payload = (html or "").encode()
        uri = "http://a%20b/%0D%0AWARC-Type:%20x" if url else f"urn:page:{page_id}"
        record = (
            ("revisit", 4, uri, None)
            if page_id == 5
            else ("response", None, uri, payload)
        )
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record

    assert_rows(
        read_warc(spark, str(tmp_path)).drop("file"),
        [make_expected_row(*row) for row in rows],
    )


def test_pages_with_null_ids_are_archived_and_distributed_across_shards(
    spark, tmp_path, either_scale
):
    null_id_pages = [(None, None, "x" * n) for n in range(60)]
    duplicate_pages = [
        (7, None, "a" * 100),
        (None, None, "a" * 100),
        (None, None, "b" * 101),
        (None, None, "b" * 101),
    ]
    write_warc(
        make_pages_df(spark, null_id_pages + duplicate_pages), str(tmp_path), LAYOUT
    )

    actual_df = read_warc(spark, str(tmp_path)).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert_rows(
        actual_df,
        [
            (7, 100, None),
            (None, 100, 7),
            *((None, n, None) for n in [*range(60), 101, 101]),
        ],
    )
    assert (
        read_manifest(spark, str(tmp_path)).select("shard").distinct().count()
        == LAYOUT.min_shards
    )


def test_corrupted_or_truncated_record_raises():
    record = build_response_record(PageRef(1, None), b"payload", LAYOUT.date).to_bytes()
    for corrupted in (
        record.replace(b"payload\r", b"PAYLOAD\r"),
        record[:-6],
        b"junk" + record,
    ):
        with pytest.raises(DamagedArchiveError):
            list(parse_records(io.BytesIO(corrupted)))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path))
    assert_rows(read_warc(spark, str(tmp_path)), [])
