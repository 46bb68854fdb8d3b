"""Pure-Python reference parser that reads CSV records sequentially from the start of a raw file."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

from tests.support import plain_csv
from tests.support.tables import read_rows

_FIELD = rb'(?:"(?:[^"]|"")*+"|(?:(?!\r\n)[^",\n])*+)'
_WELL_FORMED_RECORD = re.compile(rb"(%b(?:,%b)*+)(?:\r?\n|\Z)" % (_FIELD, _FIELD))
_LINE = re.compile(rb"([^\n]*?)(?:\r?\n|\Z)")


class Record(NamedTuple):
    first_line: int
    n_lines: int
    n_fields: int | None
    status: str
    valid_utf8: bool
    text: str


def parse_records(content: bytes) -> Iterator[Record]:
    content = content.removeprefix(b"\xef\xbb\xbf")
    offset = 0
    line_no = 1
    n_columns = None
    while offset < len(content):
        match = _WELL_FORMED_RECORD.match(content, offset)
        n_fields = match and len(plain_csv.fields(match[1].decode(errors="replace")))
        if not match or (b"\n" in match[1] and n_columns and n_fields > n_columns):
            match = _LINE.match(content, offset)
            n_fields = None
            status = "bad_quotes"
        elif line_no == 1:
            status, n_columns = "header", n_fields
        elif not match[1]:
            status = "empty"
        else:
            status = (
                "ok"
                if n_columns in (None, n_fields)
                else "long" if n_fields > n_columns else "short"
            )
        n_lines = match[1].count(b"\n") + 1
        yield Record(
            line_no,
            n_lines,
            n_fields,
            status,
            plain_csv.is_utf8(match[1]),
            match[1].decode(errors="replace"),
        )
        offset, line_no = match.end(), line_no + n_lines


def numbered_records(files: Mapping[str, bytes]) -> list[tuple]:
    return [
        (name, n, *record)
        for name, content in files.items()
        for n, record in enumerate(parse_records(content), 1)
    ]


def bronze_rows(files: Mapping[str, bytes]) -> Iterator[dict]:
    for name, content in files.items():
        loadable_records = [
            record
            for record in parse_records(content)
            if record.status in ("header", "ok", "short")
        ]
        if (
            name.lower().endswith(".csv")
            and loadable_records
            and loadable_records[0].status == "header"
        ):
            yield from plain_csv.bronze_rows(
                {name: [record.text.encode() for record in loadable_records]}
            )


def read_downloads(data_dir: str) -> dict[str, bytes]:
    files = defaultdict(bytes)
    for block in sorted(
        read_rows(data_dir, "csv_blocks"), key=lambda block: block["block_no"]
    ):
        files[block["file_path"]] += block["raw_bytes"]
    return files


def write_landing_files(files: Mapping[str, bytes], landing_dir: Path) -> str:
    landing_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (landing_dir / name).write_bytes(content)
    return str(landing_dir)
