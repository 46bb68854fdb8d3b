"""Pure-Python reference implementation of the CSV loaders, parsing one character at a time."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pandas._libs.parsers import STR_NA_VALUES

from tests.support.tables import read_rows

CsvFiles = Mapping[str, Sequence[bytes]]


def read_csv_files(data_dir: str, prefix: str = "") -> CsvFiles:
    files = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, "csv_records"), key=lambda row: row["record_no"]
    ):
        if row["file_path"].startswith(prefix):
            files[row["file_path"]].append(row["raw_record"])
    return files


def fields(text: str, separator: str = ",") -> list[str | None]:
    """Split a record into field values, returning None for each unquoted empty field."""
    raw_fields, in_quotes = [""], False
    for character in text:
        in_quotes ^= character == '"'
        if character == separator and not in_quotes:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    return [
        f[1:].removesuffix('"').replace('""', '"') if f.startswith('"') else f or None
        for f in raw_fields
    ]


def is_utf8(record: bytes) -> bool:
    return record.decode(errors="ignore").encode() == record


def parse_header(records: Sequence[bytes], separator: str = ",") -> list[str]:
    return [
        name or ""
        for name in fields(records[0].decode("utf-8-sig", errors="replace"), separator)
    ]


def to_snake_case(name: str) -> str:
    return "_".join(
        re.findall("[a-z0-9]+", name.lower().translate(str.maketrans("áéíóú", "aeiou")))
    )


def normalize_simple_name(name: str) -> str:
    return "_".join(name.lower().split(" ")).strip()


def iter_loadable_rows(
    records: Sequence[bytes], names: Sequence[str], separator: str = ","
) -> Iterator[dict]:
    for record in records[1:]:
        values = fields(record.decode(errors="replace"), separator)
        if record and record.count(b'"') % 2 == 0 and len(values) <= len(names):
            yield dict.fromkeys(names) | dict(zip(names, values))


def without_missing(row: dict) -> dict:
    return {
        name: None if value in STR_NA_VALUES else value for name, value in row.items()
    }


def raw_rows(files: CsvFiles, columns: Sequence[str]) -> Iterator[dict]:
    for path, records in files.items():
        names = [name.lower() for name in parse_header(records)]
        if sorted(names) == sorted(columns):
            for row in iter_loadable_rows(
                [records[0], *filter(is_utf8, records[1:])], names
            ):
                yield {"file_path": path, **without_missing(row)}


def bronze_rows(files: CsvFiles) -> Iterator[dict]:
    for path, records in files.items():
        names = [to_snake_case(name) for name in parse_header(records)]
        if "key_value" in names and len(set(names)) == len(names):
            for row in iter_loadable_rows(records, names):
                yield {"file_path": path, **row}
