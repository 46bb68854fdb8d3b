"""Read and write web pages as WARC 1.1 archives (ISO 28500), with one gzip member per record.

Tasks open files through ``pyarrow.fs``, so an archive can be stored on any shared file system accessible
to both PyArrow and Spark.
"""

from spendloom.llm.warc.reader import read_manifest, read_warc
from spendloom.llm.warc.writer import ArchiveLayout, write_warc

__all__ = ["ArchiveLayout", "read_manifest", "read_warc", "write_warc"]
