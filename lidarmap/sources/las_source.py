"""LAS files as a Spark data source: ``spark.read.format("las_points").load(folder)``.

Register it once a session with ``spark.dataSource.register(LasPointSource)``. Give
``.schema("x double, y double")`` to decode only some of the columns.

Files are planned by size alone, like Parquet files: large ones are cut into byte ranges
and small ones share a task. The task that gets a range reads the file's header itself and
decodes the records that begin in the range, so planning opens no file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lidarmap.sources import las_files as LF


@dataclass
class ByteRange:
    """The bytes [start, stop) of a file that is ``length`` bytes long."""

    path: str
    length: int
    start: int
    stop: int


@dataclass
class FileRanges(InputPartition):
    """What one task reads."""

    ranges: list[ByteRange]


def plan_ranges(files: list[tuple[str, int]], split_bytes: int) -> list[FileRanges]:
    """Share out files, given by path and length, over tasks of at most about ``split_bytes`` each."""
    tasks, room = [FileRanges([])], split_bytes
    for path, length in files:
        for start in range(0, length, split_bytes):
            part = ByteRange(path, length, start, min(start + split_bytes, length))
            if part.stop - part.start > room and tasks[-1].ranges:
                tasks.append(FileRanges([]))
                room = split_bytes
            tasks[-1].ranges.append(part)
            room -= part.stop - part.start
    return tasks


class LasPointSource(DataSource):
    """Point records of all LAS files under a folder.

    Options: ``path``, the folder; ``splitBytes``, how much one task reads (64 MiB);
    ``mode``, which is ``permissive`` (files that cannot be read give no points) or
    ``failfast`` (they end the job with an error that names the file and the reason).
    """

    @classmethod
    def name(cls) -> str:
        return "las_points"

    def schema(self) -> str:
        return LF.SPARK_POINT_SCHEMA

    def reader(self, schema: StructType) -> LasPointReader:
        return LasPointReader(dict(self.options), schema)


class LasPointReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        options = {name.lower(): value for name, value in options.items()}
        if "path" not in options:
            raise ValueError("las_points needs the folder to read: load(folder)")
        for field in to_arrow_schema(schema):
            if field.name not in LF.POINT_SCHEMA.names or field.type != LF.POINT_SCHEMA.field(field.name).type:
                raise ValueError(f"las_points has no column {field.name} of type {field.type}; it has {LF.SPARK_POINT_SCHEMA}")
        self.folder = options["path"]
        self.split_bytes = int(options.get("splitbytes", 64 << 20))
        self.strict = options.get("mode", "permissive").lower() == "failfast"
        self.columns = schema.names

    def partitions(self) -> list[FileRanges]:
        filesystem, root = LF.filesystem_of(self.folder)
        shown = f"file:{root}" if isinstance(filesystem, pafs.LocalFileSystem) else self.folder
        found = filesystem.get_file_info(pafs.FileSelector(root, recursive=True))
        files = [
            (shown.rstrip("/") + info.path[len(root.rstrip("/")):], info.size)
            for info in found if info.is_file and info.extension.lower() in ("las", "laz")
        ]
        return plan_ranges(sorted(files), self.split_bytes)

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        for part in partition.ranges:
            with LF.open_las(part.path) as file:
                header = LF.parse_header(LF.read_head(file, part.length), part.length) | {"path": part.path}
                if header["reason"] and self.strict:
                    raise ValueError(f"cannot read {part.path}: {header['reason']}")
                if header["reason"]:
                    continue

                def records_before(byte: int) -> int:
                    whole = -((header["data_offset"] - byte) // header["record_length"])
                    return min(max(whole, 0), header["point_count"])

                yield from LF.decode_records(file, header, records_before(part.start), records_before(part.stop), self.columns)
