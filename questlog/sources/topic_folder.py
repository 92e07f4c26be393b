"""A topic kept as a folder of Parquet files, read as a stream by message offsets.

Spark's own file streams count files. Here a micro-batch ends after a number of
messages, wherever in a file that is, and the checkpoint holds the next offset of
each topic partition, as it does with a broker.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
_TYPES = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("timestampType", pa.int32()),
])


@dataclass
class Messages(InputPartition):
    """Messages of one topic partition from offset ``start`` up to ``stop``, and the row groups that have them."""

    name: str
    start: int
    stop: int
    groups: list[tuple[str, int]]


@dataclass
class Backlog:
    """Which row groups hold which offsets of each topic partition."""

    folder: str
    seen: set[str] = field(default_factory=set)
    #: First and last offset, file and number of each row group, by ``topic/partition``.
    groups: dict[str, list[tuple[int, int, str, int]]] = field(default_factory=lambda: defaultdict(list))

    def refresh(self) -> None:
        """Take in new files. Only their positions are read, once for each file."""
        files, root = fs.FileSystem.from_uri(self.folder) if "://" in self.folder else (fs.LocalFileSystem(), self.folder.removeprefix("file:"))
        for info in files.get_file_info(fs.FileSelector(root, allow_not_found=True)):
            if info.path in self.seen or not info.base_name.endswith(".parquet") or info.base_name.startswith(("_", ".")):
                continue
            self.seen.add(info.path)
            with files.open_input_file(info.path) as source:
                file = pq.ParquetFile(source)
                for group in range(file.num_row_groups):
                    places = file.read_row_group(group, ["topic", "partition", "offset"]).group_by(["topic", "partition"])
                    for row in places.aggregate([("offset", "min"), ("offset", "max")]).to_pylist():
                        self.groups[f"{row['topic']}/{row['partition']}"].append((row["offset_min"], row["offset_max"], info.path, group))
        for groups in self.groups.values():
            groups.sort()

    def read(self, name: str, start: int, stop: int | None, groups: list[tuple[str, int]], columns: list[str]) -> Iterator[pa.Table]:
        """The messages of each row group within the offsets, in their order."""
        files = fs.FileSystem.from_uri(self.folder)[0] if "://" in self.folder else fs.LocalFileSystem()
        topic, partition = name.rsplit("/", 1)
        for path, group in groups:
            with files.open_input_file(path) as source:
                rows = pq.ParquetFile(source).read_row_group(group, columns)
            wanted = pc.and_(pc.equal(rows["partition"], int(partition)), pc.greater_equal(rows["offset"], start))
            wanted = pc.and_(wanted, pc.equal(pc.fill_null(rows["topic"], "None"), topic))
            if stop is not None:
                wanted = pc.and_(wanted, pc.less(rows["offset"], stop))
            yield rows.filter(wanted).sort_by("offset")

    def after(self, name: str, start: int, count: int) -> int:
        """The offset that follows the next ``count`` messages from ``start`` on."""
        ahead: list[int] = []
        for low, high, path, group in self.groups[name]:
            if high < start:
                continue
            if len(ahead) >= count and ahead[count - 1] < low:
                break
            (rows,) = self.read(name, start, None, [(path, group)], ["topic", "partition", "offset"])
            ahead = sorted([*ahead, *rows["offset"].to_pylist()])[:count]
        return ahead[-1] + 1 if ahead else start


class MessageReader(DataSourceStreamReader):
    """Plans micro-batches of at most ``most`` messages, a fair share from each topic partition."""

    def __init__(self, folder: str, most: int | None, latest: bool):
        self.backlog, self.most, self.latest = Backlog(folder), most, latest
        self.planned: dict[str, int] | None = None
        self.turn = 0

    def _ends(self) -> dict[str, int]:
        self.backlog.refresh()
        return {name: max(high for _, high, _, _ in groups) + 1 for name, groups in sorted(self.backlog.groups.items())}

    def initialOffset(self) -> dict:
        return self._ends() if self.latest else {}

    def latestOffset(self) -> dict:
        # After a restart Spark first plans its last batch again, which sets where to go on.
        position = dict(self.initialOffset() if self.planned is None else self.planned)
        ends = self._ends()
        waiting = [name for name, end in ends.items() if position.get(name, 0) < end]
        if not self.most:
            position |= {name: ends[name] for name in waiting}
        elif waiting:
            first, left = self.turn % len(waiting), self.most
            self.turn += 1
            for i, name in enumerate(waiting[first:] + waiting[:first]):
                share = -(-left // (len(waiting) - i))
                if not share:
                    break
                position[name] = self.backlog.after(name, position.get(name, 0), share)
                left -= share
        self.planned = dict(sorted(position.items()))
        return self.planned

    def partitions(self, start: dict, end: dict) -> list[Messages]:
        if self.planned is None:
            self.planned = end
            self.backlog.refresh()
        found = []
        for name, stop in end.items():
            first = start.get(name, 0)
            groups = [(path, group) for low, high, path, group in self.backlog.groups[name] if high >= first and low < stop]
            if first < stop and groups:
                found.append(Messages(name, first, stop, groups))
        return found

    def read(self, partition: Messages) -> Iterator[pa.RecordBatch]:
        for rows in self.backlog.read(partition.name, partition.start, partition.stop, partition.groups, _TYPES.names):
            yield from rows.select(_TYPES.names).cast(_TYPES).to_batches(max_chunksize=10_000)


class TopicFolder(DataSource):
    """``readStream`` format ``topic_folder`` with the options ``path``, ``max_per_batch`` and ``starting``."""

    @classmethod
    def name(cls) -> str:
        return "topic_folder"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> MessageReader:
        most = int(self.options.get("max_per_batch", 0)) or None
        return MessageReader(self.options["path"], most, self.options.get("starting") == "latest")
