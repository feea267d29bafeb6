"""Detect CSV record boundaries in parallel, without writing an intermediate copy of the extract.

Only the first and last lines of a multiline record have an odd number of quotes. A read-only pass counts these "odd
lines" per input split to determine whether each split starts inside a quoted value. If there are none, every line is a
record. If few lines belong to multiline records, only those are shuffled and merged. Otherwise each task merges the
lines it reads, and only fragments that cross a split boundary are shuffled. Both strategies produce the same records.
"""

from contextlib import suppress
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallywright.functions.literals import literal, is_in
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.sources.csv_joining import FRAGMENT_SCHEMA, join_lines

MAX_BROADCAST_LINES = 200_000

_INSIDE_QUOTES = '(?>[^"]*)(?:""(?>[^"]*))*+'
FIELD = f'(?>"{_INSIDE_QUOTES}"|[^,"]*)'

_HAS_ODD_QUOTE_COUNT = """contains(text, '"') AND (octet_length(text) - octet_length(replace(text, '"'))) % 2 = 1"""
_OPENS_QUOTED_VALUE = "text RLIKE " + literal(rf'\A(?:{FIELD},)*+"{_INSIDE_QUOTES}\z')
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# The JVM does not JIT-compile methods above this size, which the generated code for a wide extract would exceed.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class InvalidExtractError(ValueError):
    """Raised when an extract file or folder is invalid and cannot be loaded."""


@dataclass(frozen=True)
class _SplitInfo:
    """Line range and quoting state of one input split.

    ``begun_in`` is set if the split starts mid-record, and identifies the split where that record began.
    ``header`` is the first line of the part file, set only on its first split. ``odd`` lists each line with an odd
    quote count and whether it opens a quoted value, or is ``None`` if there are too many to collect.
    """

    part: str
    split: int
    first_line: int
    last_line: int
    odd_lines: int
    odd: list[tuple[int, bool]] | None
    header: bytes | None
    begun_in: int | None

    @property
    def starts_inside(self) -> bool:
        return self.begun_in is not None

    @property
    def ends_inside(self) -> bool:
        return self.starts_inside != self.odd_lines % 2


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each line's ``text``, ``part`` and ``split``, with a unique ``line`` ID that is consecutive within a split.

    Spark sizes splits by the cores available when a job starts. The read uses a copy of the session with the minimum
    partition count pinned, so that splits and line IDs stay the same across jobs as executors are added or removed.
    """
    settings = {
        _MIN_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism),
        **_CODEGEN_CONF,
        **spark.conf.getAll,
    }
    return project(
        _create_session_with_conf(spark, frozenset(settings.items())).read.text(
            pattern, lineSep="\n"
        ),
        part="_metadata.file_name",
        split="_metadata.file_block_start",
        split_bytes="_metadata.file_block_length",
        line="monotonically_increasing_id()",
        text="value",
    )


def assemble_records(
    lines: DataFrame, part_sizes: list[int], source: str
) -> tuple[set[bytes], DataFrame]:
    """Return the distinct part file headers and the data records, each with the position of its first line."""
    splits = _scan_splits(lines, sum(part_sizes), source)
    if len(first_splits := [split for split in splits if split.split == 0]) < max(
        len(part_sizes), 1
    ):
        raise InvalidExtractError(f"{source} has no header, or a part without one")

    lines = lines.drop("split_bytes")
    records, headers = lines, {bytes(split.header) for split in first_splits}
    if multiline := [
        split for split in splits if split.odd_lines or split.starts_inside
    ]:
        spans = _collect_multiline_spans(multiline, source)
        records = (
            _merge_lines_by_spans(lines, spans)
            if spans
            else _merge_lines_in_tasks(lines, multiline, len(splits))
        )
    is_header = is_in("line", [split.first_line for split in first_splits])
    if any(header.count(b'"') % 2 for header in headers):
        headers = {
            bytes(text)
            for (text,) in records.filter(is_header)
            .selectExpr("binary(text)")
            .collect()
        }
    return headers, records.filter(f"NOT {is_header}")


@lru_cache(maxsize=1)
def _create_session_with_conf(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings:
        # Application-level configs cannot be set on a session, and already apply to the new one.
        with suppress(AnalysisException):
            if session.conf.get(key, None) != value:
                session.conf.set(key, value)
    return session


def _scan_splits(lines: DataFrame, size: int, source: str) -> list[_SplitInfo]:
    max_odd_lines = f"max(split_bytes) * {literal(MAX_BROADCAST_LINES / max(size, 1))}"
    split_stats = summarize(
        extend(
            lines,
            odd_line=f"if({_HAS_ODD_QUOTE_COUNT}, struct(line, {_OPENS_QUOTED_VALUE}), NULL)",
        ),
        ["part", "split"],
        first_line="min(line)",
        last_line="max(line)",
        odd_lines="count(odd_line)",
        odd=f"if(count(odd_line) <= {max_odd_lines}, sort_array(collect_list(odd_line)), NULL)",
        header="binary(min_by(text, line) FILTER (WHERE split = 0))",
    )
    splits = []
    for part, part_rows in groupby(sorted(split_stats.collect()), attrgetter("part")):
        begun_in = None
        for row in part_rows:
            splits.append(split := _SplitInfo(*row, begun_in))
            if split.odd_lines:
                begun_in = split.split if split.ends_inside else None
        if begun_in is not None:
            raise InvalidExtractError(
                f"{source} ({part}) has a stray or unclosed quote"
            )
    return splits


def _collect_multiline_spans(
    multiline_splits: list[_SplitInfo], source: str
) -> list[tuple[int, int, int]] | None:
    """Return (record ID, first line, last line) per multiline record and split, or None if too large to broadcast."""
    if any(split.odd is None for split in multiline_splits):
        return None
    spans, odd_lines_seen = [], 0
    for split in multiline_splits:
        if not all(opens for _, opens in split.odd[split.starts_inside :: 2]):
            raise InvalidExtractError(
                f"{source} ({split.part}) has a stray or unclosed quote"
            )
        odd_line_ids = [line for line, _ in split.odd]
        boundaries = (
            [split.first_line] * split.starts_inside
            + odd_line_ids
            + [split.last_line] * split.ends_inside
        )
        spans += [
            ((odd_lines_seen + i) // 2, *boundaries[i : i + 2])
            for i in range(0, len(boundaries), 2)
        ]
        odd_lines_seen += split.odd_lines
    return (
        spans
        if sum(last - first + 1 for _, first, last in spans) <= MAX_BROADCAST_LINES
        else None
    )


def _merge_lines_by_spans(
    lines: DataFrame, spans: list[tuple[int, int, int]]
) -> DataFrame:
    record_by_line = {
        line: record for record, first, last in spans for line in range(first, last + 1)
    }
    lookup = _broadcast_table(
        lines,
        pa.table(
            {"line": list(record_by_line), "record": list(record_by_line.values())}
        ),
    )
    return stack(
        [
            lines.join(lookup, "line", "anti"),
            _whole(lines.join(lookup, "line"), "record"),
        ]
    )


def _merge_lines_in_tasks(
    lines: DataFrame, multiline_splits: list[_SplitInfo], n_splits: int
) -> DataFrame:
    def broadcast_splits(splits: list[_SplitInfo]) -> DataFrame:
        """Broadcast the split metadata, which is smaller than the split list Spark already holds for the scan."""
        schema = pa.schema(
            {"part": pa.string(), "split": pa.int64(), "begun_in": pa.int64()}
        )
        return _broadcast_table(
            lines, pa.Table.from_pylist(list(map(vars, splits)), schema)
        )

    def merge_within_splits(splits: list[_SplitInfo]) -> DataFrame:
        selected = lines.join(broadcast_splits(splits), ["part", "split"])
        flagged = extend(
            selected,
            is_odd=_HAS_ODD_QUOTE_COUNT,
            opens=f"is_odd AND {_OPENS_QUOTED_VALUE}",
            bytes="binary(text)",
        )
        return extend(
            flagged.drop("text").mapInArrow(join_lines, FRAGMENT_SCHEMA),
            text="string(bytes)",
        )

    record_dfs = [merge_within_splits(multiline_splits).filter("begun_in IS NULL")]
    if fragmented_splits := [
        split for split in multiline_splits if split.starts_inside or split.ends_inside
    ]:
        record_dfs.append(
            _whole(
                merge_within_splits(fragmented_splits).filter("begun_in IS NOT NULL"),
                "begun_in",
            )
        )
    if len(multiline_splits) < n_splits:
        record_dfs.append(
            lines.join(broadcast_splits(multiline_splits), ["part", "split"], "anti")
        )
    return stack(df.select(lines.columns) for df in record_dfs)


def _whole(pieces: DataFrame, record: str) -> DataFrame:
    grouped = summarize(
        pieces,
        ["part", record],
        pieces="sort_array(collect_list(struct(split, line, text)))",
    )
    start_position = {name: f"pieces[0].{name}" for name in ("split", "line")}
    return project(
        grouped, "part", **start_position, text=r"array_join(pieces.text, '\n')"
    )


def _broadcast_table(lines: DataFrame, table: pa.Table) -> DataFrame:
    return broadcast(lines.sparkSession.createDataFrame(table))
