"""Delivered archives in the landing folder: routing, unpacking and reading shards.

The landing folder is read as a whole-file table (``path``, ``modificationTime``,
``length``, ``content``), the shape of ``spark.read.format("binaryFile")``.
Routing is a column expression on the file name. Unpacking runs on the
executors in ``mapInPandas``: each archive row is opened in memory and its
gzip CSV shards, still packed, spread over tasks, which parse them in chunks into
Arrow batches. The driver never sees file bytes. Columns are aligned by header name, never by position.

Member names are checked before anything is read: a member whose path is
absolute or has a ``..`` segment would escape the extraction folder and is
rejected.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import tarfile
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiltwatch.functions.shipping import ship_with_tasks
from tiltwatch.sources.tables import GAME_LOG_COLUMNS, LABEL_COLUMNS

ship_with_tasks(__name__)

# The marker in a file name that routes it to the event log; other files hold labels.
EVENT_MARKER = "traindata"
SHARD_SUFFIX = ".csv.gz"
LABEL_FILE = "train_labeld.csv"

SHARD_SCHEMA = T.StructType(
    [T.StructField("shard", T.StringType())] + [T.StructField(c, T.StringType()) for c in GAME_LOG_COLUMNS]
)
LABEL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LABEL_COLUMNS])
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("lines", T.LongType()),
    ]
)

# Rows per parsed chunk handed to Arrow.
CHUNK_ROWS = 50_000


def file_name(path: Column) -> Column:
    """Last path segment of a file URI."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def route(files: DataFrame) -> DataFrame:
    """Add ``route``: 'events' for event archives, 'labels' for other visible files, NULL for hidden ones."""
    name = file_name(F.col("path"))
    hidden = name.startswith(".")
    return files.withColumn(
        "route",
        F.when(hidden, F.lit(None).cast("string"))
        .when(name.contains(EVENT_MARKER), F.lit("events"))
        .otherwise(F.lit("labels")),
    )


def escapes_folder(member: str) -> bool:
    """True when extracting ``member`` would land outside the extraction folder."""
    if member.startswith("/") or member.startswith("\\") or (len(member) > 1 and member[1] == ":"):
        return True
    parts = member.replace("\\", "/").split("/")
    return ".." in parts


def _members(path: str, content: bytes) -> Iterator[tuple[str, callable]]:
    """Yield (stored member name, opener) for each file member of a zip or tar.gz archive."""
    buf = io.BytesIO(content)
    lower = path.lower()
    if lower.endswith(".zip"):
        with zipfile.ZipFile(buf) as z:
            for info in z.infolist():
                if info.is_dir():
                    continue
                yield info.filename, (lambda i=info: z.open(i))
    elif lower.endswith(".tar.gz") or lower.endswith(".tgz"):
        with tarfile.open(fileobj=buf, mode="r:gz") as t:
            for m in t:
                if not m.isfile():
                    continue
                yield m.name, (lambda m=m: t.extractfile(m))


def _read_csv_chunks(stream, columns: tuple[str, ...]) -> Iterator[tuple[pd.DataFrame, list[str]]]:
    """Parse a CSV stream with one header line into chunks aligned to ``columns``.

    Values stay text exactly as delivered; only empty fields become NULL.
    Fields beyond the header's columns are ignored, on any line.
    """
    reader = pd.read_csv(
        stream,
        dtype=str,
        keep_default_na=False,
        na_values=[""],
        quotechar='"',
        index_col=False,
        usecols=lambda column: True,  # without a choice of columns, longer lines stop the parser
        chunksize=CHUNK_ROWS,
        skip_blank_lines=True,
    )
    for chunk in reader:
        header = list(chunk.columns)
        aligned = chunk.reindex(columns=list(columns))
        yield aligned.astype(object).where(aligned.notna(), None), header


def _shard_name(member: str) -> str:
    return posixpath.basename(member.replace("\\", "/"))[: -len(SHARD_SUFFIX)]


def _is_shard(member: str) -> bool:
    base = posixpath.basename(member.replace("\\", "/"))
    return base.endswith(SHARD_SUFFIX) and not base.startswith(".")


def _member_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            for member, opener in _members(path, bytes(content)):
                data = None
                if _is_shard(member) and not escapes_folder(member):
                    with opener() as raw:
                        data = raw.read()
                yield pd.DataFrame({"path": [path], "member": [member], "data": [data]})


def _shard_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for members in batches:
        for member, data in zip(members["member"], members["data"]):
            with gzip.open(io.BytesIO(data), "rt", encoding="utf-8-sig", newline="") as text:
                for chunk, _ in _read_csv_chunks(text, GAME_LOG_COLUMNS):
                    chunk.insert(0, "shard", _shard_name(member))
                    yield chunk


def _label_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            for member, opener in _members(path, bytes(content)):
                base = posixpath.basename(member.replace("\\", "/"))
                if escapes_folder(member) or base != LABEL_FILE:
                    continue
                with opener() as raw, io.TextIOWrapper(raw, encoding="utf-8-sig", newline="") as text:
                    for chunk, _ in _read_csv_chunks(text, LABEL_COLUMNS):
                        yield chunk


def _member_report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    expected = list(GAME_LOG_COLUMNS)
    for members in batches:
        out = []
        for path, member, data in zip(members["path"], members["member"], members["data"]):
            if data is None:
                out.append((path, member, "rejected_path" if escapes_folder(member) else "not_shard", None))
                continue
            lines, header = 0, None
            with gzip.open(io.BytesIO(data), "rt", encoding="utf-8-sig", newline="") as text:
                for chunk, cols in _read_csv_chunks(text, GAME_LOG_COLUMNS):
                    lines += len(chunk)
                    header = cols
            if header is None:
                with gzip.open(io.BytesIO(data), "rt", encoding="utf-8-sig", newline="") as text:
                    header = list(pd.read_csv(text, dtype=str, nrows=0).columns)
            if not set(expected) <= set(header):
                status = "missing_columns"
            elif set(header) - set(expected):
                status = "extra_columns"
            elif header != expected:
                status = "reordered"
            else:
                status = "ok"
            out.append((path, member, status, lines))
        yield pd.DataFrame(out, columns=["path", "member", "status", "lines"]).astype({"lines": "Int64"})


def _spread(files: DataFrame) -> DataFrame:
    """One archive per task where possible: hash the file rows over the shuffle partitions."""
    return files.repartition("path")


def archive_members(files: DataFrame) -> DataFrame:
    """Each member of the event archives, spread over tasks; ``data`` holds the gzip bytes of shards, else NULL."""
    archives = route(files).where(F.col("route") == "events").select("path", "content")
    members = _spread(archives).mapInPandas(_member_rows, "path string, member string, data binary")
    return members.repartition("path", "member")


def read_event_shards(files: DataFrame) -> DataFrame:
    """Every data line of every shard in the event archives, as (shard, nine log columns)."""
    return archive_members(files).where(F.col("data").isNotNull()).mapInPandas(_shard_rows, SHARD_SCHEMA)


def read_delivered_labels(files: DataFrame) -> DataFrame:
    """Label lines from ``train_labeld.csv`` members of the non-event archives."""
    archives = route(files).where(F.col("route") == "labels").select("path", "content")
    return _spread(archives).mapInPandas(_label_rows, LABEL_SCHEMA)


def shard_report(files: DataFrame) -> DataFrame:
    """One row per member of every event archive: status and data lines of shards read."""
    return archive_members(files).mapInPandas(_member_report, REPORT_SCHEMA)
