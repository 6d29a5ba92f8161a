"""XES event logs (IEEE 1849): plain, gzipped or inside ZIP archives, read as Spark tables.

Raw files arrive as rows of ``path, content`` (a landing-folder listing, or
``spark.read.format("binaryFile")``). A small Python step streams each file through an
incremental XML parser, which knows its encoding, and passes its traces on one by one; Spark's own XML
parser (``from_xml``) then turns each trace into typed columns, and the rest is DataFrame
work. Files are independent, so the Python step parallelises across files; gzip and ZIP
are not splittable, so one file is one task, but never more than a few traces of it are in memory.
"""

from __future__ import annotations

import gzip
import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.functions import coerce_numeric
from tracelake.session import bound_batches, pinned, ship_package

# XES attribute element names; each carries ``key`` and ``value`` attributes.
ATTRIBUTE_TAGS = ["string", "date", "float", "int", "boolean", "id"]

_ATTR = T.ArrayType(T.StructType([T.StructField("_key", T.StringType()), T.StructField("_value", T.StringType())]))
EVENT_SCHEMA = T.StructType([T.StructField(tag, _ATTR) for tag in ATTRIBUTE_TAGS])
TRACE_SCHEMA = T.StructType(
    [T.StructField(tag, _ATTR) for tag in ATTRIBUTE_TAGS] + [T.StructField("event", T.ArrayType(EVENT_SCHEMA))]
)

PIECES_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("trace_index", T.IntegerType()),
        T.StructField("trace_xml", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

CHUNK_CHARS = 4_000_000  # trace text handed on at a time

# What damaged, encrypted or unknown content raises when it is opened, unpacked or parsed.
UNREADABLE = (OSError, EOFError, RuntimeError, ValueError, LookupError, zlib.error, lzma.LZMAError, zipfile.BadZipFile, expat.ExpatError, ElementTree.ParseError)

# Standard attribute keys given their own columns.
CASE_KEY = "concept:name"
ACTIVITY_KEY = "concept:name"
TIME_KEY = "time:timestamp"
AMOUNT_KEY = "amount"
RESOURCE_KEY = "org:resource"


def _logs_in(path: str, content: bytes) -> Iterator[tuple[str | None, Callable[[], IO[bytes]]]]:
    """The XML logs of a file, each with a function that opens it for reading: one, or one for each member of an archive."""
    if path.endswith(".zip"):
        archive = zipfile.ZipFile(io.BytesIO(content))
        for name in archive.namelist():
            if name.endswith(".xes"):
                yield name, partial(archive.open, name)
    elif path.endswith(".gz"):
        yield None, lambda: gzip.open(io.BytesIO(content))
    else:
        yield None, lambda: io.BytesIO(content)


def _traces_of(log: IO[bytes]) -> Iterator[str]:
    """The traces of a log one by one, as XML text without namespaces and comments."""
    open_elements: list[ElementTree.Element] = []
    for step, element in ElementTree.iterparse(log, ("start", "end")):
        if step == "start":
            open_elements.append(element)
            continue
        open_elements.pop()
        if len(open_elements) == 1:
            if element.tag.rpartition("}")[2] == "trace":
                for each in element.iter():
                    each.tag = each.tag.rpartition("}")[2]
                    each.attrib = {name: value for name, value in each.attrib.items() if "}" not in name}
                element.tail = None
                yield ElementTree.tostring(element, encoding="unicode")
            open_elements[0].clear()


def split_log_file(path: str, content: bytes) -> Iterator[tuple]:
    """One ``(source_path, member, trace_index, trace_xml, error)`` row per trace of one file.

    A file or archive member that cannot be decompressed or parsed to its end yields a single row with the
    error and no trace, so it contributes no events; the other members of its archive are read all the same.
    """
    try:
        for member, open_log in _logs_in(path, content):
            try:
                with open_log() as log:
                    expat.ParserCreate().ParseFile(log)
            except UNREADABLE as e:
                yield path, member, None, None, f"{type(e).__name__}: {e}"
                continue
            with open_log() as log:
                for i, trace in enumerate(_traces_of(log)):
                    yield path, member, i, trace, None
    except UNREADABLE as e:
        yield path, None, None, None, f"{type(e).__name__}: {e}"


def _split_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = PIECES_SCHEMA.fieldNames()
    rows, size = [], 0
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            for row in split_log_file(path, bytes(content)):
                rows.append(row)
                size += len(row[3] or "")
                if size >= CHUNK_CHARS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
    yield pd.DataFrame(rows, columns=columns)


def xes_files(files: DataFrame, kind: str = "xes") -> DataFrame:
    """Selects log files: ``kind="xes"`` keeps ``.xes`` and ``.xes.gz`` (the gzipped one when a stem has both);
    ``kind="zip"`` keeps ``.zip`` archives. Suffixes are case-sensitive."""
    if kind == "zip":
        return files.where(F.col("path").endswith(".zip"))
    logs = files.where(F.col("path").endswith(".xes") | F.col("path").endswith(".xes.gz"))
    gz_stems = logs.where(F.col("path").endswith(".gz")).select(
        F.expr("substring(path, 1, length(path) - 3)").alias("path")
    )
    return logs.join(gz_stems, "path", "left_anti")


def split_files(files: DataFrame) -> DataFrame:
    """Runs :func:`split_log_file` over every file row, in parallel across files."""
    ship_package(files.sparkSession)
    bound_batches(files.sparkSession)
    return files.select("path", "content").mapInPandas(_split_partition, PIECES_SCHEMA)


def _entries(node: Column) -> Column:
    """All typed attributes of an XML node as ``(key, value)`` structs, first occurrence of a key kept."""
    parts = [
        F.transform(
            F.coalesce(node.getField(tag), F.array().cast(_ATTR)),
            lambda a: F.struct(a.getField("_key").alias("key"), a.getField("_value").alias("value")),
        )
        for tag in ATTRIBUTE_TAGS
    ]
    allv = F.concat(*parts)
    keys = F.transform(allv, lambda e: e.getField("key"))
    return F.filter(allv, lambda e, i: (F.array_position(keys, e.getField("key")) == i + 1) & e.getField("key").isNotNull())


def _attr_map(node: Column, drop: list[str]) -> Column:
    entries = F.filter(_entries(node), lambda e: ~e.getField("key").isin(drop))
    return F.map_from_entries(entries)


def _value(node: Column, key: str) -> Column:
    hits = F.filter(_entries(node), lambda e: e.getField("key") == F.lit(key))
    return F.try_element_at(hits, F.lit(1)).getField("value")


def parse_traces(pieces: DataFrame) -> DataFrame:
    """Parses trace XML with Spark's XML reader into ``source_path, member, case_id, case_attrs, event``."""
    ok = pieces.where(F.col("error").isNull() & F.col("trace_xml").isNotNull())
    parsed = ok.withColumn("t", F.from_xml(F.col("trace_xml"), TRACE_SCHEMA, {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}))
    t = F.col("t")
    return parsed.select(
        "source_path",
        "member",
        "trace_index",
        _value(t, CASE_KEY).alias("case_id"),
        _attr_map(t, [CASE_KEY]).alias("case_attrs"),
        F.coalesce(t.getField("event"), F.array().cast(T.ArrayType(EVENT_SCHEMA))).alias("event"),
    )


def _timestamp(text: Column) -> Column:
    return text.try_cast("timestamp")


def trace_rows(traces: DataFrame) -> DataFrame:
    """One row per trace with its events in document order (activity, UTC time, other attributes)."""
    ev = F.transform(
        F.col("event"),
        lambda e: F.struct(
            _value(e, ACTIVITY_KEY).alias("activity"),
            _timestamp(_value(e, TIME_KEY)).alias("ts"),
            _attr_map(e, [ACTIVITY_KEY, TIME_KEY]).alias("attrs"),
        ),
    )
    return traces.select("source_path", "case_id", "case_attrs", ev.alias("events"))


def flatten_traces(traces: DataFrame, with_member: bool = False) -> DataFrame:
    """One row per event: the trace's case id, the event's 0-based position, activity, time, amount,
    resource and remaining attributes."""
    ex = traces.select(
        "source_path", "member", "case_id", F.posexplode("event").alias("seq", "e")
    )
    e = F.col("e")
    cols = [F.col("source_path")]
    if with_member:
        cols.append(F.col("member"))
    cols += [
        F.col("case_id"),
        F.col("seq").cast("int"),
        _value(e, ACTIVITY_KEY).alias("activity"),
        _timestamp(_value(e, TIME_KEY)).alias("ts"),
        coerce_numeric(_value(e, AMOUNT_KEY)).alias("amount"),
        _value(e, RESOURCE_KEY).alias("resource"),
    ]
    if not with_member:
        cols.append(_attr_map(e, [ACTIVITY_KEY, TIME_KEY, AMOUNT_KEY, RESOURCE_KEY]).alias("attrs"))
    return ex.select(*cols)


def unreadable_files(pieces: DataFrame) -> DataFrame:
    """Files (or archive members) that could not be decompressed or parsed, with the reason."""
    return pieces.where(F.col("error").isNotNull()).select(
        F.col("source_path").alias("path"), "member", "error"
    )


def read_xes(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events of every ``.xes`` / ``.xes.gz`` file and the list of unreadable files.

    Raises ``FileNotFoundError`` when there is no such file at all.
    """
    chosen = xes_files(files, "xes")
    if chosen.isEmpty():
        raise FileNotFoundError("no .xes or .xes.gz file among the given files")
    pieces = pinned(split_files(chosen))
    return flatten_traces(parse_traces(pieces)), unreadable_files(pieces)


def read_xes_zip(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events of every ``.xes`` member of every ``.zip`` archive, and the unreadable archives or members."""
    pieces = split_files(xes_files(files, "zip"))
    return flatten_traces(parse_traces(pieces), with_member=True), unreadable_files(pieces)


# The last ``<trace`` start tag of a text record (a self-closing trace may precede it).
_LAST_TRACE = r"(?s).*(<trace[\s>].*)$"


def read_large_xes(spark, path: str) -> DataFrame:
    """Events of one or more large, uncompressed XES files, split across many tasks.

    A whole-file read puts each file into one task. Plain text is splittable, so the files
    are read as records ending at ``</trace>``: each record's last ``<trace`` element is a
    complete trace, and Spark's XML parser takes it from there. This assumes UTF-8 text and
    no ``</trace>`` inside comments or character data; well-formedness is not checked for
    the file as a whole, and a trace that does not parse contributes no events. Traces with
    no closing tag (``<trace/>``) hold no events and are skipped. Compressed logs are not
    splittable and go through :func:`read_xes`.
    """
    records = spark.read.option("lineSep", "</trace>").text(path)
    trace = F.regexp_extract(F.col("value"), _LAST_TRACE, 1)
    pieces = records.select(
        F.input_file_name().alias("source_path"),
        F.lit(None).cast("string").alias("member"),
        F.lit(None).cast("int").alias("trace_index"),
        F.concat(trace, F.lit("</trace>")).alias("trace_xml"),
        F.lit(None).cast("string").alias("error"),
        trace.alias("_t"),
    ).where(F.col("_t") != "").drop("_t")
    return flatten_traces(parse_traces(pieces))


def read_binary_files(spark, path: str, glob: str | None = None) -> DataFrame:
    """Lists raw files under a folder as ``path, modification_time, length, content``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_xes_dir(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Events of every ``.xes`` / ``.xes.gz`` log under a folder (the gzipped one when a stem has
    both), and the unreadable files; raises ``FileNotFoundError`` when there is none."""
    return read_xes(read_binary_files(spark, path))


def log_events(files: DataFrame, kind: str) -> DataFrame:
    """Events of all readable log files (``kind="xes"``) or archives (``"zip"``); none if there is no such file."""
    return flatten_traces(parse_traces(split_files(xes_files(files, kind))), with_member=True)
