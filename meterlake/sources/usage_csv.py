"""Reading usage CSV files: comma-delimited, the pipe as quote character.

Files may be gzipped, whatever their name, and cells may hold commas, pipes
(doubled inside quotes) and newlines. Spark's CSV reader binds cells by position,
so files with equally many columns are scanned together, whatever their names; the
cleaning chain binds cells to names. Headers are read first, by a distributed probe that
opens each file and parses only its first record. Spark passes over names that
start with '_' or '.' and unpacks only names that end in '.gz'; files that it would
miss or misread are copied to a plain name in the shared scratch folder and read
there.

Rows whose cell count differs from their header's are flagged by the reader and
keep their raw text; their cells are recovered by splitting that text on commas
outside pipe-quoted fields, which lets the cleaning chain tell short rows
(rejected) from rows with surplus cells (extra cells ignored).
"""

from __future__ import annotations

import csv
import gzip
import hashlib
import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.session import scratch_dir

HEADER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
        T.StructField("copy", T.StringType()),
    ]
)

# A comma and the field after it: a pipe-quoted field (pipes doubled inside) or plain text.
# Records are split after prefixing one comma, so every field has its own delimiter.
_FIELD = r"(?s),(\|(?:[^|]++|\|\|)*+\||[^,]*)"


def _open_stream(location: str, write: bool = False):
    import pyarrow.fs as pafs

    if "://" in location:
        fs, inner = pafs.FileSystem.from_uri(location)
    else:
        fs, inner = pafs.LocalFileSystem(), location
    if write:
        fs.create_dir(inner.rpartition("/")[0])
        return fs.open_output_stream(inner, compression=None)
    return fs.open_input_stream(inner, compression=None)


def _copy(location: str, target: str) -> str:
    with _open_stream(location) as source, _open_stream(target, write=True) as out:
        while block := source.read(1 << 20):
            out.write(block)
    return target


def _first_records(copies: str):
    def probe(batches):
        for pdf in batches:
            out = []
            for path, location in zip(pdf["path"], pdf["location"], strict=True):
                try:
                    with _open_stream(location) as raw:
                        packed = raw.read(2) == b"\x1f\x8b"
                    with _open_stream(location) as raw:
                        text = io.TextIOWrapper(gzip.GzipFile(fileobj=raw) if packed else raw, encoding="utf-8", newline="")
                        row = next(csv.reader(text, delimiter=",", quotechar="|"), None)
                    name, copy = location.rpartition("/")[2], None
                    if row is not None and (name[0] in "_." or packed != name.endswith(".gz")):
                        copy = _copy(location, f"{copies}/{hashlib.sha256(location.encode()).hexdigest()}.csv{'.gz' * packed}")
                    # None: empty file (no header, no rows). []: a blank first line.
                    out.append((path, None if row is None else list(row) or [""], None, copy))
                except Exception as exc:  # an unreadable file fails its load, not the run
                    out.append((path, None, f"{type(exc).__name__}: {exc}", None))
            yield pd.DataFrame(out, columns=["path", "header", "error", "copy"])

    return probe


def probe_headers(files: DataFrame, root: str = "", per_task: int = 100) -> DataFrame:
    """Each file's header: its first CSV record split into names.

    ``header`` is [] for an empty file and [''] for a blank first line; ``error``
    is set when the file cannot be read; ``copy`` is where Spark can read a file
    whose own name it would pass over. A task probes about ``per_task`` files and
    reads only the first record of each. Store the result before using it twice.
    """
    located = files.select("path", F.concat(F.lit(root), F.col("path")).alias("location"))
    spread = located.repartition(files.count() // per_task + 1, "path")
    probed = spread.mapInPandas(_first_records(scratch_dir(files.sparkSession, "visible-files")), HEADER_SCHEMA)
    return probed.select(
        "path",
        F.when(F.col("error").isNull(), F.coalesce("header", F.array().cast("array<string>"))).alias("header"),
        "error",
        "copy",
    )


def digest_files(files: DataFrame, root: str = "", per_task: int = 20) -> DataFrame:
    """SHA-256 of each file's bytes (``path``, ``digest``); null if it can't be read."""

    def digest(location: str) -> str | None:
        try:
            with _open_stream(location) as stream:
                found = hashlib.sha256()
                while block := stream.read(1 << 20):
                    found.update(block)
                return found.hexdigest()
        except OSError:
            return None

    def digests(batches):
        for pdf in batches:
            yield pd.DataFrame({"path": pdf["path"], "digest": [digest(root + path) for path in pdf["path"]]})

    paths = files.select("path")
    return paths.repartition(paths.count() // per_task + 1, "path").mapInPandas(digests, "path string, digest string")


def _glob_escape(path: str) -> str:
    out = []
    for ch in path:
        out.append("\\" + ch if ch in "\\*?[]{}" else ch)
    return "".join(out)


def split_record(raw: F.Column) -> F.Column:
    """Cells of one raw pipe-quoted record, quotes removed and doubled pipes undone."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), raw), F.lit(_FIELD), 1)
    return F.transform(
        fields,
        lambda f: F.when(
            f.startswith("|") & f.endswith("|") & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), r"\|\|", "|"),
        ).otherwise(f),
    )


def scan_files(spark: SparkSession, locations: list[str], width: int, skip_header: bool = True) -> DataFrame:
    """Scan files whose headers have ``width`` names: (location, at, cells).

    ``at`` counts on by one from record to record of a file: multi-line CSV files
    are never split, so a single task reads all of a file in order.
    """
    schema = T.StructType(
        [T.StructField(f"c{i}", T.StringType()) for i in range(width)]
        + [T.StructField("_corrupt_record", T.StringType())]
    )
    df = (
        spark.read.schema(schema)
        .option("header", skip_header)
        .option("multiLine", True)
        .option("quote", "|")
        .option("escape", "|")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv([_glob_escape(p) for p in locations])
    )
    # Within a row of the right width an unquoted empty cell reads as NULL: it is ''.
    full = F.array(*[F.coalesce(F.col(f"c{i}"), F.lit("")) for i in range(width)])
    cells = F.when(F.col("_corrupt_record").isNull(), full).otherwise(split_record(F.col("_corrupt_record")))
    return df.select(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("location"), F.monotonically_increasing_id().alias("at"), cells.alias("cells"))


def read_usage_csv(spark: SparkSession, headers: DataFrame, root: str = "", blank_first_line: bool = False) -> DataFrame:
    """Records of the given files: (path, at, cells), bound by position within each file.

    ``headers`` is the output of ``probe_headers``: only files with a readable,
    non-empty header are scanned, one scan per number of names. These numbers and
    the paths are file metadata, collected to plan the scans.
    With ``blank_first_line`` the records of files whose first line is blank are
    read too (the parser skips blank lines, so no line is taken as a header).
    """
    groups: dict[tuple[int, bool], list[str]] = {}
    named = F.size("header") > F.when(F.col("header") == F.array(F.lit("")), 1).otherwise(0)
    for r in headers.where(F.size("header") > 0).select("path", "copy", F.size("header").alias("width"), named.alias("named")).collect():
        if r.named or blank_first_line:
            groups.setdefault((r.width, r.named), []).append(r.copy or root + r.path)
    scans = [scan_files(spark, paths, width, skip_header=named) for (width, named), paths in sorted(groups.items())]
    if not scans:
        return spark.createDataFrame([], "path string, at long, cells array<string>")
    records = scans[0]
    for s in scans[1:]:
        records = records.unionByName(s)
    copies = headers.where("copy is not null").select(_plain(F.col("copy")).alias("copied"), F.col("path").alias("original"))
    records = records.join(copies, _plain(F.col("location")) == F.col("copied"), "left")
    return records.select(F.coalesce("original", _configured_path(F.col("location"), root)).alias("path"), "at", "cells")


def _plain(location: F.Column) -> F.Column:
    """A file's location without the scheme of local files."""
    return F.regexp_replace(location, r"^file:(//)?", "")


def _configured_path(location: F.Column, root: str) -> F.Column:
    """The path as configured: the scan's file URI without scheme and mount root."""
    local = "://" not in root
    path = _plain(location) if local else location
    if root:
        path = F.when(path.startswith(root), F.substr(path, F.lit(len(root) + 1))).otherwise(path)
    return path


def number_records(records: DataFrame) -> DataFrame:
    """Replace ``at`` by ``record_no`` (1 = first record after the header), in file order.

    ``records`` holds all records of its files and is read twice, so store it first.
    """
    first = records.groupBy("path").agg(F.min("at").alias("first"))
    return records.join(first, "path").withColumn("record_no", F.col("at") - F.col("first") + 1).drop("at", "first")
