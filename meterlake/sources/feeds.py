"""Feed configuration and file discovery.

A feed is a folder, a shell glob over file names in it, and a load mode. The
configuration is a handful of rows, so it is read once on the driver; file
listings and matching are DataFrames.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.globs import file_name, folder_of, glob_to_regex
from meterlake.schema import LISTING_SCHEMA


_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    feed: str
    source_dir: str
    source_glob: str = "*"
    reload: bool = True

    @property
    def pattern(self) -> str:
        return glob_to_regex(self.source_glob)


def load_feeds(feeds_df: DataFrame) -> list[Feed]:
    """Read the (small) feed configuration table into driver-side objects."""
    rows = feeds_df.select("feed", "source_dir", "source_glob", "reload").collect()
    return sorted((Feed(r.feed, r.source_dir, r.source_glob, bool(r.reload)) for r in rows), key=lambda f: f.feed)


def picked_by_feed(feeds: list[Feed], feed_col: Column, path_col: Column) -> Column:
    """True when the file lies directly in its feed's folder and its name matches the feed's glob."""
    name, folder = file_name(path_col), folder_of(path_col)
    expr = None
    for f in feeds:
        cond = (folder == F.lit(f.source_dir)) & name.rlike(f.pattern)
        expr = F.when(feed_col == F.lit(f.feed), cond) if expr is None else expr.when(feed_col == F.lit(f.feed), cond)
    if expr is None:
        return F.lit(False)
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))


def feed_of_folder(feeds: list[Feed], path_col: Column) -> Column:
    """The feed whose folder holds the path, or NULL."""
    folder = folder_of(path_col)
    expr = None
    for f in feeds:
        cond = folder == F.lit(f.source_dir)
        expr = F.when(cond, F.lit(f.feed)) if expr is None else expr.when(cond, F.lit(f.feed))
    return expr if expr is not None else F.lit(None).cast("string")


def match_feed_files(files: DataFrame, feeds: list[Feed]) -> DataFrame:
    """One row per listed file: its name and whether its feed would pick it up."""
    return files.select(
        "path",
        "feed",
        file_name(F.col("path")).alias("file_name"),
        picked_by_feed(feeds, F.col("feed"), F.col("path")).alias("matched"),
    )


def _list_folder(root: str, folder: str):
    """Regular files directly in ``root + folder``: (name, size, mtime)."""
    import pyarrow.fs as pafs

    if "://" in root:
        fs, base = pafs.FileSystem.from_uri(root)
    else:
        fs, base = pafs.LocalFileSystem(), root
    target = base.rstrip("/") + "/" + folder.lstrip("/") if base else folder
    if fs.get_file_info(target).type != pafs.FileType.Directory:
        return []  # a missing folder matches nothing; the caller reports the feed
    out = []
    for entry in fs.get_file_info(pafs.FileSelector(target, recursive=False)):
        if entry.type == pafs.FileType.File:
            secs, micros = divmod(entry.mtime_ns // 1000, 1_000_000)
            mtime = datetime.fromtimestamp(secs, tz=timezone.utc).replace(microsecond=micros)
            out.append((entry.base_name, entry.size, mtime))
    return out


def discover_files(spark: SparkSession, feeds: list[Feed], root: str = "") -> tuple[DataFrame, list[str]]:
    """List each feed folder (not recursively) and keep the files its glob matches.

    Folders are read below ``root`` (a mount point or URI prefix) while paths are
    reported as configured, so batch ids do not depend on where feeds are mounted.
    Empty, hidden and underscore-prefixed files are listed like any other. Only
    file metadata reaches the driver. Returns the listing and the feeds that
    matched no file.
    """
    rows = []
    for f in feeds:
        rows.extend((f.feed, f.source_dir + name, int(size), mtime) for name, size, mtime in _list_folder(root, f.source_dir))
    listing = spark.createDataFrame(rows, LISTING_SCHEMA).where(picked_by_feed(feeds, F.col("feed"), F.col("path")))
    found = {r.feed for r in listing.select("feed").distinct().collect()}
    unmatched = [f.feed for f in feeds if f.feed not in found]
    for feed in unmatched:
        _log.warning("feed %s has no matching file", feed)
    return listing, unmatched
