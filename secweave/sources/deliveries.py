"""Read and write delivered files in a landing folder that is partitioned by feed and then by day.

A day folder such as `day=2026-03-04` is complete once it contains a `_SUCCESS` marker. No files are added after that,
so a loader that has processed it never needs to list it again. Late-arriving files go to an additional folder for the
same day, such as `day=2026-03-04.late0001`. Undated files are stored directly in the feed folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.functions.text import fill_null
from secweave.operators.lookups import lookup
from secweave.sources.files import Folder

# Split lines on LF only, to preserve carriage returns embedded in values.
TEXT_OPTIONS = {"lineSep": "\n"}

DAY_PREFIX = "day="
LATE_INFIX = ".late"
SUCCESS_MARKER = "_SUCCESS"

# An encoded file name longer than this is replaced by its hash, and the original is stored in a subfolder.
MAX_FILE_NAME_LENGTH = 200
HASHED_SUFFIX = ".hashed"
NAMES_FOLDER = "_names/by_hash"

MAX_CONCURRENT_WRITES = 8


class FeedFolder:
    """The landing folder of one feed. Assumes a single producer, which marks day folders as complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._folder = Folder(spark, self.path)

    def days(self) -> list[str]:
        """Return the day folder names, oldest first, without listing their contents."""
        return sorted(self._folder.last_first(f"{DAY_PREFIX}*"))

    def is_finished(self, day: str) -> bool:
        return self._folder.holds(f"{day}/{SUCCESS_MARKER}")

    def open(self, days: Sequence[str] | None = None, undated: bool = True) -> Delivery:
        """List the files in the given day folders (all by default), plus undated files if `undated` is set."""
        if not (all_days := self.days()):
            return Delivery(self, [self.path])
        names = list(all_days if days is None else days)
        if undated:
            names += (
                name
                for name in self._folder.last_first("[!_.]*")
                if not name.startswith(DAY_PREFIX)
            )
        return Delivery(self, [f"{self.path}/{_escape_glob(name)}" for name in names])

    def destinations(self) -> dict[str, list[str]]:
        """Map each existing day to its folders, the last of which is the write target for new files."""
        folders_by_day = {
            day: list(folders)
            for day, folders in groupby(self.days(), _strip_late_suffix)
        }
        for day, folders in folders_by_day.items():
            if self.is_finished(folders[-1]):
                folders.append(f"{day}{LATE_INFIX}{len(folders):04d}")
        return folders_by_day

    def finish_earlier_days(self) -> None:
        """Write success markers for every day except the latest."""
        days, (fs, root) = self.days(), FileSystem.from_uri(self.writable_uri())
        for day in days:
            if _strip_late_suffix(day) < _strip_late_suffix(
                days[-1]
            ) and not self.is_finished(day):
                fs.open_output_stream(f"{root}/{day}/{SUCCESS_MARKER}").close()

    def writable_uri(self) -> str:
        """Create the folder and return a URI compatible with PyArrow file systems."""
        self._folder.create()
        return self._folder.uri.replace("s3a://", "s3://", 1)


class Delivery:
    """A set of files in a feed folder, listed once at construction."""

    def __init__(self, folder: FeedFolder, paths: list[str]):
        self.folder = folder
        self._text = (
            folder.spark.read.schema("value string").options(**TEXT_OPTIONS).text(paths)
        )

    def files(self) -> DataFrame:
        """Return the `day_folder` and `file_name` of each file.

        Scans omit empty files, so the listing comes from Spark's file index and is converted to a DataFrame in the JVM.
        """
        spark = self.folder.spark
        paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._text._jdf.inputFiles()
        )
        string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
        paths_df = DataFrame(
            spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
        )
        path = F.col("value")
        files_df = paths_df.select(
            _extract_day_folder(path),
            _decode_reported_file_name(F.substring_index(path, "/", -1)),
        )
        return restore_original_file_names(files_df, self.folder.path)

    def lines(self) -> DataFrame:
        """Return the non-empty lines of the files. Large files are read in splits, like any other input."""
        return _lines(self._text)


def land_deliveries(
    inbox_df: DataFrame, landing_path: str, feeds: Iterable[str]
) -> None:
    """Write the files of an inbox table (`feed`, `file_name`, `content`) to the landing folder.

    Files with a `delivered_at` go to that day's folder, and every day except the latest is then marked complete.
    Executors write each file under a hidden temporary name and rename it, so readers never see a partial file.
    Files that already exist are skipped. Names that Spark would ignore or treat as compressed are percent-encoded.
    Each task writes several files concurrently to offset object store latency.
    """
    folders = {
        feed: FeedFolder(inbox_df.sparkSession, f"{landing_path}/{feed}")
        for feed in feeds
    }
    targets = {
        feed: (folder.writable_uri(), folder.destinations())
        for feed, folder in folders.items()
    }

    # Self-contained, so that executors do not need this package installed.
    def write_files(batches):
        from concurrent.futures import ThreadPoolExecutor
        from functools import cache
        from hashlib import sha256
        from urllib.parse import quote
        from uuid import uuid4

        from pyarrow.fs import FileSystem

        filesystems = {
            feed: FileSystem.from_uri(uri) for feed, (uri, _) in targets.items()
        }

        def build_path(feed: str, *parts: str) -> str:
            return "/".join(filter(None, (filesystems[feed][1], *parts)))

        @cache
        def ensure_folder(feed: str, folder: str) -> None:
            filesystems[feed][0].create_dir(build_path(feed, folder))

        def write_if_absent(
            feed: str, folders: list[str], name: str, content: str
        ) -> None:
            fs = filesystems[feed][0]
            if not any(
                fs.get_file_info(build_path(feed, folder, name)).is_file
                for folder in folders
            ):
                ensure_folder(feed, folders[-1])
                temp_path = build_path(feed, folders[-1], f".{uuid4().hex}")
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.encode())
                fs.move(temp_path, build_path(feed, folders[-1], name))

        def land_file(feed: str, day: str, file_name: str, content: str) -> None:
            name = quote(file_name, safe="")
            if name.startswith(("_", ".")) or not name.lower().endswith(".csv"):
                name = name.replace("_", "%5F").replace(".", "%2E")
            if not 0 < len(name) <= MAX_FILE_NAME_LENGTH:
                encoded_name = name
                name = sha256(name.encode()).hexdigest() + HASHED_SUFFIX
                write_if_absent(feed, [NAMES_FOLDER], name, f"{encoded_name}\n")
            write_if_absent(feed, targets[feed][1].get(day, [day]), name, content)

        with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
            for batch in batches:
                list(pool.map(land_file, *batch.to_pydict().values()))
                yield batch.select(["file_name"])

    # A trailing carriage return is data. Append CRLF so that it is not mistaken for a line ending.
    content = fill_null("content", "")
    content = F.when(
        content.endswith("\r"), F.concat(content, F.lit("\r\n"))
    ).otherwise(content)
    delivery_date = (
        F.to_date("delivered_at") if "delivered_at" in inbox_df.columns else F.lit(None)
    )
    day = fill_null(F.concat(F.lit(DAY_PREFIX), delivery_date.cast("string")), "")
    selected_df = inbox_df.filter(F.col("feed").isin(*folders))
    files_df = selected_df.select(
        "feed", day.alias("day"), "file_name", content.alias("content")
    )
    files_df.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()
    for folder in folders.values():
        folder.finish_earlier_days()


def restore_original_file_names(df: DataFrame, folder: str) -> DataFrame:
    """Replace each hashed `file_name` with the file's original name."""
    spark = df.sparkSession
    names_folder = f"{folder}/{NAMES_FOLDER}"
    if not Folder(spark, names_folder).exists():
        return df
    names_df = spark.read.text(names_folder).select(
        "_metadata.file_name", _url_decode(F.col("value")).alias("true_name")
    )
    joined_df = lookup(df, names_df, "file_name", stored=True)
    return joined_df.withColumn("file_name", F.coalesce("true_name", "file_name")).drop(
        "true_name"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty lines of a file, or of all files in a feed folder."""
    return FeedFolder(spark, folder).open().lines()


def stream_lines(
    spark: SparkSession, folder: str, max_bytes_per_batch: int
) -> DataFrame:
    """Stream the non-empty lines of the files in a feed folder, processing each file once."""
    reader = spark.readStream.options(
        **TEXT_OPTIONS, maxBytesPerTrigger=max_bytes_per_batch, recursiveFileLookup=True
    )
    return _lines(reader.text(folder))


def _lines(text_df: DataFrame) -> DataFrame:
    # The reader drops a leading byte-order mark.
    value = F.col("value")
    lines_df = text_df.select(
        _extract_day_folder(F.col("_metadata.file_path")),
        _decode_reported_file_name(F.col("_metadata.file_name")),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line"),
    )
    return lines_df.filter(F.col("line") != "")


def _strip_late_suffix(folder: str) -> str:
    return folder.partition(LATE_INFIX)[0]


def _extract_day_folder(path: Column) -> Column:
    """Return the name of a file's day folder, or an empty string if it has none."""
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return (
        F.when(parent.startswith(DAY_PREFIX), parent).otherwise("").alias("day_folder")
    )


def _escape_glob(name: str) -> str:
    return "".join(f"\\{char}" if char in "*?[]{}\\" else char for char in name)


def _decode_reported_file_name(reported_name: Column) -> Column:
    """URL-decode a file name twice, because Spark reports it as a URI component and so encodes it again."""
    return _url_decode(_url_decode(reported_name)).alias("file_name")


def _url_decode(name: Column) -> Column:
    decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(name.contains("%"), decoded), name)
