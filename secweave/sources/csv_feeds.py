"""Parse CSV deliveries against declared schemas, tracking both accepted and rejected lines.

Spark's CSV source cannot reject one file for a bad header and continue with the others, nor report the
lines that it skips. Files are therefore read as text, and each line is parsed against the feed's schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from secweave.functions.codes import first_matching_label
from secweave.functions.conversions import try_convert
from secweave.functions.text import empty_to_null, trim
from secweave.operators.lookups import lookup
from secweave.operators.skew import estimated_bytes
from secweave.sources import schemas
from secweave.sources.deliveries import read_lines, restore_original_file_names
from secweave.sources.scratch import materialize

BAD_HEADER = "bad_header"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_VALUE = "bad_value"

# Columns that uniquely identify a delivered file.
FILE_KEY_COLUMNS = ["day_folder", "file_name"]

REJECTS_SCHEMA = schemas.build_string_schema(["file_name", "line", "reason"])

BYTES_PER_TASK = 128 * 2**20


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition: its schema, and whether fields may be quoted or quotes are literal characters."""

    name: str
    schema: StructType
    quoted: bool = False

    def split(self, line: Column) -> Column:
        """Split a line into an array of fields. A malformed line yields null or an array of the wrong length."""
        if not self.quoted:
            return F.split(line, ",")
        ddl = ", ".join(f"_{index} string" for index in range(len(self.schema)))
        parsed = F.from_csv(
            line,
            f"{ddl}, _misfit string",
            {"escape": '"', "columnNameOfCorruptRecord": "_misfit"},
        )

        def extract_fields(record: Column) -> Column:
            return F.when(
                record["_misfit"].isNull(),
                F.array(*(record[f"_{i}"] for i in range(len(self.schema)))),
            )

        # Passing the record through a lambda makes Spark parse the line once, without column pruning.
        return F.transform(F.array(parsed), extract_fields)[0]


SOURCE_FEEDS = (
    Feed("securities", schemas.SECURITIES),
    Feed("asset_classes", schemas.ASSET_CLASSES),
    Feed("security_classifications", schemas.SECURITY_CLASSIFICATIONS),
)
CROSSWALK_FEEDS = (
    Feed("class_crosswalk", schemas.CLASS_CROSSWALK, quoted=True),
    Feed("strategy_crosswalk", schemas.STRATEGY_CROSSWALK, quoted=True),
)
FEEDS = {feed.name: feed for feed in (*SOURCE_FEEDS, *CROSSWALK_FEEDS)}


class ParsedFiles:
    """A feed's files, parsed into accepted `rows`, `rejects` and a `manifest`.

    Each file's header must list the feed's columns in order (case-insensitive). A data line is accepted
    if its field count matches and its values convert to the declared types. Strings are kept verbatim, and
    empty fields become null.
    """

    def __init__(
        self, lines: DataFrame, feed: Feed, folder: str, only: DataFrame | None = None
    ):
        """`lines` must be a direct scan of the folder's files, in file order. `only` lists the files to include."""
        self.feed = feed
        position = F.struct(
            "split_start", F.monotonically_increasing_id().alias("number")
        )
        numbered_df = restore_original_file_names(
            lines.select(*FILE_KEY_COLUMNS, position.alias("place"), "line"), folder
        )
        selected_df = (
            numbered_df
            if only is None
            else lookup(numbered_df, only, FILE_KEY_COLUMNS, "left_semi")
        )
        # The single-element explode stops the optimizer from re-evaluating the split for every reference.
        split_df = selected_df.withColumn(
            "fields", F.explode(F.array(feed.split(F.col("line"))))
        )
        matches_header = (
            F.lower(F.array_join("fields", ",", ""))
            == ",".join(feed.schema.names).lower()
        )
        validated_df = split_df.withColumns(
            {"fault": self._fault(), "names_columns": matches_header}
        )
        # Spark packs only a few dozen files into a task, however small, and each task would write its own output file.
        num_tasks = max(
            lines.sparkSession.sparkContext.defaultParallelism,
            estimated_bytes(lines) // BYTES_PER_TASK + 1,
        )
        # Materialize because line IDs are not stable across reads. Unquoted lines can be rebuilt from their fields.
        parsed_df = materialize(
            (validated_df if feed.quoted else validated_df.drop("line")).coalesce(
                num_tasks
            )
        )

        is_header = F.col("names_columns") & ~F.col("fault").eqNullSafe(
            WRONG_FIELD_COUNT
        )
        first_line = F.min(F.struct("place", is_header.alias("is_header"), "fault"))
        valid_line_count = F.count_if(F.isnull("fault")) - first_line[
            "fault"
        ].isNull().cast("int")
        self._files = materialize(
            parsed_df.groupBy(FILE_KEY_COLUMNS).agg(
                first_line["place"].alias("header_place"),
                first_line["is_header"].alias("header_is_right"),
                (F.count("*") - 1).alias("data_lines"),
                F.when(first_line["is_header"], valid_line_count)
                .otherwise(0)
                .alias("rows_loaded"),
            )
        )
        with_headers_df = lookup(parsed_df, self._files, FILE_KEY_COLUMNS, "inner")
        self._lines = with_headers_df.filter(
            ~F.col("header_is_right") | (F.col("place") != F.col("header_place"))
        )

    def _fields(self) -> list[tuple[str, Column, Column | None]]:
        """Return (name, raw string, typed value) for each column. The typed value is None for string columns."""
        fields = []
        for index, field in enumerate(self.feed.schema):
            raw = empty_to_null(F.get("fields", index))
            typed = (
                None
                if field.dataType == StringType()
                else try_convert(raw, field.dataType.simpleString())
            )
            fields.append((field.name, raw, typed))
        return fields

    def _fault(self) -> Column:
        has_bad_value = F.lit(False)
        for _, raw, typed in self._fields():
            if typed is not None:
                has_bad_value |= raw.isNotNull() & (typed.isNull() | (raw != trim(raw)))
        has_wrong_field_count = ~F.array_size("fields").eqNullSafe(
            len(self.feed.schema)
        )
        return first_matching_label(
            {WRONG_FIELD_COUNT: has_wrong_field_count, BAD_VALUE: has_bad_value}
        )

    def rows(self) -> DataFrame:
        """Return the accepted rows, with `file_name` followed by the feed's columns."""
        columns = (
            (raw if typed is None else typed).alias(name)
            for name, raw, typed in self._fields()
        )
        return self._lines.filter(F.col("header_is_right") & F.isnull("fault")).select(
            "file_name", *columns
        )

    def rejects(self) -> DataFrame:
        """Return `file_name`, `line` and `reason` for each rejected line, including invalid headers."""
        line = F.col("line") if self.feed.quoted else F.array_join("fields", ",")
        reason = F.when(F.col("header_is_right"), F.col("fault")).otherwise(BAD_HEADER)
        return (
            self._lines.filter(reason.isNotNull())
            .select("file_name", line, reason)
            .toDF(*REJECTS_SCHEMA.names)
        )

    def manifest(self, files_df: DataFrame) -> DataFrame:
        """Return the status and the total, loaded and rejected data line counts for each file in `files_df`."""
        has_valid_header = F.col("header_is_right")
        return (
            lookup(files_df, self._files, FILE_KEY_COLUMNS)
            .fillna(0)
            .select(
                "file_name",
                F.lit(self.feed.name).alias("feed"),
                first_matching_label(
                    {"loaded": has_valid_header, BAD_HEADER: ~has_valid_header}, "empty"
                ).alias("status"),
                "data_lines",
                "rows_loaded",
                (F.col("data_lines") - F.col("rows_loaded")).alias("rows_rejected"),
            )
        )


def load_csv_feed(spark: SparkSession, path: str, columns: list[str]) -> ParsedFiles:
    """Read an unquoted CSV file or folder, treating all of the given columns as strings."""
    return ParsedFiles(
        read_lines(spark, path),
        Feed("feed", schemas.build_string_schema(columns)),
        path,
    )


def load_seed(
    spark: SparkSession, path: str, column_types: StructType | str
) -> ParsedFiles:
    """Read a manually maintained CSV file or folder, with quoted fields and declared column types."""
    schema = (
        StructType.fromDDL(column_types)
        if isinstance(column_types, str)
        else column_types
    )
    return ParsedFiles(read_lines(spark, path), Feed("seed", schema, quoted=True), path)
