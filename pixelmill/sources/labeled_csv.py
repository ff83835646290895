"""Read labelled CSV, where each line has an integer class label and a fixed number of plain decimal features.

Files are loaded as a DataFrame of numbered lines, so that errors can be reported with their file and
line number. Validation is one regex match per line and parsing is one split and cast, both in the JVM.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    format_string,
    get,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    shiftright,
    when,
    zeroifnull,
)

from pixelmill import workspace
from pixelmill.networks.presets import GLYPH_INPUT, N_CLASSES
from pixelmill.operators.joins import sparse_lookup_join
from pixelmill.operators.ordering import with_running_totals
from pixelmill.sources.files import (
    UNSPLITTABLE_PATTERN,
    CorruptFileError,
    Listing,
    list_files,
    uri_to_path,
    read_lines,
)

HEADER, VALID = "header", "valid"
REJECTION_REASONS = ("blank", "wrong_width", "bad_value")

# Prefix of the placeholder line emitted for a corrupt file.
DECOMPRESSION_ERROR_PREFIX = "the file cannot be decompressed: "

# Patterns for the spaces and carriage returns allowed around a field, and for a feature with that padding.
_PADDING = r"[ \r]*+"
_NUMBER = rf"{_PADDING}-?+[0-9]++(?:\.[0-9]++)?+{_PADDING}"


@dataclass(frozen=True)
class CsvLayout:
    """The fixed schema of a set of CSV files. If ``header`` is set, line 1 is skipped regardless of its content.

    A label is an integer less than ``n_classes``, in ASCII digits without leading zeros.
    """

    n_features: int = GLYPH_INPUT.size
    label_index: int = 0
    header: bool = True
    separator: str = ","
    n_classes: int = N_CLASSES

    def __post_init__(self):
        if (
            min(self.n_features, self.n_classes) < 1
            or not 0 <= self.label_index <= self.n_features
        ):
            raise ValueError(
                "a line needs a class, a feature, and a label_index among its fields"
            )

    @property
    def pattern(self) -> str:
        """Regex for a valid line. Digit-only fields are tried first, as they are by far the most common."""
        sep = re.escape(self.separator)
        feature = f"(?>[0-9]{sep}|[0-9]+{sep}|{_NUMBER}{sep})"
        n_before = self.label_index
        n_after = self.n_features - self.label_index
        suffix = f"{sep}{feature}{{{n_after - 1}}}+{_NUMBER}" if n_after else ""
        return rf"\A{feature}{{{n_before}}}+{_PADDING}{_build_less_than_regex(self.n_classes)}{_PADDING}{suffix}\z"


GLYPH_CSV = CsvLayout()


def read_csv_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the lines of all files under ``paths``, numbered per file by ``line_no`` and globally by ``line_id``.

    ``file_name`` is the path relative to the input folder. An empty file produces one null line, so that it
    appears in audits. Raises ``FileNotFoundError`` if a path does not exist.

    No line of a truncated or corrupt gzip or Zstandard file can be trusted. Such a file produces a null header and
    one invalid line, :data:`DECOMPRESSION_ERROR_PREFIX` followed by the cause, which is audited and quarantined.
    Corruption in a file that Spark's own scan decompresses fails the job.
    """
    return read_listed_lines(list_files(spark, paths, for_tasks=UNSPLITTABLE_PATTERN))


def read_listed_lines(listing: Listing) -> DataFrame:
    """Like :func:`read_csv_files`, but for an existing listing.

    Large files are read as parallel splits. The scan is staged once, because a rescan might use different split
    boundaries, and a line's number is its position in its split plus the line counts of the preceding splits.
    """
    split_key = ["file_path", "piece_start"]
    spark = listing.files.sparkSession
    scan_df = listing.scan(spark.read.format("text").option("lineSep", "\n")).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("piece_start"),
        col("value").alias("line_text"),
        lit(False).alias("is_stand_in"),
    )
    raw_lines_df = scan_df.unionByName(
        listing.skipped_pieces().mapInArrow(_read_lines, scan_df.schema.toNullable())
    )
    lines_df = workspace.stage(
        raw_lines_df.withColumn("serial", monotonically_increasing_id())
    )
    first_serial = coalesce(
        F.min(when(col("is_stand_in"), col("serial"))), F.min("serial")
    )
    split_sizes_df = lines_df.groupBy(*split_key).agg(
        (F.max("serial") + 1 - first_serial).alias("size"), first_serial.alias("first")
    )
    # Left join from the listing to include empty files and exclude any that arrived after it was taken.
    listed_df = listing.files.select("path", col("name").alias("file_name"))
    listed_df = listed_df.join(
        split_sizes_df.withColumn("path", uri_to_path("file_path")), "path", "left"
    )
    listed_df = workspace.stage(listed_df.fillna({"size": 1, "first": 0}))
    cumulative_df = with_running_totals(
        listed_df, [], ["path", "piece_start"], earlier=(F.sum, col("size"))
    )
    preceding_lines = zeroifnull("earlier")
    offsets_df = workspace.stage(
        cumulative_df.select(
            *split_key,
            "file_name",
            F.min(preceding_lines)
            .over(Window.partitionBy("path"))
            .alias("before_file"),
            (preceding_lines + 1 - col("first")).alias("shift"),
        )
    )
    empty_files_df = offsets_df.filter(isnull("file_path")).withColumn("serial", lit(0))
    line_id = col("serial") + col("shift")
    return (
        sparse_lookup_join(lines_df, offsets_df, split_key)
        .unionByName(empty_files_df, allowMissingColumns=True)
        .select(
            line_id.alias("line_id"),
            "file_name",
            (line_id - col("before_file")).alias("line_no"),
            "line_text",
        )
        .filter(col("line_no") >= 1)
    )


def validate_lines(lines_df: DataFrame, layout: CsvLayout = GLYPH_CSV) -> DataFrame:
    """Add a ``status`` column: header, valid, or the first rejection reason that applies."""
    status = when(_is_header(layout), HEADER).when(_is_valid(layout), VALID)
    return lines_df.withColumn("status", status.otherwise(_rejection_reason(layout)))


def get_rejected_lines(
    lines_df: DataFrame, accepted_df: DataFrame, layout: CsvLayout = GLYPH_CSV
) -> DataFrame:
    """Return a quarantine record for every non-header line whose ``line_id`` is not in ``accepted_df``.

    Lines are neither revalidated nor shuffled, however many are invalid. The two sets of IDs are compared as
    bitmaps, one 64-bit word at a time, and only the words that differ are looked up.
    """
    word_index = shiftright("line_id", 6).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), col("line_id").bitwiseAND(63).cast("int")
    )
    data_df = lines_df.filter(~_is_header(layout))
    bits_df = data_df.select(
        word_index, bit_mask.alias("present"), lit(0).alias("taken")
    ).union(accepted_df.select(word_index, lit(0), bit_mask))
    rejected_bits = (
        bit_or("present").bitwiseAND(bitwise_not(bit_or("taken"))).alias("_refused")
    )
    bitmap_df = workspace.stage(
        bits_df.groupBy("_word").agg(rejected_bits).filter(col("_refused") != 0)
    )
    rejected_df = sparse_lookup_join(
        data_df.select("*", word_index), bitmap_df, ["_word"]
    ).filter(col("_refused").bitwiseAND(bit_mask) != 0)
    return rejected_df.drop("_word", "_refused").withColumn(
        "reason", _rejection_reason(layout)
    )


def read_labeled_csv(
    lines_df: DataFrame,
    layout: CsvLayout = GLYPH_CSV,
    strict: bool = False,
    element_type: str = "double",
) -> DataFrame:
    """Replace the ``line_text`` of each valid line with its parsed ``label`` and unscaled ``features``.

    Invalid lines are dropped. If ``strict`` is set, they instead fail the query with the file name and line number.
    """
    is_valid = _is_valid(layout)
    if strict:
        message = format_string(
            "%s line %d is invalid: %s",
            "file_name",
            "line_no",
            _rejection_reason(layout),
        )
        is_valid = when(is_valid, True).otherwise(raise_error(message))
    text = col("line_text")
    separator = re.escape(layout.separator)
    label_index = layout.label_index
    if label_index == 0:
        features = F.slice(F.split(text, separator), 2, layout.n_features)
    else:
        features = F.filter(
            F.split(text, separator), lambda _, index: index != label_index
        )
    label = get(F.split(text, separator, label_index + 2), label_index)
    # Wrapping the expensive check in a generator makes it run after any cheaper filters and repartitioning.
    return (
        lines_df.filter(~_is_header(layout))
        .withColumn("_keep", explode(array(is_valid)))
        .filter("_keep")
        .withColumns(
            {
                "label": label.try_cast("int"),
                "features": features.try_cast(f"array<{element_type}>"),
            }
        )
        .drop("line_text", "_keep")
    )


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read lines from the splits of files that Spark's scan skips."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        for lines, is_placeholder in _read_file_split(split):
            uris, starts, flags = (
                pa.repeat(value, len(lines))
                for value in (split["uri"], split["start"], is_placeholder)
            )
            texts = pa.array(lines, pa.string())
            yield pa.record_batch(
                {
                    "file_path": uris,
                    "piece_start": starts,
                    "line_text": texts,
                    "is_stand_in": flags,
                }
            )


def _read_file_split(split: dict) -> Iterator[tuple[list[str | None], bool]]:
    """Yield ``(lines, is_placeholder)`` batches, where a placeholder supersedes all earlier batches.

    Missing or unreadable files yield nothing.
    """
    try:
        for lines in read_lines(**split):
            yield lines, False
    except CorruptFileError as error:
        yield [None, f"{DECOMPRESSION_ERROR_PREFIX}{error}"], True
    except (FileNotFoundError, PermissionError):
        return


def _build_less_than_regex(limit: int) -> str:
    """Build a regex for non-negative integers less than ``limit``.

    It matches the maximum value, numbers whose first differing digit is lower, and numbers with fewer digits.
    """
    max_value = str(limit - 1)
    if len(max_value) == 1:
        return f"[0-{max_value}]"
    lower_patterns = [
        f"{max_value[:index]}[0-{int(digit) - 1}][0-9]{{{len(max_value) - index - 1}}}"
        for index, digit in enumerate(max_value)
        if digit != "0"
    ]
    return f"(?!0[0-9])(?:{'|'.join([max_value, *lower_patterns])}|[0-9]{{1,{len(max_value) - 1}}})"


def _is_header(layout: CsvLayout) -> Column:
    return (col("line_no") == 1) & layout.header


def _is_valid(layout: CsvLayout) -> Column:
    return col("line_text").rlike(layout.pattern)


def _rejection_reason(layout: CsvLayout) -> Column:
    blank, wrong_width, bad_value = REJECTION_REASONS
    text = col("line_text")
    n_separator_chars = length(text) - length(replace(text, lit(layout.separator)))
    return (
        when(text.isNull() | text.rlike(rf"\A{_PADDING}\z"), blank)
        .when(
            n_separator_chars != layout.n_features * len(layout.separator), wrong_width
        )
        .otherwise(bad_value)
    )
