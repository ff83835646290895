"""Text table schemas and column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    xxhash64,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema. Other columns are not read."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(column: Column | str) -> Column:
    return coalesce(column, lit(""))


def sanitize_utf8(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD so Python can decode the text."""
    return make_valid_utf8(null_to_empty(column))


def words(text: Column | str) -> Column:
    """Split text into words. Return an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a non-null join key from the ID and text hash to distinguish rows with missing or duplicate IDs."""
    return concat_ws(":", id_column, xxhash64(null_to_empty(text_column)))
