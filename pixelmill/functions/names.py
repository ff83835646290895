"""Identify training and test data from batch file or shard names."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract

TRAINING_PREFIX = "data_batch_"
TEST_PREFIX = "test_batch"

_TRAINING_NAME_PATTERN = rf"\A{TRAINING_PREFIX}([0-9]{{1,18}})\z"


def is_training(name: Column) -> Column:
    """Check whether a name is exactly the training prefix plus a number. The prefix check allows predicate pushdown."""
    return name.startswith(TRAINING_PREFIX) & name.rlike(_TRAINING_NAME_PATTERN)


def is_test(name: Column) -> Column:
    return name.startswith(TEST_PREFIX)


def batch_number(name: Column) -> Column:
    """Extract the training batch number, which determines load order. Return null for any other name."""
    return nullif(regexp_extract(name, _TRAINING_NAME_PATTERN, 1), lit("")).cast(
        "bigint"
    )
