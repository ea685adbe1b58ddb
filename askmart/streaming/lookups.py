"""Look up a batch's ids in a large table without a full scan or shuffle."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from askmart.functions.numbers import integer_divide
from askmart.operators.skew import fits_broadcast

_NUM_ID_RANGES = 64


def filter_by_batch_keys(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose integer ``key`` occurs in the batch.

    The batch's ids are covered by a few narrow range predicates, which let Parquet skip files and
    pages of a table sorted by the key. An outlier id adds its own range without widening the others.
    """
    ids = batch.select(key).dropna()
    if not fits_broadcast(table):
        bounds = [F.min(key), F.max(key)]
        min_id, max_id = ids.agg(*map(zeroifnull, bounds)).first()
        bucket = integer_divide(col(key), (max_id - min_id) // _NUM_ID_RANGES + 1)
        bucket_bounds = ids.groupBy(bucket).agg(*bounds).collect()
        range_predicates = [
            col(key).between(low, high) for _, low, high in bucket_bounds
        ]
        table = table.filter(reduce(operator.or_, range_predicates, lit(False)))
    return table.join(ids.distinct(), key)
