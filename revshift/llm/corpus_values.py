"""Values that belong to keys of the whole corpus, such as counts of words, brought back to single documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has at least one in so many of all occurrences. No more keys than this can be frequent.
FREQUENT = 1 << 17
#: Longer keys are never sent to every executor.
KEY_BYTES = 64


def with_values(rows: DataFrame, values: DataFrame, key: str, times: str) -> DataFrame:
    """Join ``values`` (one row for each key) to ``rows``, also where a few keys have most of the rows.

    ``times`` is the column of ``values`` that says how often the key occurs.
    Frequent keys are sent to every executor: at most ``FREQUENT`` of them,
    each up to ``KEY_BYTES`` long. The others have few rows each, so they can be
    shuffled evenly. Rows whose key has no value are left out.
    """
    total = values.agg(F.sum(times)).first()[0] or 0
    frequent = (F.col(times) * FREQUENT >= total) & (F.octet_length(F.col(key).cast("string")) <= KEY_BYTES)
    common = values.where(frequent)
    rare = rows.join(F.broadcast(common.select(key)), key, "left_anti").join(values.where(~frequent), key)
    return rows.join(F.broadcast(common), key).unionByName(rare)
