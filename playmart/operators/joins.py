"""Join a large, skewed table to a lookup table of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.sets import unique_column_name
from playmart.operators.sizes import fits_broadcast, fits_hash_tables, is_small
from playmart.storage.scratch import materialize

# Keys with more rows than this are salted across multiple join tasks.
ROWS_PER_TASK = 500_000
# Limit on broadcast hot keys, at 12 bytes each. Enough for any input of up to a trillion rows.
MAX_HOT_KEYS = 2_000_000

_PROBES_PER_TASK = 100
# Size in bits of the broadcast bitmap of lookup keys, packed 64 bits per row.
_KEY_FILTER_SIZE = 2**25


def find_hot_keys(rows: DataFrame, *keys: Sequence[str]) -> DataFrame | None:
    """Return the join keys with too many rows for one task, or None if there are none.

    The result has at most ``MAX_HOT_KEYS`` materialized rows of ``key_hash`` (the key's
    ``xxhash64``) and ``tasks``. Counts are estimated from a random sample and only control
    partitioning, so errors affect performance but never correctness. Each entry in ``keys`` lists
    the columns of one join; all are counted in a single scan.
    """
    if is_small(rows):
        return None
    samples_per_task = min(_PROBES_PER_TASK, ROWS_PER_TASK)
    hot_keys = materialize(
        rows.sample(samples_per_task / ROWS_PER_TASK, seed=0)
        .select(
            F.explode(F.array(*(F.xxhash64(*key) for key in keys))).alias("key_hash")
        )
        .groupBy("key_hash")
        .agg(F.ceil(F.count("*") / samples_per_task).cast("int").alias("tasks"))
        .filter(F.col("tasks") > 1)
    )
    if (count := hot_keys.count()) > MAX_HOT_KEYS:
        return materialize(hot_keys.orderBy(F.desc("tasks")).limit(MAX_HOT_KEYS))
    return hot_keys if count else None


class SkewedRows:
    """The large, skewed side of lookup joins. Hot keys are detected lazily and cached.

    Args:
        counted_in: A cheaper DataFrame with about the same key counts as ``rows``, such as the
            scan at the start of a chain of joins.
        hot_keys: A callable returning a ``find_hot_keys`` result shared by several joins.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: str | Sequence[str],
        counted_in: DataFrame | None = None,
        hot_keys: Callable[[], DataFrame | None] | None = None,
    ):
        self._rows = rows
        self._keys = [on] if isinstance(on, str) else list(on)
        sample_source = rows if counted_in is None else counted_in
        self._hot = hot_keys or cache(partial(find_hot_keys, sample_source, self._keys))

    def join(
        self, lookup: DataFrame, how: str = "inner", sized_like: DataFrame | None = None
    ) -> DataFrame:
        """Join to ``lookup``, which must have the same join key names and few rows per key.

        Args:
            sized_like: A materialized DataFrame with at least the rows and columns of ``lookup``,
                used when Spark cannot estimate the size of ``lookup`` itself.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a lookup join cannot be {how!r}")
        size_proxy = lookup if sized_like is None else sized_like
        if fits_broadcast(size_proxy):
            return self._rows.join(F.broadcast(lookup), self._keys, how)

        left, right, keys = self._rows, lookup, self._keys
        tasks_col, salt_col = (
            unique_column_name(left, name, lookup) for name in ("_tasks", "_salt")
        )
        if self._hot() is not None:
            # Salt by input partition ID. This spreads even identical rows and, unlike a random
            # salt, is deterministic across task retries.
            row_salt = F.spark_partition_id() % F.col(tasks_col)
            all_salts = F.explode(F.sequence(F.lit(0), F.col(tasks_col) - 1))
            left = self._with_tasks(left, tasks_col).withColumn(salt_col, row_salt)
            right = self._with_tasks(lookup, tasks_col).withColumn(salt_col, all_salts)
            keys = [*keys, salt_col]
        if fits_hash_tables(size_proxy) and not is_small(self._rows):
            # A hash join avoids sorting the large side. Spark plans small inputs better unhinted.
            right = right.hint("shuffle_hash")
        return left.join(right, keys, how).drop(tasks_col, salt_col)

    def _with_tasks(self, df: DataFrame, tasks_col: str) -> DataFrame:
        schema = self._rows.schema
        hash_col = unique_column_name(df, "_hash")
        key_hash = F.xxhash64(
            *(F.col(key).cast(schema[key].dataType) for key in self._keys)
        )
        return (
            df.withColumn(hash_col, key_hash)
            .join(F.broadcast(self._hot().toDF(hash_col, tasks_col)), hash_col, "left")
            .withColumn(tasks_col, F.coalesce(tasks_col, F.lit(1)))
            .drop(hash_col)
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Perform ``rows.join(lookup, on, how)``, tolerating arbitrary key skew in ``rows``.

    A small enough lookup is broadcast, so ``rows`` is not shuffled. Otherwise a salted shuffle
    join spreads each hot key's rows over as many tasks as needed and replicates only that key's
    lookup rows to them.
    """
    return SkewedRows(rows, on, counted_in).join(lookup, how)


def prefilter_by_join_key(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``lookup``, ahead of a shuffle join.

    Uses a fixed-size, single-hash Bloom filter of the lookup keys. Matching rows are always kept,
    and the join itself removes false positives. ``key`` must have the same type on both sides.
    """
    if is_small(rows) or fits_broadcast(lookup):
        return rows
    word_col, bits_col = (unique_column_name(rows, name) for name in ("_word", "_bits"))
    bit_index = f"pmod(xxhash64(`{key}`), {_KEY_FILTER_SIZE})"
    word_index = F.expr(f"{bit_index} div 64")
    bit_mask = F.expr(f"shiftleft(1L, int({bit_index} % 64))")
    bitmap = materialize(
        lookup.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(bit_mask).alias(bits_col)
        )
    )
    might_match = (word_index == F.col(word_col)) & (
        bit_mask.bitwiseAND(F.col(bits_col)) != 0
    )
    return rows.join(F.broadcast(bitmap), might_match, "semi")


def lookup_joins(
    rows: DataFrame, lookups: Mapping[str, DataFrame], how: str
) -> DataFrame:
    """Apply a ``lookup_join`` per key column and lookup, detecting all hot keys in one scan."""
    hot_keys = cache(partial(find_hot_keys, rows, *([key] for key in lookups)))
    for key, lookup in lookups.items():
        rows = SkewedRows(rows, key, hot_keys=hot_keys).join(lookup, how)
    return rows
