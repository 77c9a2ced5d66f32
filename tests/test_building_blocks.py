"""Tests for the utilities that let jobs scale: sliced windows, tree aggregation, SQL helpers and atomic commits."""

import datetime as dt
from contextlib import ExitStack
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.tables import assert_rows_equal
from wardline.execution import new_temp_path, shuffles_removed
from wardline.functions.rates import percent, risk_level
from wardline.functions.sql import literal
from wardline.ml.arrays import compress, decompress, tree_aggregate_sum
from wardline.operators import ordered
from wardline.operators.ordered import SlicedWindow
from wardline.sources.store import Store


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have a null key and another third share one hot key."""
    return spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE string(id % 200) END AS owner",
        "hash(id) % 5 AS day",
        "id",
        "nullif(hash(id, 1) % 9, 0) AS amount",
    )


def test_sliced_window_matches_native_window(skewed, as_if_large):
    measures = {
        "before": ordered.sum_before("amount"),
        "highest": ordered.max_before("amount"),
        "lowest": ordered.min_before("amount"),
        "total": ordered.group_total("amount"),
        "following": ordered.next_row("id", "amount"),
        "preceding": ordered.previous_row("id", "amount"),
    }
    sliced_df = SlicedWindow.fitted_to(skewed, ["owner"], ["day", "id"]).apply(
        skewed, **measures
    )
    window = "PARTITION BY owner ORDER BY day, id"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_df = skewed.selectExpr(
        "id",
        f"coalesce(sum(amount) OVER ({preceding_window}), 0)",
        f"max(amount) OVER ({preceding_window})",
        f"min(amount) OVER ({preceding_window})",
        "sum(amount) OVER (PARTITION BY owner)",
        f"lead(struct(id, amount)) OVER ({window})",
        f"lag(struct(id, amount)) OVER ({window})",
    )
    assert_rows_equal(sliced_df.select("id", *measures), expected_df.collect())


def test_skewed_groups_are_split_into_small_slices(skewed, as_if_large):
    window = SlicedWindow.fitted_to(skewed, ["owner"], ["day", "id"])
    slice_sizes_df = (
        window.with_slice(skewed).groupBy("owner", ordered.SLICE_COLUMN).count()
    )
    assert max(row["count"] for row in slice_sizes_df.collect()) < 200


def test_tree_aggregate_sums_arrays_across_partitions(spark):
    def accumulate(batches, acc):
        for batch in batches:
            ids = batch["id"].to_numpy()
            acc += [len(ids), -ids.sum(), 2**30]

    total = tree_aggregate_sum(
        spark.range(0, 4_000, numPartitions=40), 40, accumulate, (3,), int
    )
    assert np.array_equal(total, [4_000, -sum(range(4_000)), 40 * 2**30])


def test_sql_literals_round_trip_exactly(spark):
    values = [
        *EDGE_CASE_TEXTS,
        "\\u0041",
        "\x00",
        0.1 + 0.2,
        1e-320,
        float("inf"),
        -(2**63),
        dt.date(1, 1, 1),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_percentages_round_half_up(spark):
    cases = [("1", "800"), ("201", "20000"), ("2", "3"), ("0", "0")]
    assert list(
        spark.range(1).selectExpr(*(percent(*case) for case in cases)).first()
    ) == [0.13, 1.01, 66.67, None]


def test_medium_risk_upper_bound_is_capped(spark):
    levels_df = spark.range(1).selectExpr(
        *(risk_level(proba, "0.9D") for proba in ("0.89D", "0.9D", "0.95D", "NULL"))
    )
    assert list(levels_df.first()) == ["Low", "Medium", "High", None]


def test_temp_path_is_under_checkpoint_dir(spark):
    assert new_temp_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_temp_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(sparkContext=context, conf={}))


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another job"), Store(
        spark, tmp_path
    ).commit() as slow_writer:
        slow_writer.write_json("author", "slower")
        with Store(spark, tmp_path).commit() as fast_writer:
            fast_writer.write_json("author", "faster")
    assert [version.json("author") for version in Store(spark, tmp_path).versions] == [
        "faster"
    ]


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ExitStack() as first_context:
        first_context.enter_context(shuffles_removed(spark))
        with shuffles_removed(spark):
            first_context.close()
            assert spark.conf.get(setting) == "true"
    assert spark.conf.get(setting) == "false"


def test_array_compression_is_lossless():
    arrays = [
        np.array([0.0, -0.0, np.nan, np.inf, 5e-324, 1 / 3]),
        np.array([-(2**63), 2**63 - 1, 256]),
        np.array([1, np.nan], np.float16),
        np.arange(200, dtype=np.uint8)[::3],
        np.zeros(5, np.int32),
        np.zeros(0, np.uint16),
    ]
    decompressed = decompress(pa.scalar(compress(*arrays)))
    assert [(arr.dtype, arr.tobytes()) for arr in decompressed] == [
        (arr.dtype, arr.tobytes()) for arr in arrays
    ]
