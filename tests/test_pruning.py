import pytest

from tests.builders import make_df
from tillroll.operators.pruning import MAX_RANGES, build_pruning_filter

LONG_BOUNDS = [-(2**63), 2**63 - 1]


def collect_keys_after_pruning(spark, batch, table):
    batch, table = (
        make_df(spark, "key bigint", [(key,) for key in keys])
        for keys in (batch, table)
    )
    return {
        row.key for row in table.filter(build_pruning_filter(batch, "key")).collect()
    }


@pytest.mark.parametrize("batch", [[], [None], [5, 6, 7, 90, None], [0, *LONG_BOUNDS]])
def test_small_key_set_is_matched_exactly(spark, batch):
    assert collect_keys_after_pruning(
        spark, batch, [None, *LONG_BOUNDS, *range(100)]
    ) == set(batch)


def test_large_key_set_keeps_all_keys_and_prunes_widest_gap(spark):
    batch = [*range(0, 6 * MAX_RANGES, 2), 900]
    assert (
        set(batch)
        <= collect_keys_after_pruning(spark, batch, range(1_000))
        <= {*range(6 * MAX_RANGES), 900}
    )
