"""Report task and broadcast sizes stay bounded regardless of row fan-out."""

import re

from rulesieve.operators import label_reports
from rulesieve.operators.distribution import ROWS_PER_TASK
from rulesieve.session import session_settings
from tests.helpers import make_df, make_hit, get_executed_plan, rows


def test_rollup_partition_count_scales_with_expanded_row_count(spark):
    hits_df = make_df(
        spark,
        "master_hits",
        (make_hit(f"p{phone}", rule_hit="a,b") for phone in range(100)),
    )
    with session_settings(spark, {ROWS_PER_TASK[0]: "80"}):
        rollup_df = label_reports.rollup_by_slot(hits_df)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(label#\d+, phone#\d+, (\d+)\)", get_executed_plan(rollup_df)
    )
    assert int(num_partitions) >= 100 * 2 * 8 / 80
    assert rows(rollup_df, "hits", "phones") == {(100, 100): 16}
