"""Rank rules by incremental phone coverage using the greedy maximum coverage algorithm."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    collect_set,
    count,
    explode,
    explode_outer,
    sort_array,
)

from rulesieve.functions.labels import is_non_empty
from rulesieve.functions.literals import literal_array, create_literal_df
from rulesieve.operators.labelling import with_fired_rules
from rulesieve.operators.rules import RuleSet
from rulesieve.storage import materialize

# Maximum number of count rows collected to the driver per pass.
_MAX_COUNT_ROWS = 200_000
_PICK_SCHEMA = "pick_no int, rule_id string, new_phones bigint, covered_phones bigint, covered_share double"


def greedy_set_cover(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Repeatedly select the rule that covers the most uncovered phones, until no rule adds coverage.

    Phones are grouped by the set of rules that cover them. Each pass over the groups counts uncovered phones
    per rule, broken down by which top candidate rules also cover them. These counts determine every pick up to
    and including the first that is not a top candidate, so a few passes are needed instead of one per pick.
    """
    hits = with_fired_rules(
        messages.filter(is_non_empty("mobile_id")), rules
    ).withColumn("position", explode_outer("fired"))
    phone_groups = materialize(
        hits.groupBy("mobile_id")
        .agg(sort_array(collect_set("position")).alias("reached_by"))
        .groupBy("reached_by")
        .agg(count("*").alias("phones"))
    )
    total_phones = phone_groups.agg(F.sum("phones")).first()[0]
    max_candidates = (_MAX_COUNT_ROWS // max(1, len(rules))).bit_length() - 1

    selected: dict[int, int] = {}
    top_candidates: list[int] = []
    while counts := _count_uncovered_phones(
        phone_groups, list(selected), top_candidates
    ):
        for ranking in _iter_greedy_picks(counts, top_candidates, rules):
            selected.update(ranking[:1])
        top_candidates = [position for position, _ in ranking[1 : max_candidates + 1]]

    rows, covered_phones = [], 0
    for pick_no, (position, new_phones) in enumerate(selected.items(), 1):
        covered_phones += new_phones
        rows.append(
            (
                pick_no,
                rules[position].rule_id,
                new_phones,
                covered_phones,
                covered_phones / total_phones,
            )
        )
    return create_literal_df(messages.sparkSession, rows, _PICK_SCHEMA)


def _count_uncovered_phones(
    phone_groups: DataFrame, selected: Sequence[int], top_candidates: Sequence[int]
) -> list[Row]:
    """Count uncovered phones per rule and subset of top candidates. Returns at most rules * 2^candidates rows."""
    uncovered = phone_groups.filter(
        ~arrays_overlap("reached_by", literal_array(selected, "int"))
    )
    covering_candidates = array_intersect(
        "reached_by", literal_array(top_candidates, "int")
    ).alias("leaders")
    exploded = uncovered.select(
        covering_candidates, explode("reached_by").alias("position"), "phones"
    )
    return (
        exploded.groupBy("leaders", "position")
        .agg(F.sum("phones").alias("phones"))
        .collect()
    )


def _iter_greedy_picks(
    counts: Sequence[Row], top_candidates: Sequence[int], rules: RuleSet
) -> Iterator[list[tuple[int, int]]]:
    """Yield a ``(position, marginal gain)`` ranking, best first, for each pick that ``counts`` can determine."""
    while counts:
        gains: Counter[int] = Counter()
        for _, position, phone_count in counts:
            gains[position] += phone_count
        ranking = sorted(
            gains.items(), key=lambda item: (-item[1], rules[item[0]].rule_id)
        )
        yield ranking
        best_position = ranking[0][0]
        if best_position not in top_candidates:
            return
        counts = [row for row in counts if best_position not in row[0]]
