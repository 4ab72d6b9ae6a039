"""Samples that depend on the seed and the data only, never on how the input is ordered or split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from rulesieve.functions.labels import parse_labels
from rulesieve.operators.labelling import get_labelled_rows
from rulesieve.operators.rules import RuleSet

_BUCKETS_PER_LABEL = 64


def sample_messages(messages: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each ``row_key``, with all its rows, with the given probability."""
    draw = shiftrightunsigned(xxhash64(lit(seed), "row_key"), 11) / float(2**53)
    return messages.filter(draw < fraction)


def sample_per_label(
    messages: DataFrame, rules: RuleSet, size: int, seed: int
) -> DataFrame:
    """Draw ``size`` distinct messages per label, or all if there are fewer, each with the same chance.

    Every message gets a pseudo-random ticket and the lowest tickets win. A label's messages are dealt
    into lots, each task passes on only its own winners of a lot, and only the lots' winners meet.
    So no task ever sees the whole of a dominant label.
    """
    texts = (
        get_labelled_rows(messages, rules)
        .select("row_key", "msg", "rule_hit")
        .distinct()
    )
    tickets = (
        texts.select(explode(parse_labels("rule_hit")).alias("label"), "row_key", "msg")
        .withColumn("ticket", xxhash64(lit(seed), "label", "row_key", "msg"))
        .withColumn("lot", pmod("ticket", lit(_BUCKETS_PER_LABEL)))
    )

    def winners(entrants: DataFrame, *among: str) -> DataFrame:
        pick_no = row_number().over(
            Window.partitionBy(*among).orderBy("ticket", "row_key", "msg")
        )
        return entrants.withColumn("pick_no", pick_no).filter(col("pick_no") <= size)

    populations = tickets.groupBy("label").agg(count("*").alias("population"))
    picks = winners(winners(tickets, "label", "lot"), "label")
    return picks.join(populations, "label").select(
        "label", "pick_no", "population", "row_key", "msg"
    )
