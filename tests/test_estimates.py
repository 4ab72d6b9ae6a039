"""Test that sketch estimates stay within their documented error bounds when the input exceeds sketch capacity."""

from collections import Counter, defaultdict

from rulesieve.operators import label_reports, traffic
from tests.helpers import make_df, make_hit, rows


def test_frequent_sender_estimates_are_within_error_bounds(spark):
    true_counts = {"a third": 20_000, "just heavy": 600, "light": 290} | {
        str(i): 1 for i in range(39_110)
    }
    senders = [*Counter(true_counts).elements(), *[None, ""] * 5_000]
    messages = make_df(
        spark, "sms_messages", ({"main_call_no": sender} for sender in senders)
    ).repartition(6)
    actual = traffic.find_frequent_senders(messages).collect()
    assert {row.main_call_no for row in actual} == {"a third", "just heavy"}
    assert all(
        abs(estimate - true_counts[sender]) <= 120 and total == 60_000
        for sender, estimate, total in actual
    )
    assert traffic.find_frequent_senders(
        make_df(spark, "sms_messages", [{"main_call_no": ""}])
    ).isEmpty()


def test_monthly_and_cumulative_reach_are_within_error_bounds(spark):
    phones_by_month = {
        "2021-01": range(20_000),
        "2021-02": range(3),
        "2021-04": range(15_000, 30_000),
    }
    records = [
        make_hit(str(phone), f"{month}-1", rule_hit="a,,a")
        for month, phones in phones_by_month.items()
        for phone in phones
    ]
    hits = make_df(
        spark,
        "master_hits",
        [*records, make_hit(""), make_hit(None), make_hit("p", "2021-02-30")],
    )
    reach = rows(label_reports.estimate_reach(label_reports.build_reach_sketches(hits)))
    seen_phones = set()
    for (month, phones), (*exact_fields, monthly_reach, cumulative_reach) in zip(
        phones_by_month.items(), sorted(reach), strict=True
    ):
        seen_phones.update(phones)
        assert exact_fields == ["a", month, len(phones)]
        assert abs(monthly_reach - len(phones)) <= 0.05 * len(phones)
        assert abs(cumulative_reach - len(seen_phones)) <= 0.05 * len(seen_phones)

    reach_with_duplicates = rows(
        label_reports.estimate_reach(
            label_reports.build_reach_sketches(hits.union(hits).repartition(5))
        )
    )
    assert sorted(row[3:] for row in reach_with_duplicates) == sorted(
        row[3:] for row in reach
    )


def test_hit_count_quantiles_are_within_error_bounds(spark):
    counts_by_label = defaultdict(list)
    records = [make_hit(None), make_hit("")]
    for phone in range(8_000):
        label = "rare" if phone == 1 else "common"
        hit_count = 1 + 6_000 // (phone + 10)
        counts_by_label[label].append(hit_count)
        records += [make_hit(str(phone), "no date", rule_hit=label)] * hit_count
    quantiles = label_reports.estimate_hit_count_quantiles(
        make_df(spark, "master_hits", records)
    ).collect()
    assert len(quantiles) == 6
    for label, percentile, phone_count, max_hits, estimate in quantiles:
        values = counts_by_label[label]
        assert (phone_count, max_hits) == (len(values), max(values))
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 0.5) / 100 * phone_count
        )
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 0.5) / 100 * phone_count
        )
