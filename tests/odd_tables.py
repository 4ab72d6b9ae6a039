"""Small input tables with nulls, duplicates, malformed values and key skew (one phone has a third of the rows).

All values are synthetic test data, including the one-time codes and malformed texts.
"""

import random
import shutil
from datetime import UTC, datetime, timedelta

import pyarrow
import pyarrow.parquet

from rulesieve.sources.tables import table_path
from tests.helpers import read_records, make_rule

FIXED_TABLES = ("draft_rule_lines", "label_codes")
KEYED_TABLES = ("label_rules", "next_rules", "message_reviews", "batch_log")

EDGE_CASE_RULES = [
    make_rule("only_a_comma", "打分|天气|验证码", label=",", id=101),
    make_rule("empty_piece", "^【.{2}银行", label="bank,", id=-1),
    make_rule("repeated_piece", "快件", label="parcel,😀,parcel,￮", id=102),
    make_rule("own_parent", "支付", label="otp", parent="own_parent", id=103),
    make_rule(
        "below_a_comma", r"(?:\d|,)+分钟", label=" otp", parent="only_a_comma", id=104
    ),
    make_rule("empty_text", "^$", "x*", "y?", label="it's \\ ${blank}", id=105),
]

PHONES = ["hot"] * 7 + [f"p{number}" for number in range(10)] + ["P1", " p1", "", None]
PARTITIONS = [
    *(
        (f"2021-{month:02}-01", f"merge_2021{month:02}02_0001_L0")
        for month in range(3, 13)
    ),
    *(("2021-11-11", f"merge_20211111_000{number}_L0") for number in (1, 2, 3)),
    ("2021-10-14", "merge_20211015_0001_L0"),
    ("2021-10-15", "merge_20211015_0001_L0"),
    ("2021-10-23", "merge_20211020_0001_L1"),
    ("2021-10-31", "merge_20211301_0001_L0"),
    ("2021-11-06", "it's a/b=c%41+${x} 批次"),
    ("2021-11-6", "merge_20211112_0001_L0"),
    ("2021-11-11", "merge_20211112_0001_L0"),
    ("2021-11-12", "merge_20211112_0001_L0"),
    ("2021-11-12", ""),
    ("2021-11-13", "007"),
]
BAD_DATES = [
    "2021-11-31",
    "2021/11/11",
    "20211111",
    " 2021-11-11",
    "2021-11-11 ",
    "２０２１-11-11",
    "",
]
TIMES_OF_DAY = [
    "00:00:00",
    "06:00:00",
    "06:00:01",
    "12:00:00",
    "12:30:00",
    "13:00:01",
    "18:00:00.5",
    "18:00:01",
    "24:00:00",
]
BAD_TIMES = [
    None,
    "",
    "2021-11-11",
    "2021-11-11T19:00:00",
    "2021-02-30 10:00:00",
    "20211111190000",
]
TEXTS = [
    None,
    "",
    "\n",
    "\r",
    "😀😀您的验证码为１２３４５６",
    "验证码\r9876，正在支付",
    "验证码\n9876",
    "YOUR CODE IS 4321\t'quoted' \\ \u2028� ",
    "【甲\n乙】未逾期【丙",
    "闲聊" * 2_000 + "您已逾期45天，将被催收并起诉",
]
SENDERS = ["甲", "乙", "丙", "丁", "10086", "😀", "￮", "", None]
COHORTS = ["loan_b01", "loan_b01_add", "re_loan_b01", "bank_a01", "LOAN_B01"]
BACK_DATES = [
    "2021-09-08",
    "2021-10-31",
    "2021-11-01",
    "2021-11-1",
    "2021-11-11",
    "2021-12-01",
    "2021-02-30",
    "",
    None,
]


def write_edge_case_tables(reference_dir, output_dir):
    """Write all input tables to ``output_dir``, using the schemas, rules and regular texts from ``reference_dir``."""
    rng = random.Random(7)
    texts = [
        row["msg"] for row in read_records(reference_dir, "sms_messages")[:300]
    ] + TEXTS * 8
    label_lists = [
        row["rule_hit"] for row in read_records(reference_dir, "master_hits")[:40]
    ] + ["", ",", "otp,,otp", " otp"]
    tables = {
        "sms_messages": [_random_message(rng, texts) for _ in range(600)],
        "customer_messages": [
            _random_message(rng, texts) | {"file_no": rng.choice(COHORTS)}
            for _ in range(100)
        ],
        "master_hits": [_random_hit(rng, label_lists) for _ in range(500)]
        + [_random_hit(rng, ["otp"]) | {"file_no": "gone"}],
        "customer_hits": [
            _random_hit(rng, label_lists) | {"file_no": rng.choice([*COHORTS, "gone"])}
            for _ in range(30)
        ],
        "cohort_members": [_random_member(rng) for _ in range(60)]
        + [{"pt": "void", "mobile_id": "", "back_date": None}],
        "label_rules": read_records(reference_dir, "label_rules") + EDGE_CASE_RULES,
        "next_rules": read_records(reference_dir, "next_rules") + EDGE_CASE_RULES[1:4],
        "message_reviews": [
            _make_review_record(rng, review_id, label_lists) for review_id in range(300)
        ],
        "batch_log": [_make_log_entry(rng, log_id) for log_id in range(120)],
    }
    for name in FIXED_TABLES:
        shutil.copyfile(table_path(reference_dir, name), table_path(output_dir, name))
    for name, records in tables.items():
        duplicates = [] if name in KEYED_TABLES else records[::7]
        write_with_reference_schema(
            reference_dir, name, records + duplicates, table_path(output_dir, name)
        )
    return output_dir


def write_with_reference_schema(reference_dir, table, records, path):
    """Write ``records`` to a Parquet file using the schema of ``table`` in ``reference_dir``."""
    schema = pyarrow.parquet.read_schema(table_path(reference_dir, table))
    pyarrow.parquet.write_table(pyarrow.Table.from_pylist(records, schema), path)


def _random_partition(rng, bad_dates):
    the_date, file_no = rng.choice(PARTITIONS)
    if rng.random() < 0.08:
        the_date = rng.choice(bad_dates)
        file_no = "merge_20211112_0001_L0"
    return {"the_date": the_date, "file_no": file_no}


def _random_message(rng, texts):
    partition = _random_partition(rng, [*BAD_DATES, "\n", None])
    event_time = f"{partition['the_date']} {rng.choice(TIMES_OF_DAY)}"
    return partition | {
        "row_key": f"key{rng.randrange(450)}",
        "mobile_id": rng.choice(PHONES),
        "event_time": event_time if rng.random() < 0.9 else rng.choice(BAD_TIMES),
        "app_name": rng.choice(SENDERS),
        "suspected_app_name": rng.choice(SENDERS),
        "msg": rng.choice(texts),
        "main_call_no": rng.choice(["", None, str(rng.randrange(4_000))]),
    }


def _random_hit(rng, label_lists):
    return _random_partition(rng, BAD_DATES) | {
        "mobile_id": rng.choice(PHONES),
        "time_slot": rng.choice(["t1", "t2", "t3", "t4", None]),
        "date_slot": rng.choice("01"),
        "rule_hit": rng.choice(label_lists),
    }


def _random_member(rng):
    return {
        "mobile_id": rng.choice(PHONES),
        "back_date": rng.choice(BACK_DATES),
        "pt": rng.choice(COHORTS),
    }


def _make_review_record(rng, review_id, label_lists):
    true_labels = rng.choice([*label_lists, None])
    review = {
        "review_id": review_id,
        "row_key": f"key{rng.randrange(500)}",
        "true_labels": true_labels,
    }
    return review | {"reviewer": ("r1", "r2", "R1", "r3", "", None)[review_id % 6]}


def _make_log_entry(rng, log_id):
    the_date, file_no = rng.choice([*PARTITIONS, ("2020-01-01", "no_rows")])
    delay = timedelta(hours=rng.randrange(7), microseconds=rng.choice([0, 0, 1]))
    return {
        "log_id": log_id,
        "the_date": the_date,
        "file_no": file_no,
        "stage": rng.choice(["landed", "started", "finished", "failed"]),
        "logged_at": datetime(2021, 11, 14, tzinfo=UTC) + delay,
    }
