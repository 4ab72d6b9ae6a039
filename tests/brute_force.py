"""Row-by-row reference implementation of the rule, label and date logic in plain Python."""

import re
from datetime import date

from rulesieve.sources.tables import PATTERN_COLUMNS


def get_active_rules(rules):
    active_rules = [
        rule
        for rule in rules
        if rule["is_active"] == 1 and rule["rule_level"] in (1, 2)
    ]
    return sorted(active_rules, key=lambda rule: (rule["rule_level"], rule["id"]))


def patterns(rule):
    return [rule[column] for column in PATTERN_COLUMNS.values()]


def get_fired_rules(rules, text):
    """Return the subset of the active ``rules`` that fire on ``text``."""
    label_by_rule_id = {rule["rule_id"]: rule["class_label_en"] for rule in rules}
    fired_rules = []
    for rule in rules if text is not None else []:
        *forward, backward = patterns(rule)
        is_eligible = rule["rule_level"] == 1 or label_by_rule_id[rule["upper_id"]] in (
            fired["class_label_en"] for fired in fired_rules
        )
        matches_forward = is_eligible and all(
            re.search(pattern, text) for pattern in forward
        )
        if matches_forward and not (backward != "." and re.search(backward, text)):
            fired_rules.append(rule)
    return fired_rules


def rule_hit(rules, text):
    return ",".join(
        sorted(
            {
                label
                for rule in get_fired_rules(rules, text)
                for label in rule["class_label_en"].split(",")
            }
        )
    )


def parse_labels(labels_csv):
    return set(labels_csv.split(",")) - {""}


def day(text):
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def get_reviewed_labels(reviews):
    labelled_reviews = sorted(
        (row for row in reviews if row["true_labels"] is not None),
        key=lambda row: row["review_id"],
    )
    return {
        row["row_key"]: parse_labels(row["true_labels"]) for row in labelled_reviews
    }


def get_distinct_texts(messages):
    return {(row["row_key"], row["msg"]) for row in messages if row["msg"] is not None}
