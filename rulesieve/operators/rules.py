"""Load, validate and order the active rules before any messages are read."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, get

from rulesieve.functions.literals import literal_array, create_literal_df
from rulesieve.functions.patterns import (
    has_conditional_group,
    get_compile_error,
    to_java,
)
from rulesieve.operators.bounds import collect_at_most
from rulesieve.sources.tables import PATTERN_COLUMNS

# Sentinel backward pattern that excludes nothing. As a forward pattern it is evaluated as a normal regex.
NO_EXCLUSION = "."
# Capped because rules are embedded in the query plan, which is sent to every task.
MAX_ACTIVE_RULES = 10_000


class InvalidRulesError(ValueError):
    """Raised when active rules fail validation. The message lists every invalid rule."""


def is_active_rule() -> Column:
    """Return a predicate that selects the rule table rows used for labelling."""
    return (col("is_active") == 1) & col("rule_level").isin(1, 2)


@dataclass(frozen=True)
class Rule:
    """An active rule. ``position`` is its zero-based index in the evaluation order.

    A level-2 rule is evaluated only on rows where one of its ``openers`` fired. Openers are the earlier
    rules whose full label equals the parent's label. ``stage`` is their highest stage plus one.
    """

    position: int
    rule_id: str
    level: int
    forward: tuple[str, str, str]
    backward: str | None
    label: str
    domain: str | None
    openers: tuple[int, ...]
    stage: int

    @property
    def label_pieces(self) -> list[str]:
        return self.label.split(",")

    @property
    def patterns(self) -> dict[str, str]:
        """The rule's patterns, keyed by slot name."""
        slots = zip(PATTERN_COLUMNS, (*self.forward, self.backward), strict=True)
        return {slot: pattern for slot, pattern in slots if pattern is not None}


@dataclass(frozen=True)
class RuleSet:
    """Validated active rules in evaluation order: level 1, then level 2, each in file order."""

    rules: tuple[Rule, ...]

    @classmethod
    def from_table(cls, rule_table: DataFrame, order_by: str = "id") -> RuleSet:
        """Load the active rules from a rule table. Raises InvalidRulesError listing all validation errors."""
        rows = collect_at_most(
            rule_table.filter(is_active_rule()), MAX_ACTIVE_RULES, "running rules"
        )
        rows.sort(key=lambda row: (row.rule_level, row[order_by]))
        errors = list(_iter_validation_errors(rule_table.sparkSession, rows, order_by))
        if errors:
            raise InvalidRulesError("; ".join(errors))
        return cls(tuple(_build_linked_rules(rows)))

    def __iter__(self) -> Iterator[Rule]:
        return iter(self.rules)

    def __len__(self) -> int:
        return len(self.rules)

    def __getitem__(self, position: int) -> Rule:
        return self.rules[position]

    @property
    def patterns(self) -> list[str]:
        """The distinct patterns across all rules."""
        return list(
            dict.fromkeys(
                pattern for rule in self for pattern in rule.patterns.values()
            )
        )

    def giving(self, label: str) -> RuleSet:
        """Return a rule set pruned to the rules that assign ``label`` and their transitive openers."""
        required_positions: set[int] = set()
        for rule in reversed(self.rules):
            if label in rule.label_pieces or rule.position in required_positions:
                required_positions |= {rule.position, *rule.openers}
        position_map = {old: new for new, old in enumerate(sorted(required_positions))}
        return RuleSet(
            tuple(
                replace(
                    self[old],
                    position=new,
                    openers=tuple(position_map[opener] for opener in self[old].openers),
                )
                for old, new in position_map.items()
            )
        )

    def stages(self) -> list[list[Rule]]:
        """Group rules by stage. Rules in a stage depend only on earlier stages, so they can be evaluated together."""
        rules_by_stage = defaultdict(list)
        for rule in self:
            rules_by_stage[rule.stage].append(rule)
        return [rules_by_stage[stage] for stage in sorted(rules_by_stage)]

    def attribute(
        self, name: str, position: Column | str = "position", data_type: str = "string"
    ) -> Column:
        """Look up an attribute of the rule at ``position``, using a literal array to avoid a join."""
        return get(
            literal_array((getattr(rule, name) for rule in self), data_type), position
        )

    def for_each(self, counts: DataFrame) -> DataFrame:
        """Re-key counts from ``position`` to ``rule_id``, filling in zeros for missing rules."""
        rows = ((rule.position, rule.rule_id) for rule in self)
        rule_ids_df = create_literal_df(
            counts.sparkSession, rows, "position int, rule_id string"
        )
        return rule_ids_df.join(counts, "position", "left").drop("position").fillna(0)


def _build_linked_rules(rows: Sequence[Row]) -> Iterator[Rule]:
    label_by_rule_id = {row.rule_id: row.class_label_en for row in rows}
    rules_by_label: dict[str, list[Rule]] = defaultdict(list)
    for position, row in enumerate(rows):
        *forward, backward = (row[column] for column in PATTERN_COLUMNS.values())
        openers = (
            rules_by_label[label_by_rule_id[row.upper_id]]
            if row.rule_level == 2
            else []
        )
        rule = Rule(
            position=position,
            rule_id=row.rule_id,
            level=row.rule_level,
            forward=tuple(forward),
            backward=None if backward == NO_EXCLUSION else backward,
            label=row.class_label_en,
            domain=row.domain_label_en,
            openers=tuple(opener.position for opener in openers),
            stage=max((opener.stage + 1 for opener in openers), default=0),
        )
        rules_by_label[rule.label].append(rule)
        yield rule


def _iter_validation_errors(
    spark: SparkSession, rows: Sequence[Row], order_by: str
) -> Iterator[str]:
    compile_in_java = spark._jvm.java.util.regex.Pattern.compile
    id_counts = Counter(row.rule_id for row in rows if row.rule_id)
    for row in rows:
        prefix = f"rule {row.rule_id or '(unnamed)'} at {order_by} {row[order_by]}"
        for column in ("rule_id", *PATTERN_COLUMNS.values(), "class_label_en"):
            if not row[column]:
                yield f"{prefix}: {column} is empty"
        for column in PATTERN_COLUMNS.values():
            if row[column] and (
                error := _get_pattern_error(row[column], compile_in_java)
            ):
                yield f"{prefix}: {column} is broken ({error})"
        if id_counts[row.rule_id] > 1:
            yield f"{prefix}: another running rule has the same rule_id"
        if row.rule_level == 2 and row.upper_id not in id_counts:
            yield f"{prefix}: its parent {row.upper_id} is not a running rule"


def _get_pattern_error(pattern: str, compile_in_java) -> str | None:
    if error := get_compile_error(pattern):
        return error
    try:
        if not has_conditional_group(pattern):
            compile_in_java(to_java(pattern))
    except IllegalArgumentException as exc:
        return str(exc).splitlines()[0]
    return None
