"""Declarative data quality rules, all evaluated in one pass over a table.

Rules follow SQL's three-valued logic. A row that violates a rule is *quarantined*, a row that
passes every rule is *clean*, and a row with no violations where a rule evaluates to null is
*undecided*.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.functions.literals import sql_literal, sql_name
from plantflow.operators.joins import semi_join_parent
from plantflow.operators.membership import flag_key_exists

CLEAN = "clean"
QUARANTINED = "quarantined"
UNDECIDED = "undecided"
UNDECIDED_REASON = "Unknown"


@dataclass(frozen=True)
class RowRule:
    """A row-level check. `broken_when` is a Spark SQL predicate that is true for violations."""

    name: str
    reason: str
    broken_when: str
    category: str = "validity"


@dataclass(frozen=True)
class ForeignKeyRule:
    """A check that each value of `column` exists in the same column of table `parent`. Nulls are violations."""

    name: str
    reason: str
    column: str
    parent: str
    category: str = "integrity"


Rule = RowRule | ForeignKeyRule
ParentLookup = Callable[[str], DataFrame]


def flag_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    get_parent: ParentLookup | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add validation results to every row, without dropping or duplicating any.

    Adds one boolean column per rule (named after the rule and true on violation), `dq_status`,
    and `dq_reason`: the reason of the first violated rule, or null for a clean row.
    `get_parent` returns a parent table by name. `stored` means that parents are read from storage, not computed.
    """
    joined, conditions = df, {}
    for rule in rules:
        name = sql_name(rule.name)
        if isinstance(rule, ForeignKeyRule):
            joined = flag_key_exists(
                joined,
                get_parent(rule.parent),
                rule.column,
                rule.name,
                sample_from=df,
                stored=stored,
            )
            conditions[name] = f"{name} IS NULL"
        else:
            conditions[name] = rule.broken_when
    flagged = joined.selectExpr(
        *map(sql_name, df.columns),
        *(f"({condition}) AS {name}" for name, condition in conditions.items()),
    )

    any_violated = f"({' OR '.join(conditions) or 'false'})"
    reason_cases = " ".join(
        f"WHEN {sql_name(rule.name)} THEN {sql_literal(rule.reason)}" for rule in rules
    )
    return flagged.selectExpr(
        "*",
        f"""CASE WHEN {any_violated} THEN '{QUARANTINED}'
                 WHEN {any_violated} IS NULL THEN '{UNDECIDED}'
                 ELSE '{CLEAN}'
            END AS dq_status""",
        f"CASE {reason_cases} WHEN {any_violated} IS NULL THEN '{UNDECIDED_REASON}' END AS dq_reason",
    )


def has_status(*statuses: str) -> Column:
    """Return a predicate matching rows whose `dq_status` is one of `statuses`."""
    return F.col("dq_status").isin(*statuses)


def passes_row_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate matching rows that pass every row rule. As a filter it is pushed down to the scan."""
    conditions = [
        f"NOT ({rule.broken_when})" for rule in rules if isinstance(rule, RowRule)
    ]
    return F.expr(" AND ".join(conditions) or "true")


def filter_clean_rows(
    df: DataFrame, rules: Sequence[Rule], get_parent: ParentLookup
) -> DataFrame:
    """Return the rows that `flag_violations` would mark clean, without the cost of computing reasons."""
    clean = df.filter(passes_row_rules(rules))
    for rule in rules:
        if isinstance(rule, ForeignKeyRule):
            clean = semi_join_parent(
                clean, get_parent(rule.parent), rule.column, sample_from=df
            )
    return clean


def count_violations(
    flagged: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return `rows_checked` and `issue_count` per `rule_name`. A row counts toward every rule it violates."""
    counts = _count_where(
        flagged, {rule.name: sql_name(rule.name) for rule in rules}, group_by
    )
    return counts.toDF(*group_by, "rule_name", "issue_count", "rows_checked")


def count_by_category(
    flagged: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return `rows_checked` and `failing_rows` per rule `category`. A row counts at most once per category."""
    failure_conditions = {
        category: " OR ".join(
            sql_name(rule.name) for rule in rules if rule.category == category
        )
        for category in sorted({rule.category for rule in rules})
    }
    return _count_where(flagged, failure_conditions, group_by).toDF(
        *group_by, "category", "failing_rows", "rows_checked"
    )


def _count_where(
    df: DataFrame, conditions: Mapping[str, str], group_by: Sequence[str]
) -> DataFrame:
    """Return each condition's name, matching row count and total row count per group, in a single pass."""
    count_exprs = ", ".join(
        f"{sql_literal(name)}, count_if({condition})"
        for name, condition in conditions.items()
    )
    counts = df.groupBy(*group_by).agg(
        F.expr(f"map({count_exprs}) AS met"), F.expr("count(*) AS all_rows")
    )
    return counts.selectExpr(*group_by, "explode(met)", "all_rows")
