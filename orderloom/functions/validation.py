"""Validation rules for incoming orders."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Maps a rule name to its SQL condition.
Rules = Mapping[str, str]

# Product and status are not checked. NaN sorts above infinity, so the price rule rejects both.
ORDER_RULES: Rules = {
    "order_id": "order_id IS NOT NULL",
    "customer_id": "customer_id IS NOT NULL",
    "quantity": "quantity > 0",
    "unit_price": "unit_price >= 0 AND unit_price < double('Infinity')",
    "order_ts": "order_ts IS NOT NULL",
}


def passes_rules(rules: Rules = ORDER_RULES) -> Column:
    """Combine all rules into one predicate that supports pushdown. It can evaluate to null."""
    return expr(" AND ".join(f"({condition})" for condition in rules.values()))


def is_valid(rules: Rules = ORDER_RULES) -> Column:
    """Check whether a row passes every rule. Never null, so a row is always valid or invalid."""
    return passes_rules(rules).eqNullSafe(True)


def violates_rule(condition: str) -> Column:
    """Check whether a row fails a rule, meaning its condition evaluates to false or null."""
    return expr(f"({condition}) IS NOT TRUE")
