"""Business rules that map customer value and churn risk to recommended actions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.literals import map_lookup

# Customers above this churn probability are considered high risk.
RISK_THRESHOLD = 0.5

# Display label for each action code.
ACTION_LABELS = {
    "retain": "🔴 Retain Immediately",
    "let_go": "⚪ Let Go",
    "nurture": "🟢 Nurture",
    "monitor": "🔵 Monitor",
}

# Inclusive lower bounds of the dashboard's churn risk tiers, in percent.
MEDIUM_RISK_PERCENT = 33
HIGH_RISK_PERCENT = 66


def choose_action(high_risk: Column, high_value: Column) -> Column:
    """Return the action code for a quadrant of the risk/value matrix."""
    return (
        F.when(high_risk & high_value, "retain")
        .when(high_risk, "let_go")
        .when(high_value, "nurture")
        .otherwise("monitor")
    )


def action_label(code: Column | str) -> Column:
    """Return the display label for an action code."""
    return map_lookup(code, ACTION_LABELS)


def action_code(label: Column | str) -> Column:
    """Return the action code for a display label, or null if the label is unknown."""
    return map_lookup(label, {text: code for code, text in ACTION_LABELS.items()})


def risk_tier(risk_percent: Column) -> Column:
    """Bucket a churn risk percentage into ``low``, ``medium`` or ``high``."""
    return (
        F.when(risk_percent >= HIGH_RISK_PERCENT, "high")
        .when(risk_percent >= MEDIUM_RISK_PERCENT, "medium")
        .otherwise("low")
    )
