"""Code tables of the trip data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes and their labels; any other code, 0 and NULL included, is "Other".
PAYMENT_TYPE_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}
OTHER_PAYMENT = "Other"


def payment_type_label(code: Column, labels: dict[int, str] | None = None) -> Column:
    """Label of a payment type code."""
    labels = PAYMENT_TYPE_LABELS if labels is None else labels
    expr = None
    for value, label in labels.items():
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    return expr.otherwise(OTHER_PAYMENT)
