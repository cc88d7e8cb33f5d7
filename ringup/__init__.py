"""Reconcile delivery-marketplace orders with their point-of-sale (POS) transactions."""

from ringup.plans.reconciliation import Reconciliation, match_orders
from ringup.rules import MatchRules
from ringup.schemas import SchemaError
from ringup.session import build_session

__all__ = [
    "MatchRules",
    "Reconciliation",
    "SchemaError",
    "build_session",
    "match_orders",
]
