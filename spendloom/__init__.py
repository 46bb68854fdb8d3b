"""Load, clean, reshape and reconcile wide budget-execution extracts on Spark."""

from spendloom.layout import AmountColumn, Layout
from spendloom.runtime import build_session
from spendloom.sources.warehouse import Warehouse

__all__ = ["AmountColumn", "Layout", "Warehouse", "build_session"]
