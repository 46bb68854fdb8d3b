"""Helpers that pack the columns of wide query results into arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.layout import Layout
from spendloom.operators.reshape import pack_columns


def pack_amounts(df: DataFrame) -> DataFrame:
    """Pack the amount columns into an ``amounts`` array, preserving column order."""
    return pack_columns(df, Layout.of(df.columns).amount_names, "amounts")


def pack_labels(df: DataFrame) -> DataFrame:
    """Pack the label columns into a ``labels`` array, preserving column order."""
    return pack_columns(df, Layout.of(df.columns).labels, "labels")
