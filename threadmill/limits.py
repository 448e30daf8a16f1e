"""Argument validation and row limits for the few tables collected to the driver."""

from pyspark.sql import DataFrame, Row


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` if any count or limit is less than 1."""
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows of ``df``, or return None if it has more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows
