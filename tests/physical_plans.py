"""Helpers for inspecting Spark physical plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import takewhile
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    """Return the columns read by each scan in the physical plan."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", explain_plan(df, "formatted"))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def gathers_whole_rows(plan: str) -> bool:
    """Return whether rows shuffle to a single partition with no prior limit or aggregate coarser than station-hour."""
    operators = [
        (len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()
    ]
    for index, (depth, operator) in enumerate(operators):
        descendants = (
            line
            for _, line in takewhile(
                lambda node: node[0] > depth, operators[index + 1 :]
            )
        )
        reduces_rows = re.compile(
            r"Limit|Aggregate\(keys?=\[(?!station_id#\d+L, ts#|reading_id#)"
        ).search
        if "Exchange SinglePartition" in operator and not any(
            map(reduces_rows, descendants)
        ):
            return True
    return False


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the `with` block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(explain_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans
