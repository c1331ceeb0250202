"""Looking at physical plans."""

import io
from collections.abc import Iterator
from contextlib import redirect_stdout
from typing import NamedTuple

from pyspark.sql import DataFrame


def get_physical_plan(frame: DataFrame) -> str:
    """The text of ``frame.explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as text:
        frame.explain("formatted")
    return text.getvalue()


class ShuffleSize(NamedTuple):
    """The rows that a shuffle moved, and the partitions that it dealt them to."""

    rows: int
    partitions: int


def measure_shuffle_sizes(frame: DataFrame) -> list[ShuffleSize]:
    """Compute ``frame``, and give the size of each shuffle in its final plan."""

    def below(node) -> Iterator[ShuffleSize]:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from below(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from below(node.plan())
        elif name == "Exchange":
            yield ShuffleSize(
                node.metrics().apply("shuffleRecordsWritten").value(),
                node.numPartitions(),
            )
        children = node.children()
        for i in range(children.size()):
            yield from below(children.apply(i))

    frame.collect()
    return list(below(frame._jdf.queryExecution().executedPlan()))
