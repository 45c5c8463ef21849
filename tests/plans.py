"""Looking at physical plans."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

UNWANTED_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().sparkPlan().toString()


def find_unwanted_operators(plans: Iterable[str]) -> list[str]:
    """The operators in some plans that would not scale."""
    return [
        operator
        for plan in plans
        for operator in UNWANTED_OPERATORS
        if operator in plan
    ]


def count_shuffled_rows(rows: DataFrame) -> int:
    """Compute the rows, and count those that went through a shuffle on the way."""

    def below(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return below(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return below(node.plan())
        own = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return own + sum(
            below(node.children().apply(number))
            for number in range(node.children().size())
        )

    rows.collect()
    return below(rows._jdf.queryExecution().executedPlan())
