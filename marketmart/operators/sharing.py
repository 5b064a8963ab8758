"""Materialize shared intermediate steps once and reuse them across queries that run together."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from marketmart.concurrency import map_concurrently
from marketmart.schema import Tables
from marketmart.scratch import staged

Step = Callable[[Tables], DataFrame]


@dataclass(frozen=True)
class _TablesWithSteps:
    tables: Tables
    stored: dict[Step, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def shared(compute: Step) -> Step:
    """Decorate a step to reuse its materialized result when given tables from :func:`sharing`."""

    @wraps(compute)
    def wrapper(tables: Tables) -> DataFrame:
        if isinstance(tables, _TablesWithSteps) and wrapper in tables.stored:
            return tables.stored[wrapper]
        return compute(tables)

    return wrapper


@contextmanager
def sharing(
    spark: SparkSession, tables: Tables, steps: Sequence[Step]
) -> Iterator[Tables]:
    """Yield ``tables`` with the given :func:`shared` steps materialized until the context exits."""
    with ExitStack() as stack:

        def materialize_step(step: Step) -> tuple[Step, DataFrame]:
            return step, stack.enter_context(staged(step(tables), "shared-step"))

        yield _TablesWithSteps(
            tables, dict(map_concurrently(spark, materialize_step, steps))
        )
