"""Declaring named queries, and finding them again."""

import logging
from collections.abc import Callable
from functools import wraps
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokecast import plans
from spokecast.ml.regressors import NoTrainingRows
from spokecast.operators.frames import create_small_dataframe
from spokecast.schema import (
    CONDITIONS,
    RECORD_SCHEMA,
    to_ddl,
    require_columns,
    get_column_types,
)

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

CONDITIONS_DDL = to_ddl({name: RECORD_SCHEMA[name] for name in CONDITIONS})

_query_registry: dict[str, Query] = {}


def returns(*columns: str) -> Callable[[Query], Query]:
    """Declare a query with its result columns, each as "name type". Their types are checked.

    A query that needs a model, with nothing to train it on, logs a warning and has no rows.
    """
    schema = ", ".join(columns)

    def declare(build: Query) -> Query:
        @wraps(build)
        def query(spark: SparkSession, tables: str) -> DataFrame:
            try:
                result = build(spark, tables)
            except NoTrainingRows as reason:
                log.warning("%s has no rows: %s", build.__name__, reason)
                return create_small_dataframe(spark, [], schema)
            types = get_column_types(StructType.fromDDL(schema))
            require_columns(result, types)
            return result.select(*types)

        _query_registry[build.__name__] = query
        return query

    return declare


def all_queries() -> dict[str, Query]:
    """Every query of this package, by name."""
    for module in iter_modules(plans.__path__):
        import_module(f"{plans.__name__}.{module.name}")
    return dict(sorted(_query_registry.items()))
