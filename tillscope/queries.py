"""Registry of built-in queries by name. Each takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillscope.models import queries as models
from tillscope.payments import queries as payments
from tillscope.recipes import columns, tables
from tillscope.sales import queries as sales
from tillscope.shoppers import queries as shoppers
from tillscope.warehouse import queries as warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (shoppers, payments, sales, warehouse, models, tables, columns)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
