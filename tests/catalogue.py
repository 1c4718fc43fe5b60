"""Registry of all library queries, discovered by scanning the ``queries`` package."""

import inspect
import pkgutil
from importlib import import_module

import clickmill.queries

QUERIES, SQL = {}, {}

for _, module_name, _ in pkgutil.iter_modules(
    clickmill.queries.__path__, "clickmill.queries."
):
    module = import_module(module_name)
    if module_name.endswith((".tables", ".shared_sql")):
        continue
    for name, function in inspect.getmembers(module, inspect.isfunction):
        if function.__module__ == module_name and not name.startswith("_"):
            QUERIES[name] = function
            if statement := getattr(module, f"{name.upper()}_SQL", None):
                SQL[name] = statement
