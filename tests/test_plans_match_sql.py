"""Check that every deterministic plan returns the same rows as its reference SQL."""

import importlib
import importlib.util

import pytest

from tests.support import assert_matches_sql
from tillwatch.cli import get_commands


def find_plans_with_sql():
    for plan in get_commands().values():
        sql_module_name = f"{plan.__module__}_sql"
        if not importlib.util.find_spec(sql_module_name):
            continue
        statements = vars(importlib.import_module(sql_module_name))
        if statement := statements.get(plan.__name__.upper()):
            yield pytest.param(plan, statement, id=plan.__name__)


@pytest.mark.parametrize(("plan", "statement"), list(find_plans_with_sql()))
def test_plan_matches_reference_sql(spark, data_dir, plan, statement):
    assert_matches_sql(plan(spark, data_dir), data_dir, statement)
