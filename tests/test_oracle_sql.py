"""Each job with a stated SQL answer equals that SQL, at sf0.01 and on the odd tables."""

import os

import pytest

from ledgerflow.plans import registry
from ledgerflow.plans.sql import available, load
from tests.oracle import assert_same

NAMES = [n for n in available() if n in registry.JOBS]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    df = registry.JOBS[name](spark, tables)
    assert_same(df, tables, load(name))
