"""Every job with reference SQL returns exactly the rows the SQL states."""

import pytest

from sluice import jobs
from sluice.reference_sql import reference_sql
from tests.compare import assert_same_rows

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, reference_sql()[name])
