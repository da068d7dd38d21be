"""Check that every job expressible in SQL matches its reference query on edge-case, sample and empty feeds."""

import pytest

from annalake.catalog import JOBS
from annalake.mart import sql as mart_sql
from tests.support.compare import assert_matches_sql, get_job_sql
from tests.support.parallel import start_cases

# End-to-end warehouse runs are compared in test_warehouse.py.
STATEMENTS = {
    name: get_job_sql(name)
    for name, job in JOBS.items()
    if get_job_sql(name) and ".plans." not in job.__module__
}
DIMENSIONS = {
    "dm_code_dimensions": mart_sql.CODE_DIMENSION_MEMBERS,
    "dm_dim_reg_per": mart_sql.REGISTRATION_MONTHS_IN_USE,
}


def compare(spark, source, name):
    result_df = JOBS[name](spark, source)
    if name in DIMENSIONS:
        assert result_df.filter("load_dttm IS NULL").isEmpty()
        result_df = result_df.drop("load_dttm")
    assert_matches_sql(result_df, (STATEMENTS | DIMENSIONS)[name], source)


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, sample, empty):
    sources = {"awkward": awkward, "sample": sample, "empty": empty}
    yield from start_cases(
        request, lambda job, feeds: compare(spark, sources[feeds], job)
    )


@pytest.mark.parametrize("feeds", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("job", [*STATEMENTS, *DIMENSIONS])
def test_job_matches_reference_sql(request, comparisons, job, feeds):
    comparisons[request.node.nodeid].result()
