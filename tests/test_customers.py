"""The clean transaction log, RFM and CLV features against their DuckDB references."""

import pytest

from fareworth.plans import customers, reference_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
@pytest.mark.parametrize("job", ["rfm", "confirmed_bookings_window", "clv_features"])
def test_matches_reference_sql(spark, duck, request, which, job):
    data_dir = request.getfixturevalue(which)
    df = getattr(customers, job)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), reference_sql(job))
