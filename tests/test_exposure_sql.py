"""Advisory exposure and version outliers agree with their reference SQL on the small and the odd tables."""

import pytest

from fleetlens.plans import exposure
from fleetlens.plans import exposure_sql as sql
from oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query, reference", [
    (exposure.advisory_exposure, sql.ADVISORY_EXPOSURE_SQL), (exposure.drift_outliers, sql.DRIFT_OUTLIERS_SQL),
    (exposure.advisory_fix_times, sql.ADVISORY_FIX_TIMES_SQL)])
def test_matches_reference_sql(spark, request, folder, query, reference):
    base = request.getfixturevalue(folder)
    assert_same_rows(query(spark, base), duck_rows(base, reference), f"{query.__name__} on {folder}")
