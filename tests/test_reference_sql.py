"""Every report with reference SQL returns the same rows as DuckDB on the same extracts."""

import pytest

from compare import compare, duck
from quorum.plans import billing, campaigns, caseflow, finance, indicators, observations, receivables, registry, slips, validation

MODULES = [finance, receivables, billing, slips, campaigns, registry, caseflow, indicators, validation, observations]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, "run_" + name[:-4].lower())]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, data_root, folder, module, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(module, "run_" + name)(spark, data_dir)
    ok, message = compare(df, duck(data_dir), getattr(module, name.upper() + "_SQL"))
    assert ok, message
