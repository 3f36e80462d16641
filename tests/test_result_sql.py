"""Every report with result SQL returns the same rows as that SQL run on DuckDB."""

import pytest

from tallyhub import jobs
from tallyhub.result_sql import result_sql_names, result_sql

from compare import diff, duck_rows


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", result_sql_names())
def test_matches_result_sql(spark, data_dir, dataset, name):
    folder = f"{data_dir}/{dataset}"
    df = getattr(jobs, name)(spark, folder)
    rows = df.collect()
    cols, expected = duck_rows(folder, result_sql(name))
    assert diff(rows, df.columns, cols, expected) is None
