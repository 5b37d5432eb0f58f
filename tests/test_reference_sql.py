"""Every ledger job with reference SQL returns the same rows as that SQL, on the
regular folder and on the folder with odd rows (nulls, repeats, repeated keys)."""

import pytest

from bizlens.plans import ledger_jobs
from bizlens.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    import os
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"missing {data_dir}")
    df = getattr(ledger_jobs, name)(spark, data_dir)
    got = df.collect()
    con = duck(data_dir)
    rel = con.sql(REFERENCE_SQL[name])
    want = rel.fetchall()
    assert list(df.columns) == list(rel.columns), f"columns {df.columns} vs {rel.columns}"
    assert_same_rows(got, want, df.columns)


def test_sales_ledger_clean_is_idempotent(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F
    from bizlens.plans.ledger_jobs import land_sales_ledger
    from bizlens.sources import tables as tb
    raw = tb.txn_lines(spark, odd_dir)
    once = land_sales_ledger(raw, str(tmp_path / "a"))
    twice = land_sales_ledger(once, str(tmp_path / "b"))
    a = sorted(map(tuple, once.collect()), key=str)
    b = sorted(map(tuple, twice.collect()), key=str)
    assert a == b
    assert once.count() == raw.select("line_id").distinct().count()
    assert once.columns == raw.columns
    assert once.where(F.col("product") != F.trim(F.regexp_replace("product", r"\s+", " "))).count() == 0
