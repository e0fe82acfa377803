"""Each named check against the SQL that states what it returns, on the sf0.01 tables and on
a small copy with NULLs, repeated rows and repeated keys."""

from pathlib import Path

import pytest

from parity.plans import catalog
from tests.helpers import diff_report, duck_tables, norm_rows

SQL_DIR = Path(catalog.__file__).resolve().parent / "sql"
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = Path(data_root) / request.param
    if not path.exists():
        path = Path(data_root).parent / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_tables(folder)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, folder, duck, name):
    df = getattr(catalog, name)(spark, folder)
    got = df.collect()
    rel = duck.sql((SQL_DIR / f"{name}.sql").read_text())
    want = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    a, b = norm_rows(got), norm_rows(want)
    assert a == b, diff_report(a, b)
