"""The layer queries against their plain-SQL statements, on regular and odd rows."""

import pytest

from chainledger.operators.bronze import BRONZE_TRANSACTIONS_SQL
from chainledger.operators.registry import TOKEN_REGISTRY_SQL
from chainledger.plans import layers
from chainledger.sources.explorer import READ_TXLIST_PAGES_SQL
from tests.conftest import rows_of, sql_rows

CASES = [
    ("token_registry", layers.registry, TOKEN_REGISTRY_SQL),
    ("read_txlist_pages", layers.landed_rows, READ_TXLIST_PAGES_SQL),
    ("bronze_transactions", layers.bronze, BRONZE_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_query_matches_sql(spark, request, folder, name, query, sql):
    root = request.getfixturevalue(folder)
    got = rows_of(query(spark, root))
    want = sql_rows(root, sql)
    assert len(got) == len(want)
    assert got == want
