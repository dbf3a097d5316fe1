import pytest

from tests.llm.samples import EDGE_CASE_SCHEMA, make_edge_case_rows
from tests.support import make_df


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def awkward(spark):
    """Return edge-case texts and IDs, plus columns that collide with operator column names."""
    return make_df(spark, make_edge_case_rows(), EDGE_CASE_SCHEMA).coalesce(2)


@pytest.fixture
def no_documents(spark):
    return make_df(spark, [], "doc_id long, text string")
