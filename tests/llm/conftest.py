import pytest

from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents with null metadata and extra columns whose names collide with those the operators add."""
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    colliding_names = "count score size name value label group data start ids length piece word kept n_bytes n_words _text"
    return docs.selectExpr(
        "*", *(f"'x' AS `{name}`" for name in colliding_names.split())
    )


@pytest.fixture(scope="session")
def unruly_docs(spark, odd_docs):
    """Edge-case documents with every row duplicated, plus one row with a null ID."""
    null_id_df = spark.createDataFrame(
        [(None, EDGE_CASE_TEXTS[6], None, None, None)], DOCUMENTS_SCHEMA
    )
    return (
        odd_docs.unionByName(odd_docs)
        .unionByName(null_id_df, allowMissingColumns=True)
        .coalesce(3)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, {})
