import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    make_document_rows,
    make_edge_case_rows,
)


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a documents DataFrame from texts, using each text's index as its ID."""
    return lambda texts: table(make_document_rows(texts), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def odd(table):
    """Return the edge-case documents, with extra columns whose names collide with the operators' own columns."""
    return table(make_edge_case_rows(), DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )
