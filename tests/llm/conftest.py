import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA

CONFLICTING_COLUMN_NAMES = "score kept n_words secrets detections position key size ids shard hash _key _row n_pseudonyms".split()


@pytest.fixture
def awkward(frame) -> DataFrame:
    """Edge-case documents in several partitions, with extra columns that collide with output and intermediate names."""
    documents_df = frame(DOCUMENTS_SCHEMA, *EDGE_CASE_DOCUMENTS).repartition(3)
    return documents_df.withColumns(
        {name: F.lit("clash") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


@pytest.fixture
def no_documents(frame) -> DataFrame:
    return frame(DOCUMENTS_SCHEMA)


@pytest.fixture
def texts(frame):
    """Build a documents DataFrame from text values, with sequential ids starting at 0."""
    return lambda *values: frame(
        DOCUMENTS_SCHEMA, *((doc_id, text, "a") for doc_id, text in enumerate(values))
    )
