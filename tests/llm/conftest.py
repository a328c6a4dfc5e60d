import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from tests.support import create_df
from tillwatch.llm import plans
from tillwatch.llm.tokens import vocabulary_path

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")


@pytest.fixture
def no_documents(spark):
    return create_df(spark, plans.DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def encoder():
    return plans.load_document_encoder()


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that tokenizes the full text and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(vocabulary_path(plans.WORD_VOCABULARY))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        plans.END_ID,
    ]
