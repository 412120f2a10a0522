import pytest
from sentencepiece import SentencePieceProcessor

from quillgauge.llm.queries import BYTE_LEVEL_FILE, PIECE_MODEL_FILE
from quillgauge.llm.sentence_pieces import PieceModel
from quillgauge.llm.vocabularies import ByteLevelVocabulary, resolve_tokenizer_path


@pytest.fixture(scope="session")
def pieces() -> PieceModel:
    return PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="session")
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


@pytest.fixture(scope="session")
def byte_level() -> ByteLevelVocabulary:
    return ByteLevelVocabulary(resolve_tokenizer_path(BYTE_LEVEL_FILE))
