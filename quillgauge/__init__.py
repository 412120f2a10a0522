"""Book review analytics on Apache Spark: compare author reputation with reader sentiment."""

from quillgauge.functions.lexicon import DEFAULT_LEXICON, Lexicon
from quillgauge.session import get_session

__all__ = ["DEFAULT_LEXICON", "Lexicon", "get_session"]
