"""DataFrame text operators: sentiment, translation, summarization, question answering, embeddings and completion.

Each ``with_...`` operator adds a column, using either a built-in method that needs no model weights or a
caller-supplied ``TextModel``. The built-in methods are word-based and far simpler than a language model.
"""

from matinee.operators.text.answers import with_answer, with_yes_no
from matinee.operators.text.completion import complete_conversations, with_completion
from matinee.operators.text.embedding import with_embedding
from matinee.operators.text.models import TextModel
from matinee.operators.text.sentiment import with_sentiment
from matinee.operators.text.sql_functions import register_text_functions
from matinee.operators.text.summary import with_summary
from matinee.operators.text.translation import with_translation

__all__ = [
    "TextModel",
    "complete_conversations",
    "register_text_functions",
    "with_answer",
    "with_completion",
    "with_embedding",
    "with_sentiment",
    "with_summary",
    "with_translation",
    "with_yes_no",
]
