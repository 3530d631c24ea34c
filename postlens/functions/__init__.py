"""Column expressions shared by the operators: text, time and keys."""

from postlens.functions.text import (
    compose_body, has_text, split_sentences, tokens, content_key,
)
from postlens.functions.time import month_of, day_of

__all__ = ["compose_body", "has_text", "split_sentences", "tokens", "content_key", "month_of", "day_of"]
