"""Column expressions shared by the operators; all run inside the JVM."""

from loadstar.functions.text import NULL_TOKENS, WHITESPACE, null_tokens_to_null, strip, title_case
from loadstar.functions.numeric import round_div
from loadstar.functions.labels import bucketize
from loadstar.functions.keys import key_text, value_text

__all__ = ["NULL_TOKENS", "WHITESPACE", "null_tokens_to_null", "strip", "title_case",
           "round_div", "bucketize", "key_text", "value_text"]
