"""Column expressions: typing rules, text normalisation and sentiment scoring."""

from mercalake.functions.casting import (lenient_date, lenient_int, narrow_int, strip_white,
                                         timestamp_text)
from mercalake.functions.text import (composite_key, flatten_newlines, folded_tokens, landing_name,
                                      nfc, normalized, search_phrase, strip_spaces, tokens)

__all__ = [
    "composite_key", "flatten_newlines", "folded_tokens", "landing_name", "lenient_date", "lenient_int",
    "narrow_int", "nfc", "normalized", "search_phrase", "strip_spaces", "strip_white",
    "timestamp_text", "tokens",
]
