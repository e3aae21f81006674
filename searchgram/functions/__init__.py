"""Column expressions shared by the operators; all are Spark built-ins."""

from searchgram.functions.logline import (
    client_of, decode_body, log_time_of, status_of, strip_controls,
)
from searchgram.functions.search import (
    batch_phrase, is_batch_search, is_live_search, java_regex_quote,
    live_term, live_term_position, may_hold, ngram_length_of_run, normalized_phrase,
    ngram_of_run, ngram_runs, tokens_of, url_decoded_phrase,
)

__all__ = [
    "batch_phrase", "client_of", "decode_body", "is_batch_search",
    "is_live_search", "java_regex_quote", "live_term", "live_term_position",
    "log_time_of", "may_hold", "ngram_length_of_run", "ngram_of_run",
    "ngram_runs", "normalized_phrase", "status_of", "strip_controls",
    "tokens_of", "url_decoded_phrase",
]
