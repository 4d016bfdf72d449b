"""Token counts for full texts and all their prefixes, used for truncation and token budgets.

These are column functions: they need no shuffle, preserve duplicate rows and leave other columns
unchanged. Null texts are counted as empty.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_max, left, transform, when
from sentencepiece import SentencePieceProcessor

from roomtally.llm.batches import broadcast_model, list_array, map_texts, struct_array
from roomtally.llm.prefix_counts import PrefixCounter

# Covers whitespace, case, compatibility forms and unknown characters, which other models alter.
_PROBE_TEXT = (
    "  The ﬁrst\tprobe,  of 1234 <s> unbelievable cafés\n\U0001f9ff\U0001f9ff "
)


def load_vocabulary(model_file: str) -> dict[str, float]:
    """Load piece scores from a SentencePiece BPE model with byte fallback and no normalisation."""
    model = SentencePieceProcessor(model_file=model_file)
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    piece_ids = [
        i for i in range(len(model)) if not any(check(i) for check in reserved_checks)
    ]
    scores = dict(zip(model.id_to_piece(piece_ids), model.get_score(piece_ids)))
    expected = [
        len(model.encode(_PROBE_TEXT[:end])) for end in range(len(_PROBE_TEXT) + 1)
    ]
    if PrefixCounter(scores).counts([_PROBE_TEXT])[0].tolist() != expected:
        raise ValueError(
            f"{model_file} is not an unnormalised BPE model with byte fallback"
        )
    return scores


class TokenCounter:
    """Counts tokens as SentencePiece does, excluding BOS, EOS and other special tokens."""

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        self._counter = broadcast_model(
            spark, PrefixCounter(load_vocabulary(model_file))
        )

    def prefix_counts(self, text: Column | str) -> Column:
        """Return a zero-indexed array whose element ``n`` is the token count of ``text[:n]``.

        Once stored, it lets :func:`truncate` apply any budget without the tokenizer.
        """
        counter = self._counter

        def compute(texts: pa.Array) -> pa.Array:
            counts, offsets = counter.value.counts(texts.to_pylist())
            return list_array(counts.astype(np.int32), np.diff(offsets))

        return map_texts(text, compute, "array<int>")

    def measure(self, text: Column | str, budget: int) -> Column:
        """Return a struct of ``n_tokens``, ``fit_chars`` and ``fit_tokens``.

        ``n_tokens`` counts the full text; the other two measure the longest prefix of at most
        ``budget`` tokens. The per-prefix counts never leave the Spark task.
        """
        if budget < 0:
            raise ValueError("A budget cannot be negative")
        counter = self._counter

        def compute(texts: pa.Array) -> pa.Array:
            counts, offsets = counter.value.counts(texts.to_pylist())
            within_budget = np.flatnonzero(counts <= budget)
            longest_prefix = within_budget[
                np.searchsorted(within_budget, offsets[1:]) - 1
            ]
            return struct_array(
                n_tokens=counts[offsets[1:] - 1],
                fit_chars=longest_prefix - offsets[:-1],
                fit_tokens=counts[longest_prefix],
            )

        return_type = "struct<n_tokens: bigint, fit_chars: bigint, fit_tokens: bigint>"
        return map_texts(text, compute, return_type)


def truncate(
    text: Column | str, prefix_counts: Column | str, budget: Column | int
) -> Column:
    """Return the longest prefix within ``budget`` tokens using stored counts, preserving nulls."""
    valid_lengths = transform(
        prefix_counts, lambda n_tokens, n_chars: when(n_tokens <= budget, n_chars)
    )
    return left(text, array_max(valid_lengths))
