"""Exact token counts, for budgeting training runs and finding texts exceeding a context window."""

import pyarrow as pa
from pyspark.sql import Column

from featuresweep.llm.sparse import segment_sums
from featuresweep.llm.texts import get_text_buffers, apply_text_udf
from featuresweep.llm.vocabularies import LENGTH_TYPE, Tokenizer


def token_count(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Count the tokens in each text, matching the tokenizer library's result on the full text.

    No special tokens are added; any that appear in the text are counted as the library counts them.
    Null and empty texts have 0 tokens, and duplicate rows are each counted. No other column is
    read, and empty input gives empty output.

    Tokenising takes about 100 times a text's size in memory, so texts are split at boundaries that
    no token crosses, and pieces missing from the worker's cache are encoded in batches of equal
    byte size. The tokenizer returns only lengths.
    """

    def count_tokens(texts: pa.Array) -> pa.Array:
        encoder = tokenizer.load()
        pieces, offsets = encoder.cut(texts)
        _, lengths = get_text_buffers(encoder.piece_lengths(pieces.dictionary))
        return pa.array(
            segment_sums(lengths.view(LENGTH_TYPE)[pieces.indices.to_numpy()], offsets)
        )

    return apply_text_udf(count_tokens, "bigint", text)
