"""Count tokens per document for token budgets and context-length reports."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.llm.arrays import BATCH_BYTES, rebatch_by_bytes
from reportsync.llm.encoder import TextEncoder


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text, using a tokenizer file from the ``tokenizers`` library.

    An Arrow UDF regroups the texts into batches of about ``batch_bytes``, splits them at token-safe
    boundaries, batch-encodes the segments and returns only the counts. No shuffle is required.

    No special tokens are added, and any that appear literally in a text count as one token each. Null or
    empty texts have 0 tokens, long texts are never truncated, and duplicate rows each get their own count.
    Empty input returns no rows. Other columns are preserved, but an existing ``n_tokens`` is overwritten.
    """
    encoder = TextEncoder.broadcast(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches, batch_bytes):
            yield pa.array(encoder.value.lengths(texts))

    # Mark the UDF as nondeterministic so the optimizer does not duplicate it into a downstream filter on the count.
    return docs.withColumn("n_tokens", token_count.asNondeterministic()("text"))
