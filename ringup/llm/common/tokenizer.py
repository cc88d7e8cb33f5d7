"""Subword tokenization, for budgets and batches measured in model tokens rather than words."""

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

TOKENIZER_BATCH_SIZE = 64


def load_subword_tokenizer(path: str) -> Callable[[Column], Column]:
    """Load a ``tokenizers`` JSON file as a UDF that maps text to token ids. Null text produces no tokens.

    The file is read on the driver and serialized with the UDF. Special tokens in the input are encoded as plain text.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        token_ids_type = pa.list_(pa.int32())

        def encode_chunk(texts: pa.Array) -> pa.Array:
            encodings = tokenizer.encode_batch(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], token_ids_type)

        for batch in batches:
            chunks = [
                encode_chunk(batch.slice(start, TOKENIZER_BATCH_SIZE))
                for start in range(0, len(batch), TOKENIZER_BATCH_SIZE)
            ]
            yield pa.chunked_array(chunks, token_ids_type).combine_chunks()

    return arrow_udf(encode, "array<int>")
