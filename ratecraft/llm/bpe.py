"""Byte-level BPE encoding and decoding, using a vocabulary in the tiktoken rank format.

Each task processes whole texts in batches of a few megabytes, deduplicates their pre-tokens, and
merges them using a single rank queue. No shuffle is required. Special tokens are not recognized.
"""

import base64
import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from ratecraft.llm.arrays import map_texts, text_bytes
from ratecraft.llm.frames import broadcast_model, unique_column_name
from ratecraft.llm.rank_queue import MergeTable, merge_bytes

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16.0. The regex package recognizes them, but tiktoken
# splits text using Unicode 16.0 and treats them as symbols.
LATER_CHARACTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
PINNED_PATTERN = "(?V1)" + regex.sub(
    r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{LATER_CHARACTERS}]]", SPLIT_PATTERN
)
PLAIN_WORD = r"^ ?\p{L}+$"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
ENCODE_BYTES = 10 * 2**20
DECODE_ROWS = 256


class Tokenizer:
    """BPE tokenizer that broadcasts its vocabulary once and builds column expressions from it.

    Null text is encoded as an empty string, and invalid UTF-8 bytes as U+FFFD.
    """

    def __init__(self, spark: SparkSession, tokens: Sequence[bytes]) -> None:
        self.size = len(tokens)
        self._table = broadcast_model(spark, MergeTable.of(tokens))

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load a local rank file, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
        return cls(spark, [tokens.get(rank, b"") for rank in range(max(tokens) + 1)])

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token IDs."""
        return self._encoded(text, lambda ids: ids, "array<int>")

    def encode_packed(self, text: Column | str, token_bytes: int = 2) -> Column:
        """Encode text as a binary value of token IDs packed as little-endian unsigned integers."""
        return self._encoded(text, lambda ids: pack_ids(ids, token_bytes), "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to bytes. Nulls and unknown IDs produce no bytes."""
        table_bc = self._table

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), DECODE_ROWS):
                    yield decode_ids(
                        batch.slice(start, DECODE_ROWS), table_bc.value.tokens
                    )

        return arrow_udf(decode_batches, "binary")(ids)

    def round_trip(self, df: DataFrame) -> DataFrame:
        """Encode and decode ``text`` in a single pass, adding or replacing the ``token_ids`` and
        binary ``decoded`` columns.
        """
        table_bc = self._table
        names = ["token_ids", "decoded"]
        tmp_col = unique_column_name(df, "coded")

        def with_decoded(ids: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [ids, decode_ids(ids, table_bc.value.tokens)], names
            )

        result_type = "struct<token_ids: array<int>, decoded: binary>"
        result_struct = self._encoded("text", with_decoded, result_type)
        fields = {name: col(tmp_col)[name] for name in names}
        return df.withColumn(tmp_col, result_struct).withColumns(fields).drop(tmp_col)

    def _encoded(
        self,
        text: Column | str,
        postprocess: Callable[[pa.Array], pa.Array],
        result_type: str,
    ) -> Column:
        table_bc = self._table

        def encode_batch(texts: pa.Array) -> pa.Array:
            return postprocess(encode_texts(texts, table_bc.value))

        return map_texts(encode_batch, text, result_type, ENCODE_BYTES)


def encode_texts(texts: pa.Array, merge_table: MergeTable) -> pa.Array:
    """Encode each text as a list of token IDs."""
    spans = _split_spans(texts)
    dict_encoded = spans.values.dictionary_encode()
    pre_tokens = _pre_tokenize(dict_encoded.dictionary)
    ids, offsets = merge_bytes(pre_tokens.values, merge_table)
    ids_by_distinct_span = pa.ListArray.from_arrays(
        offsets[pre_tokens.offsets.to_numpy()], ids
    )
    ids_by_span = ids_by_distinct_span.take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        ids_by_span.offsets.take(spans.offsets), ids_by_span.values
    )


def decode_ids(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each list of token IDs to bytes."""
    flat_ids = ids.flatten()
    in_vocab = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens)))
    data, offsets = text_bytes(tokens.take(pc.if_else(in_vocab, flat_ids, None)))
    return _to_binary_array(data, offsets[_list_offsets(ids)])


def pack_ids(ids: pa.Array, token_bytes: int) -> pa.Array:
    """Pack each list of IDs into bytes. Raise if an ID is null or does not fit ``token_bytes``."""
    flat_ids = (
        ids.flatten()
        .cast(f"uint{8 * token_bytes}")
        .to_numpy()
        .astype(f"<u{token_bytes}")
    )
    return _to_binary_array(flat_ids, _list_offsets(ids) * token_bytes)


def _split_spans(texts: pa.Array) -> pa.Array:
    """Split each text where two ASCII bytes guarantee a pre-token boundary in any context.

    Boundaries fall between a letter and a non-letter, between a visible character and whitespace,
    and before a space followed by a visible character.
    """
    data, offsets = text_bytes(texts)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_visible = (data > 0x20) & (data < 0x7F)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    boundaries[1:-1] |= is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    boundaries[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries).astype(np.int32)
    spans = _to_binary_array(data, boundaries).view(pa.string())
    return pa.ListArray.from_arrays(
        boundaries.searchsorted(offsets).astype(np.int32), spans
    )


def _pre_tokenize(spans: pa.Array) -> pa.Array:
    """Split each span into pre-tokens. Most spans are a single word and need no splitting."""
    to_split = pc.invert(pc.match_substring_regex(spans, PLAIN_WORD)).to_numpy(
        zero_copy_only=False
    )
    matches = map(
        regex.compile(PINNED_PATTERN).findall, spans.filter(to_split).to_pylist()
    )
    unsplit = pa.ListArray.from_arrays(np.arange(len(spans) + 1, dtype=np.int32), spans)
    choices = pa.concat_arrays([unsplit, pa.array(list(matches), unsplit.type)])
    return choices.take(
        np.where(to_split, len(spans) + to_split.cumsum() - 1, np.arange(len(spans)))
    )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return np.append(0, lists.value_lengths().fill_null(0).to_numpy().cumsum())


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
