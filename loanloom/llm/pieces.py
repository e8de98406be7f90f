"""Encode documents as SentencePiece ids and decode them back, without a shuffle."""

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.batches import split_by_size, broadcast_vocabulary, map_text_batches
from loanloom.llm.piece_model import PieceDecoder, PieceEncoder, parse_model
from loanloom.llm.rows import with_struct_fields
from loanloom.workspace import ship_package

_IDS_PER_SLICE = 2**20

# Python workers are reused across tasks, so caching builds the lookup tables once per worker.
_get_encoder = lru_cache(maxsize=1)(PieceEncoder)
_get_decoder = lru_cache(maxsize=1)(PieceDecoder)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add or replace the ``token_ids``, ``n_tokens`` and ``round_trips`` columns.

    The ids match those of the ``sentencepiece`` library for a BPE or unigram model, without BOS and
    EOS tokens. (For a unigram model the library may break a near tie differently, because it sums
    in single precision.) ``round_trips`` indicates whether decoding the ids reproduces the text,
    which fails if the model normalizes a character or does not have it in its vocabulary.

    Each row's full ``text`` is encoded independently. Null is treated as empty and yields no ids.
    User-defined pieces are matched in the text; control pieces never are.
    """
    spark = docs.sparkSession
    schema = "token_ids array<int>, n_tokens long, round_trips boolean"
    return with_struct_fields(
        docs,
        map_text_batches(
            spark, partial(_encode, _broadcast_model(spark, model_file)), schema
        ),
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column.

    A null list decodes to an empty string. Control ids produce no output, null or out-of-range ids
    map to the unknown piece, and each byte that is not part of a UTF-8 character becomes U+FFFD.
    """
    ship_package(encoded.sparkSession)
    model_broadcast = _broadcast_model(encoded.sparkSession, model_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _decode(model_broadcast, batch)

    return encoded.withColumn("text", decode(F.col("token_ids").try_cast("array<int>")))


def _broadcast_model(spark: SparkSession, model_file: str) -> Broadcast:
    """Broadcast a model file and validate it on the driver before any task uses it."""
    model_broadcast = broadcast_vocabulary(spark, model_file)
    parse_model(model_broadcast.value)
    return model_broadcast


def _encode(content: Broadcast, texts: pa.Array) -> pa.StructArray:
    ids = _get_encoder(content.value).encode(texts)
    fields = {
        "token_ids": ids,
        "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
        "round_trips": pc.equal(_get_decoder(content.value).decode(ids), texts),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _decode(content: Broadcast, id_lists: pa.ListArray) -> Iterator[pa.Array]:
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    for row_slice in split_by_size(lengths, _IDS_PER_SLICE):
        yield _get_decoder(content.value).decode(id_lists[row_slice])
