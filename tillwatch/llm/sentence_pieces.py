"""SentencePiece encoding and decoding of whole documents.

The ``sentencepiece`` library is only used to load the model and normalise text. Segmentation uses
streaming Viterbi search, which reproduces the library's ids for a BPE model and finds the best path
for a unigram model.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tillwatch.llm.arrays import ragged_to_binary, binary_to_ragged
from tillwatch.llm.tasks import (
    make_arrow_udf,
    document_id,
    struct_column,
    sanitized_text,
)
from tillwatch.llm.tokens import ID_CACHE_BYTES, ID_TYPE
from tillwatch.llm.viterbi import Segmenter
from tillwatch.llm.words import WordCache, Words

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


class PieceVocabulary:
    """A SentencePiece model loaded from ``path``.

    ``ids`` maps each normal piece to its id, with space markers replaced by literal spaces.
    """

    def __init__(self, path: str):
        model = self._model = SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        decoded_pieces = []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                decoded_pieces.append(bytes.fromhex(piece[3:-1]))
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                decoded_pieces.append(model.decode([piece_id]).encode())
            else:
                self.ids[piece] = piece_id
                decoded_pieces.append(piece.encode())
        self._spellings = pa.array(decoded_pieces, pa.binary())
        self._adds_space = model.normalize("a").startswith(_SPACE_MARKER)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        normalised = [
            self._model.normalize(t).replace(_SPACE_MARKER, " ")
            for t in texts.to_pylist()
        ]
        chunks = self._stretches(pa.array(normalised, pa.string()))
        return ragged_to_binary(*chunks.expand(self._stretch_ids(chunks.distinct)))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row's token ids to bytes, stripping the leading space added by encoding."""
        ids, offsets = binary_to_ragged(encoded, ID_TYPE)
        data, byte_offsets = binary_to_ragged(self._spellings.take(ids))
        decoded = ragged_to_binary(data, byte_offsets[offsets])
        if not self._adds_space:
            return decoded
        return pc.if_else(
            pc.starts_with(decoded, " "), pc.binary_slice(decoded, 1, 2**31), decoded
        )

    def encode_checked(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids and whether they decode to exactly the original text."""
        ids = self.encode(texts)
        return struct_column(
            ids=ids, exact=pc.equal(self.decode(ids), texts.cast(pa.binary()))
        )

    @cached_property
    def segmenter(self) -> Segmenter:
        """The segmenter for this vocabulary. All-integer scores are treated as BPE merge ranks."""
        scores = {
            piece: self._model.get_score(piece_id)
            for piece, piece_id in self.ids.items()
        }
        return Segmenter(
            scores, merged=all(score.is_integer() for score in scores.values())
        )

    @cached_property
    def _inseparable(self) -> np.ndarray:
        """A lookup table of the byte pairs that can occur within a piece or a UTF-8 character."""
        table = np.zeros((256, 256), bool)
        table[:, 0x80:0xC0] = True
        for piece_bytes in map(str.encode, self.ids):
            table[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
        return table.ravel()

    @cached_property
    def _stretch_ids(self) -> WordCache:
        return WordCache.of(self._search, pa.list_(pa.uint32()), ID_CACHE_BYTES)

    def _stretches(self, texts: pa.Array) -> Words:
        """Split texts into chunks at boundaries that no piece can span.

        Every segmentation shares these boundaries, so identical chunks encode to identical ids.
        """
        data, offsets = binary_to_ragged(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inseparable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = ragged_to_binary(data, boundaries).view(pa.string())
        return Words.from_runs(chunks, np.searchsorted(boundaries, offsets))

    def _search(self, chunk: str) -> list[int]:
        ids = []
        for piece in self.segmenter.stream(chunk):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            else:
                ids.append(self._model.unk_id())
        return ids


def with_piece_ids(
    docs: DataFrame, vocabulary: PieceVocabulary, output_col: str = "ids"
) -> DataFrame:
    """Add or replace ``output_col`` with the ids of ``text``, as little-endian 32-bit integers.

    Null or empty text produces no ids. An out-of-vocabulary character falls back to byte pieces, or
    to a single unknown id if the model has none. U+2581 in the input is treated as a space.
    """
    encode_udf = make_arrow_udf(docs.sparkSession, vocabulary.encode, "binary")
    return docs.withColumn(output_col, encode_udf(sanitized_text()))


def with_decoded_text(
    encoded: DataFrame,
    vocabulary: PieceVocabulary,
    output_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add or replace ``output_col`` with the text decoded from ``ids_col``.

    Null ids and control ids decode to an empty string, and byte pieces that are not valid UTF-8
    decode to U+FFFD. An out-of-vocabulary id raises an error.
    """
    decode_udf = make_arrow_udf(encoded.sparkSession, vocabulary.decode, "binary")
    decoded = decode_udf(coalesce(ids_col, lit(b"")))
    return encoded.withColumn(output_col, make_valid_utf8(decoded.cast("string")))


def encode_and_verify(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Return each document's ``doc_id``, ``ids`` and ``round_trip`` (whether they decode exactly).

    Combines ``with_piece_ids`` and ``with_decoded_text`` in one UDF, using half the Python workers.
    """
    result_schema = "ids binary, exact boolean"
    encode_udf = make_arrow_udf(
        docs.sparkSession, vocabulary.encode_checked, result_schema
    )
    encoded = docs.select(document_id(), encode_udf(sanitized_text()).alias("found"))
    return encoded.select("doc_id", "found.ids", col("found.exact").alias("round_trip"))
