"""SentencePiece encoding and decoding, using a `tokenizers` tokenizer rebuilt from the model file.

If no piece crosses a word boundary, texts are split into words and each task caches their encodings, so a
cached word is encoded only once. No shuffle is required.
"""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, models, normalizers

from vitrine.llm.batches import limit_arrow_batch_size, map_texts
from vitrine.llm.corpus import text_or_empty
from vitrine.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    SPACE_MARKER,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    Piece,
    PieceModel,
    parse_model,
    read_model_file,
)

# These limits keep worker memory under 200 MB.
_CHUNK_BYTES = 2 << 20
_MAX_CACHE_BYTES = 6 << 20
_WORDS_PER_CALL = 4096
_ROWS_PER_DECODE = 512


def _build_normalizer(model: PieceModel) -> normalizers.Normalizer:
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.squeezes_spaces:
        steps += [
            normalizers.Replace(Regex(" {2,}"), " "),
            normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""),
        ]
    if model.adds_prefix:
        steps.append(normalizers.Prepend(" "))
    if model.escapes_spaces:
        steps.append(normalizers.Replace(" ", SPACE_MARKER))
    return normalizers.Sequence(steps)


def _build_unigram_model(
    model: PieceModel, names: list[str], unknown_id: int
) -> models.Model:
    # Score byte pieces below their spelled-out form so the literal text "<0x41>" is never encoded as a byte piece.
    byte_score = (len("<0x00>") + 1) * min(
        -1.0, *(piece.score for piece in model.pieces)
    )
    scores = [
        byte_score if piece.kind == BYTE else piece.score for piece in model.pieces
    ]
    return models.Unigram(list(zip(names, scores)), unknown_id, model.byte_fallback)


def _build_bpe_model(
    model: PieceModel, names: list[str], unknown_id: int
) -> models.Model:
    """Build a BPE model with merges ranked by the score of the merged piece.

    Ties prefer the longer left part, to mimic leftmost-first merging.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL}
    splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
    vocabulary = {name: token_id for token_id, name in enumerate(names)}
    return models.BPE(
        vocabulary,
        merges,
        unk_token=names[unknown_id],
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def rebuild_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer that produces the same ids as a SentencePiece unigram or BPE model."""
    kinds = [piece.kind for piece in model.pieces]
    if (
        model.algorithm not in (UNIGRAM, BPE)
        or model.marker_is_suffix
        or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}
    ):
        raise ValueError(
            "only unigram and BPE models with leading markers and no custom pieces are supported"
        )
    # Normalized text never contains both a space and a marker, so this prefix stops control pieces like "<s>" matching.
    names = [
        piece.text if piece.kind in (NORMAL, BYTE) else f" {SPACE_MARKER}{piece.text}"
        for piece in model.pieces
    ]
    build_model = (
        _build_unigram_model if model.algorithm == UNIGRAM else _build_bpe_model
    )
    tokenizer = Tokenizer(build_model(model, names, kinds.index(UNKNOWN)))
    tokenizer.normalizer = _build_normalizer(model)
    return tokenizer


def _words_are_independent(model: PieceModel) -> bool:
    """Check whether words can be encoded separately, with the added prefix replacing the space before each."""
    spans_words = any(
        SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in model.pieces
    )
    may_add_spaces = bool(model.character_map) and not model.squeezes_spaces
    return (
        model.adds_prefix
        and model.escapes_spaces
        and not spans_words
        and not may_add_spaces
    )


class _Decoder:
    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes.fromhex(piece.text[3:5])
            special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
            return special_surfaces.get(
                piece.kind, piece.text.replace(SPACE_MARKER, " ")
            ).encode()

        self._surfaces = pa.array(map(piece_to_bytes, model.pieces), pa.binary())
        self._prefix = b" " if model.adds_prefix else b""

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        batches = (
            ids[start : start + _ROWS_PER_DECODE]
            for start in range(0, len(ids), _ROWS_PER_DECODE)
        )
        return pa.concat_arrays(
            [pa.array([], pa.string()), *map(self._decode, batches)]
        )

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        is_valid = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        offsets = np.cumsum(
            [0, *pc.list_value_length(ids).fill_null(0).to_numpy()], dtype=np.int32
        )
        surfaces = self._surfaces.take(pc.if_else(is_valid, flat_ids, None))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces, mask=ids.is_null()), b""
        )
        return pa.array(
            [None if raw is None else self._as_text(raw) for raw in joined.to_pylist()],
            pa.string(),
        )

    def _as_text(self, raw: bytes) -> str:
        raw = raw.removeprefix(self._prefix)
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))


class _Encoder:
    def __init__(self, model_proto: bytes, threads: int, verify: bool):
        model = parse_model(model_proto)
        self._tokenizer = rebuild_tokenizer(model)
        self._by_word = _words_are_independent(model)
        self._threads = threads
        self._original = (
            SentencePieceProcessor(model_proto=model_proto) if verify else None
        )
        self._decoder = _Decoder(model)
        self._known_words = pa.array([], pa.string())
        self._known_results = pa.array(
            [], pa.struct({"ids": pa.list_(pa.int32()), "agrees": pa.bool_()})
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        os.environ.update(
            TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(self._threads)
        )
        words, text_offsets = self._cut(texts)
        words = pc.dictionary_encode(words)
        encoded = self._look_up(pc.utf8_slice_codeunits(words.dictionary, 1))
        ids_by_word = encoded.field("ids").take(words.indices)
        ids = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

        has_parity = round_trips = pa.nulls(len(texts), pa.bool_())
        if self._original is not None:
            parity_by_word = (
                encoded.field("agrees")
                .take(words.indices)
                .to_numpy(zero_copy_only=False)
            )
            has_parity = pa.array(
                np.logical_and.reduceat(parity_by_word, text_offsets[:-1])
            )
            round_trips = pc.equal(self._decoder(ids), texts)
        return pa.StructArray.from_arrays(
            [ids, has_parity, round_trips], ["ids", "has_parity", "round_trips"]
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of space-prefixed words and return it with each text's offsets into it.

        Splits occur only at the start of a run of spaces or markers, and never at a text's last character.
        """
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        _, offsets_buffer, data_buffer = prefixed.buffers()
        byte_offsets = np.frombuffer(offsets_buffer, np.int32, len(prefixed) + 1)
        raw = np.frombuffer(data_buffer, np.uint8, byte_offsets[-1])
        is_boundary = np.zeros(len(raw) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = (
                (raw[1:] == ord(" "))
                & (raw[:-1] != ord(" "))
                & (raw[:-1] != SPACE_MARKER.encode()[-1])
            )
        is_boundary[byte_offsets[1:] - 1] = False
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
        ), np.searchsorted(boundaries, byte_offsets)

    def _look_up(self, words: pa.Array) -> pa.StructArray:
        """Return the `ids` and `sentencepiece` parity flag (`agrees`) of distinct words, using a size-limited cache."""
        cache_indices = pc.index_in(words, self._known_words)
        new_words = words.filter(cache_indices.is_null())
        results = pa.concat_arrays([self._known_results, *self._encode(new_words)])
        new_indices = np.arange(len(self._known_results), len(results), dtype=np.int32)
        if results.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_results = (
                pa.concat_arrays([self._known_words, new_words]),
                results,
            )
        return results.take(
            pc.replace_with_mask(cache_indices, cache_indices.is_null(), new_indices)
        )

    def _encode(self, words: pa.Array) -> Iterator[pa.StructArray]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            expected_ids = (
                ids
                if self._original is None
                else self._original.encode(batch, num_threads=1)
            )
            has_parity = pa.array(
                [actual == expected for actual, expected in zip(ids, expected_ids)],
                pa.bool_(),
            )
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.list_(pa.int32())), has_parity], ["ids", "agrees"]
            )


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    threads: int = 2,
    verify: bool = True,
) -> DataFrame:
    """Add a `pieces` struct of `ids`, `has_parity` and `round_trips`, encoding with `threads` threads per task.

    `has_parity` is true if the `sentencepiece` library produces the same ids for every word, and `round_trips`
    is true if the ids decode to exactly the original text. Both are null when `verify` is false. No BOS or EOS
    token is added, and strings such as "<s>" are encoded as plain text. A literal space marker decodes as a space.

    Rows are encoded independently and without truncation, so null ids and duplicate rows need no special
    handling. Empty input returns no rows, and a null or empty text produces no token ids. Other columns are
    preserved; an existing `pieces` column is replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder = _Encoder(read_model_file(model_path), threads, verify)
    result_type = "struct<ids: array<int>, has_parity: boolean, round_trips: boolean>"
    return docs.withColumn(
        "pieces", map_texts(text_or_empty(), encoder, result_type, _CHUNK_BYTES)
    )


def build_token_table(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize documents into a training table of `doc_id`, `token_ids`, `n_tokens` and both verification flags."""
    return encode_pieces(docs, model_path).select(
        "doc_id",
        col("pieces.ids").alias("token_ids"),
        size("pieces.ids").cast("long").alias("n_tokens"),
        "pieces.has_parity",
        "pieces.round_trips",
    )


def decode_pieces(
    df: DataFrame, ids: str = "pieces.ids", model_path: str | None = None
) -> DataFrame:
    """Decode a column of token id arrays into `decoded`, replacing any existing column of that name.

    Control pieces decode to an empty string, and each invalid UTF-8 byte to U+FFFD. The result is null if
    the array is null or contains a null or out-of-range id.
    """
    decoder = _Decoder(parse_model(read_model_file(model_path)))

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return df.withColumn("decoded", decode(col(ids)))
