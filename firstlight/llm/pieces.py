"""SentencePiece models run by the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firstlight.llm.encoding import ChunkEncoder, encoded_together
from firstlight.llm.packing import text_runs

SPACE = "▁"
NO_SPACE = re.compile(r"[^ ]*")


def rebuild(path: str):
    """A ``tokenizers`` tokenizer that does what the SentencePiece model in ``path`` does.

    The model file is a protobuf message. Unigram models keep their scores;
    BPE models get their merges from the scores: a pair merges the sooner, the
    better the piece that it makes. Unknown characters become bytes where the
    model has byte pieces.
    """
    from sentencepiece import sentencepiece_model_pb2
    from tokenizers import Tokenizer, decoders, models, normalizers

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    pieces, spec, rules = list(proto.pieces), proto.trainer_spec, proto.normalizer_spec
    if spec.model_type == spec.UNIGRAM:
        model = models.Unigram([(p.piece, p.score) for p in pieces], unk_id=spec.unk_id, byte_fallback=spec.byte_fallback)
    elif spec.model_type == spec.BPE:
        ids = {p.piece: i for i, p in enumerate(pieces)}
        ranked = sorted((-p.score, i, p.piece) for i, p in enumerate(pieces) if p.type == p.NORMAL and len(p.piece) > 1)
        merges = [(s[:k], s[k:]) for _, _, s in ranked for k in range(1, len(s)) if s[:k] in ids and s[k:] in ids]
        model = models.BPE(ids, merges, unk_token=pieces[spec.unk_id].piece, fuse_unk=True, byte_fallback=spec.byte_fallback)
    else:
        raise ValueError(f"{path}: only unigram and BPE models are supported")
    tokenizer = Tokenizer(model)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(" {2,}", " ")]
    steps += [normalizers.Prepend(SPACE)] * rules.add_dummy_prefix + [normalizers.Replace(" ", SPACE)]
    tokenizer.normalizer = normalizers.Sequence(steps)
    ends = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.ByteFallback(), decoders.Fuse(), decoders.Replace(SPACE, " "), *ends])
    plain = rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
    apart = plain and not any(SPACE in p.piece.lstrip(SPACE) for p in pieces)
    return tokenizer, apart


class PieceCodec:
    """Encoder and decoder of one model file, and the ``sentencepiece`` library to check them against.

    ``threads`` is the number of texts that the libraries work on at once.
    """

    def __init__(self, path: str, threads: int = 1):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true" if threads > 1 else "false")
        from sentencepiece import SentencePieceProcessor

        self.tokenizer, self.apart = rebuild(path)
        self.original = SentencePieceProcessor(model_file=path)
        self.threads = threads
        self.together = encoded_together(self.tokenizer, SPACE, self._encode_each, NO_SPACE, space=" ")
        self.encoder = ChunkEncoder(self._encode, space="")

    def _encode(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.together(new) if self.apart else self._encode_each(new)

    def _encode_each(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        return np.array([i for x in ids for i in x], np.int64), np.array([len(x) for x in ids], np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the number of each."""
        return self.encoder(texts) if self.apart else self._encode(texts)

    def original_ids(self, texts: list[str]) -> list[list[int]]:
        """The ids that the original library gives for each whole text."""
        return self.original.encode(texts, num_threads=self.threads)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def piece_codec(path: str, threads: int) -> PieceCodec:
    return PieceCodec(path, threads)


def encode_and_decode(documents: DataFrame, model: str, threads: int = 1) -> DataFrame:
    """``doc_id, n_tokens, ids_crc32, same_ids, round_trip`` for every row.

    ``same_ids`` tells whether the ids of the whole text equal those of the
    original library, ``round_trip`` whether decoding gives the text back.
    Each task works with ``threads`` threads, best as many as it has cores.
    Null texts count as empty.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model, threads)
        for b in batches:
            for at, texts in text_runs(b.column("text")):
                ids, counts = codec.encode(texts)
                bounds = np.concatenate(([0], np.cumsum(counts)))
                parts = [ids[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                lists = [p.tolist() for p in parts]
                back = codec.decode(lists)
                yield pa.RecordBatch.from_arrays(
                    [
                        b.column("doc_id").slice(at, len(texts)),
                        pa.array(counts, pa.int64()),
                        pa.array([zlib.crc32(p.astype("<u4")) for p in parts], pa.int64()),
                        pa.array([x == y for x, y in zip(lists, codec.original_ids(texts), strict=True)]),
                        pa.array([x == y for x, y in zip(texts, back, strict=True)]),
                    ],
                    ["doc_id", "n_tokens", "ids_crc32", "same_ids", "round_trip"],
                )

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, n_tokens bigint, ids_crc32 bigint, same_ids boolean, round_trip boolean"
    )
