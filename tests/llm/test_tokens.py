"""Token ids, counts, packing and binary shards against the tokenizers library."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from eraflow.llm.packing import cuts, harmonic_sequences, token_pieces
from eraflow.llm.permutation import permute
from eraflow.llm.token_counts import token_counts
from eraflow.llm.tokens import encoder
from eraflow.llm.training_order import read_sequences, write_training_order
from tests.llm.conftest import ODD_TEXTS

TEXTS = ODD_TEXTS + ["  two  spaces \n and\n\n lines ", "it's 12 o'clock　now", "a <|endoftext|> b", "tab\there \x85 there"]


def ids_of(tokenizer, text):
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_ids_and_counts_equal_the_library(documents, tokenizer):
    assert [encoder(tokenizer).ids(t or "").tolist() for t in TEXTS] == [ids_of(tokenizer, t) for t in TEXTS]
    got = {r.doc_id: r for r in token_counts(documents(TEXTS), tokenizer, limit=100).collect()}
    for i, text in enumerate(TEXTS):
        n = len(ids_of(tokenizer, text))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 100)
    assert token_counts(documents(TEXTS).limit(0), tokenizer).count() == 0


def test_cuts_add_up_and_leave_little_room():
    for n in range(1, 3000, 7):
        pieces = cuts(n, 1024)
        assert sum(pieces) == n and all(p * (1024 // p) >= 1024 * 31 / 32 for p in pieces)


def test_packing_holds_every_id_once_without_gaps(documents, tokenizer):
    texts = TEXTS * 12
    pieces = token_pieces(documents(texts), tokenizer, capacity=64)
    rows = harmonic_sequences(pieces, ["doc_id", "start"], capacity=64, shards=3).collect()
    for i, text in enumerate(texts[: len(TEXTS)]):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [sum(p.length for p in own[:j]) for j in range(len(own))]
        assert b"".join(r.ids for r in own) == np.array([*ids_of(tokenizer, text), 0], "<u4").tobytes()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:j]) for j in range(len(held))]
        assert sum(n for _, n in held) <= 64
    assert sum(r.length for r in rows) > 0.95 * 64 * len(sequences)
    assert harmonic_sequences(pieces.limit(0), ["doc_id"], capacity=64).count() == 0


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 10, 1000, 4097):
        order = permute(np.arange(n), n, key=5)
        assert sorted(order.tolist()) == list(range(n))
    assert permute(np.arange(1000), 1000, 5).tolist() != permute(np.arange(1000), 1000, 6).tolist()


def test_shards_read_back_in_order(documents, tokenizer, scratch):
    folder = f"{scratch}/shards"
    rows = write_training_order(documents(TEXTS), folder, tokenizer, length=32, shards=3).collect()
    tokens = 0
    for shard in {r.shard for r in rows}:
        own = sorted((r for r in rows if r.shard == shard), key=lambda r: r.position)
        assert [r.slot for r in own] == sorted(r.slot for r in own)
        stored = read_sequences(folder, shard, 0, len(own) + 1, 32, np.dtype("<u2"))
        assert [zlib.crc32(s.tobytes()) for s in stored] == [r.crc32 for r in own]
        again = read_sequences(folder, shard, len(own) - 1, 1, 32, np.dtype("<u2"))
        assert again.tolist() == stored[-1:].tolist()
        tokens += sum(r.n_tokens for r in own)
    assert tokens == sum(len(ids_of(tokenizer, t)) + 1 for t in TEXTS)
    assert {d for r in rows for d in r.doc_ids} == set(range(len(TEXTS)))
