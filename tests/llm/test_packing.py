import os
import zlib
from collections import defaultdict

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer

from fleetlens.llm.packing import END_ID, OpenSequences, pack_documents
from fleetlens.llm.tables import settled


def test_pieces_match_the_tokenizer_and_fill_sequences_without_gaps(make_docs, tokenizer_dir):
    texts = [None, "", " ", "a  b\n\n c", "same", "same", "wörd " * 3000, "It's 12,5 %.\t\n", "x" * 5000]
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = pack_documents(make_docs(*texts), tokenizer_dir).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        start = 0
        for k, r in enumerate(pieces[doc_id]):
            own = np.array(ids[start:start + r["length"]], "<u4").tobytes()
            assert (r["piece"], r["start"], r["ids_crc32"]) == (k, start, zlib.crc32(own))
            assert k == 0 or r["length"] == 1024
            start += r["length"]
        assert start == len(ids) and (len(ids) > 1024 or len(pieces[doc_id]) == 1)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_added_tokens_and_long_white_space_are_encoded_as_the_tokenizer_does(make_docs, tokenizer_dir):
    # Made up for the test: an added token inside a text, and runs of white space as broken files have them.
    texts = ["one<|endoftext|>two", "a" + " " * 1_200_000 + "b", "\n" * 1_200_000]
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    rows = pack_documents(make_docs(*texts), tokenizer_dir).collect()
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text).ids, END_ID], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in own)


def test_best_fit_takes_the_tightest_and_closes_the_fullest():
    open_now = OpenSequences(10, 2)
    assert [open_now.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    open_now = OpenSequences(10, 1)
    assert [open_now.place(n) for n in (6, 8, 2, 4)] == [(0, 0), (1, 0), (0, 6), (2, 0)]


def test_a_sequence_closes_when_the_order_has_moved_on():
    open_now = OpenSequences(10, 9, reach=2)
    assert [open_now.place(n) for n in (6, 7, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (3, 0), (3, 4)]


def test_sequences_follow_the_mixed_stream(make_docs, tokenizer_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    docs = make_docs(*[("one two three " * 100, "a")] * 1500, *[("four five six " * 100, "b")] * 1500)
    mixed = settled(corpus_pipeline.mix_sources(docs.sparkSession, docs, ""))
    packed = corpus_pipeline.pack_sequences(docs.sparkSession, mixed, "").collect()
    stream = [r["doc_id"] for r in mixed.orderBy(*corpus_pipeline.ORDER).collect()]
    assert [r["doc_id"] for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"]))] == stream
    assert len(packed) == 3000


def test_no_documents(make_docs, tokenizer_dir):
    assert pack_documents(make_docs("x").limit(0), tokenizer_dir).count() == 0
