"""Token ids, packing and token files, against whole texts encoded by the tokenizers library."""

import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import packing, tokens
from marquee.llm.packing import closest_fill, pack_documents
from marquee.llm.rans import Decoder, Table, encode_block
from marquee.llm.token_files import read_token_files, write_token_files
from marquee.llm.tokens import Encoder


def encoded(content, texts):
    tokenizer = Tokenizer.from_str(content)
    return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_library(tokenizers, name):
    draw = random.Random(1)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", "'s", "7", ".", "!!", "ing", "\u0301", "\x01", "\x1c", "the ", " word", "\r\n",
             "日本", "<|endoftext|>", "\0", "İ", "ab,", " x*** "]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)]
    assert list(Encoder(tokenizers[name]).encode(texts)) == encoded(tokenizers[name], texts)


def test_closest_fill_is_the_best_of_all_sums():
    draw = random.Random(2)
    for _ in range(200):
        counts = Counter(draw.choices(range(1, 40), k=draw.randint(1, 8)))
        sums = {0}
        lengths = sorted(counts.elements())
        for length in lengths[:-1]:
            sums |= {s + length for s in sums}
        best = max(s + lengths[-1] for s in sums if s + lengths[-1] <= 64)
        used = closest_fill(counts, 64)
        assert sum(n * k for n, k in used.items()) == best
        assert all(counts[n] >= k for n, k in used.items())


def test_idle_workers_forget_their_words(tokenizers, monkeypatch):
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0.2)
    known = tokens.encoder(tokenizers["byte_bpe_50k.json"])
    assert tokens.encoder(tokenizers["byte_bpe_50k.json"]) is known
    time.sleep(1)
    assert tokens.encoder(tokenizers["byte_bpe_50k.json"]) is not known


def test_names_of_tokens_are_tokens(tokenizers):
    ids = lambda text: np.frombuffer(next(Encoder(tokenizers["byte_bpe_50k.json"]).encode([text])), "<u4")
    assert len(ids("a <|endoftext|>")) == 3 and len(ids("a <|endoftext>")) > 4


def test_lengths_that_fit_no_window(monkeypatch):
    """The pool stays bounded, and every token is packed."""
    monkeypatch.setattr(packing, "POOL_TOKENS", 10_000)
    packer, out = packing.Packer(4096, 0), []
    for i in range(100):
        out += packer.add(i, bytes(4 * 3000))
        if packer.pooled >= packing.POOL_TOKENS:
            out += packer.flush(last=False)
        assert packer.pooled < 2 * 10_000 + 3000
    out += packer.flush(last=True)
    assert sum(piece[2] for piece in out) == 300_000


def test_packing_keeps_every_token_once(docs, texts, tokenizers):
    rows = pack_documents(docs, tokenizers["word_bpe_49k.json"], capacity=256).collect()
    want = {i: ids + b"\2\0\0\0" for i, ids in enumerate(encoded(tokenizers["word_bpe_49k.json"], texts))}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, ids in want.items():
        copies = 2 if i == 20 else 1
        assert sum(r.length for r in pieces[i]) == copies * len(ids) // 4
        assert all(ids[4 * r.start : 4 * (r.start + r.length)] == r.ids and r.doc_tokens == len(ids) // 4 for r in pieces[i])
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        size = sum(r.length for r in own)
        assert size == 256 or size < 256 and size & (size - 1) == 0


def test_rans_round_trip_and_checkpoints():
    draw = np.random.default_rng(4)
    for n in (1, 255, 256, 257, 200_000):
        ids = np.minimum(draw.geometric(0.01, n) * draw.integers(1, 90, n), 50_000).astype("<u4")
        table = Table.of(ids)
        again = Table.from_bytes(table.to_bytes())
        decoder = Decoder(again)
        words, checkpoints = encode_block(ids, table)
        assert (decoder.decode(words, checkpoints, n) == ids).all()
        first, last = n // 2, n // 2 + (n + 1) // 3
        assert (decoder.decode(words, checkpoints, n, first, last) == ids[first:last]).all()


def test_token_files_round_trip(spark, docs, no_docs, texts, tokenizers, tmp_out):
    content = tokenizers["byte_bpe_50k.json"]
    write_token_files(docs, content, tmp_out + "/tokens")
    rows = read_token_files(spark, tmp_out + "/tokens").orderBy("start").collect()
    want = [(i, ids + b"\2\0\0\0") for i, ids in enumerate(encoded(content, texts))]
    want = sorted([*want, want[20], (-1, encoded(content, ["no id"])[0] + b"\2\0\0\0")], key=lambda x: x[0])
    assert [(-1 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in rows] == want
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    write_token_files(no_docs, content, tmp_out + "/none")
    assert read_token_files(spark, tmp_out + "/none").count() == 0
    assert pack_documents(no_docs, content).count() == 0


def test_damaged_block_is_noticed(spark, docs, tokenizers, tmp_out):
    from pyspark.sql import functions as F

    write_token_files(docs, tokenizers["byte_bpe_50k.json"], tmp_out + "/good")
    blocks = F.transform("blocks", lambda b: b.withField("crc32", b["crc32"] + 1))
    spark.read.parquet(tmp_out + "/good").withColumn("blocks", blocks).write.parquet(tmp_out + "/bad")
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, tmp_out + "/bad").collect()


def test_plain_and_other_texts_keep_their_order(tokenizers):
    texts = ["a b\nc", None, "two  spaces", "", "tab\there", "a<|endoftext|>b", "x\0y", " last words, ok...", "a b\nc"]
    for tokenizer in tokenizers.values():
        assert list(Encoder(tokenizer).encode(texts)) == encoded(tokenizer, texts)
    assert Encoder(tokenizer).encode(texts[:1]) and tokens._plain_words(["a b", ""]).to_pylist() == [["a", " b"], [""]]
