"""Token counts, byte-level BPE and packing against the tokenizer libraries."""

import collections
import os
import random
import weakref

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import byte_bpe, jobs, packing, token_counts, toxicity
from orderlens.llm.frames import remembered
from orderlens.session import BATCH_BYTES, BATCH_LIMIT, shared_dir


def test_counts_match_the_library_and_later_runs_encode_nothing(spark, odd_docs, tokenizers_dir, scratch):
    model, cache = os.path.join(tokenizers_dir, "piece_bpe_32k.model"), os.path.join(scratch, "counts")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for _ in range(2):
        rows = token_counts.count_tokens(odd_docs, model, cache).collect()
        assert len(rows) == odd_docs.count()
        assert all(r["n_tokens"] == len(library.encode(r["text"] or "")) for r in rows)
        # One entry for each distinct text, however often it was counted.
        assert spark.read.parquet(cache).count() == len({r["text"] or "" for r in rows})
    assert token_counts.count_tokens(odd_docs.limit(0), model, cache).count() == 0


def test_the_next_run_finds_the_counts_of_the_last(spark, sf0001):
    first = jobs.document_token_counts(spark, sf0001).collect()
    cache = f"{shared_dir(spark)}/orderlens-token-counts"
    stored = spark.read.parquet(cache).count()
    assert stored > 0
    assert sorted(jobs.document_token_counts(spark, sf0001).collect()) == sorted(first)
    assert spark.read.parquet(cache).count() == stored


@pytest.mark.parametrize("chunk, overlap", [(1 << 15, 1 << 10), (400, 60), (50, 7)])
def test_chunked_encoding_is_that_of_the_whole_text(odd_docs, tokenizers_dir, chunk, overlap):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"))
    whole = byte_bpe.encoding(ranks)
    docs = byte_bpe.encode(odd_docs, ranks, chunk_chars=chunk, overlap_chars=overlap)
    rows = docs.withColumn("bytes", byte_bpe.decode(F.col("token_ids"), ranks)).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        text = row["text"] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(row["bytes"]) == text.encode()


def test_texts_are_encoded_in_small_batches(spark):
    own = spark.newSession()
    byte_bpe.encode(own.createDataFrame([(1, "word")], "doc_id bigint, text string"), {})
    assert own.conf.get(BATCH_LIMIT) == str(BATCH_BYTES)


def test_packed_pieces_hold_every_token_once(odd_docs, odd_texts, tokenizers_dir):
    model = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(model)
    docs = odd_docs.withColumn("doc_id", F.monotonically_increasing_id()).select("doc_id", "text").persist()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    pieces = packing.pack(docs, "doc_id", packing.tokeniser(model, 2), max_tokens=256, max_segments=3).collect()
    found, sequences = collections.defaultdict(bytes), collections.defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert piece["start"] == len(found[piece["doc_id"]]) // 4
        found[piece["doc_id"]] += bytes(piece["token_ids"])
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for key, text in texts.items():
        assert np.frombuffer(found[key], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [2]
    for parts in sequences.values():
        parts.sort()
        assert len(parts) <= 3 and sum(length for _, length in parts) <= 256
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]


def test_short_documents_fill_whole_sequences(spark, tokenizers_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizers_dir)
    # Made-up documents of two or three tokens, end mark included.
    docs = spark.createDataFrame([(i, "the" if i % 2 else "the end") for i in range(9000)], "doc_id bigint, text string")
    pieces = jobs.packed(docs.coalesce(1)).collect()
    filled = collections.Counter()
    for piece in pieces:
        filled[piece["sequence_id"]] += piece["length"]
    assert sum(filled.values()) == 9000 * 5 // 2 and sorted(filled.values())[1:] == [4096] * (len(filled) - 1)


def test_packing_respects_loss_limits_of_instruction_data():
    # Made-up examples: 300 tokens each, of which the first 200 are a prompt.
    packer = packing.Packer((1000, 10, 250), 0)
    for key in range(40):
        packer.add((key, bytes(4 * 300), 200))
    packer.pack(0)
    loss, tokens = collections.Counter(), collections.Counter()
    for example, start, length, sequence, _ in packer.placed:
        loss[sequence] += packer.loss(example, start, length)
        tokens[sequence] += length
    assert sum(tokens.values()) == 40 * 300 and sum(loss.values()) == 40 * 100
    assert max(loss.values()) <= 250 and max(tokens.values()) <= 1000


def test_word_ids_do_not_depend_on_earlier_texts(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    rng = random.Random(4)
    scripts = [range(0x41, 0x7b), range(0xc0, 0x250), range(0x370, 0x530), range(0x300, 0x330), range(0x1e00, 0x2000), [0x130, 0x131, 0x3a3]]
    words = ["PARTİSİ", *("".join(chr(rng.choice(rng.choice(scripts))) for _ in range(rng.randrange(1, 6))) for _ in range(5000))]
    for word in words:  # made-up words, each alone and then before a mark
        for text in (word, word + rng.choice(",.!?") + " next"):
            assert encoder.encode([text]) == [encoder.ids(text)]


def test_a_worker_forgets_the_words_of_an_earlier_job(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    encoder = packing.word_encoder(model)
    assert packing.word_encoder(model) is encoder
    encoder = weakref.ref(encoder)
    remembered(toxicity._word_terms, None)
    assert encoder() is None
