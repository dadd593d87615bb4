"""Alignment of two tokenizers, against a plain version that counts link by link."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderlens.llm import token_alignment


def _plain(texts, folder):
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def second_bytes(index):
        piece = second.id_to_piece(index)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(index) else piece.replace("▁", " ").encode()

    rows, holders = [], defaultdict(set)
    level = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    level |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if chr(c) not in level)}
    for number, text in enumerate(texts):
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(level[char] for char in first.id_to_token(i)) for i in a]
        b_bytes = [second_bytes(i) for i in b]
        whole = b" " + (text or "").encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append((0, 0, [], Counter()))
            continue
        groups, at, i, j = [], [0, 0], 0, 0
        left, right = [], []
        while i < len(a) or j < len(b):
            if at[0] <= at[1]:
                at[0] += len(a_bytes[i])
                left.append(a[i])
                i += 1
            else:
                at[1] += len(b_bytes[j])
                right.append(b[j])
                j += 1
            if at[0] == at[1]:
                groups.append((left, right))
                left, right = [], []
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        rows.append((len(a), len(b), groups, links))
        for pair in links:
            holders[pair].add(number)
    best = Counter()
    for (x, _), held in holders.items():
        best[x] = max(best[x], len(held))
    result = []
    for n_a, n_b, groups, links in rows:
        name = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        result.append((n_a, n_b, len(groups), links.total(),
                       sum(n for pair, n in links.items() if len(holders[pair]) == best[pair[0]]),
                       sum(n * len(holders[pair]) for pair, n in links.items()),
                       hashlib.sha256(name.encode()).hexdigest() if name else ""))
    return result


@pytest.mark.parametrize("block", [1 << 16, 64])
def test_counts_match_the_plain_version(spark, tokenizers_dir, odd_texts, block):
    texts = [*odd_texts, "a▁b", "ééééé " * 40, *(f"the {n} and the other, {n % 7} times" for n in range(150))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, pair string").repartition(2)
    found = token_alignment.align(docs, "doc_id", os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"),
                                  os.path.join(tokenizers_dir, "piece_bpe_32k.model"), block_documents=block)
    rows = {row[0]: tuple(row[1:]) for row in found.collect()}
    assert rows == dict(enumerate(_plain(texts, tokenizers_dir)))


def test_no_documents(spark, tokenizers_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(empty, "doc_id", os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"),
                                 os.path.join(tokenizers_dir, "piece_bpe_32k.model")).count() == 0
