"""Alignment of two tokenizers against a plain version that tokenizes and walks each text whole."""

import hashlib
import os
from bisect import bisect_left
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from strata.llm import token_alignment

SCHEMA = "doc_id long, text string, row long, links string, count int"
# Made-up texts: white space in odd places, names of special tokens, bytes without pieces, a letter that B writes for spaces.
TEXTS = [
    None, "", " ", "a", "a ", "  a  b \n c\n\n d ", "The house, the street; the house.", "x <|endoftext|> y </s> <s>", "½ ﬁ 漢字 🙂 ünïcode",
    "a▁b", "tab\tand\rreturn \x1c end", "word " * 300, "no" * 3000, "unhappiness tokenization misaligned", "\x00 zero", "a　b\xa0 c",
]


def plain(texts: dict) -> dict:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    letters, found, counts = token_alignment.byte_letters(), {}, Counter()
    for key, text in texts.items():
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        spelled_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        spelled_b = [bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == f" {text}".encode():
            found[key] = (0, 0, [], [])
            continue
        groups, links, group, at, i = [], [], ([], []), [0, 0], 0
        for j, piece in enumerate(spelled_b):
            group[1].append(ids_b[j])
            at[1] += len(piece)
            while at[0] < at[1]:
                at[0] += len(spelled_a[i])
                group[0].append(ids_a[i])
                i += 1
            if at[0] == at[1]:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                links.append((group[0][-1], group[1][-1]))
                group = ([], [])
        found[key] = (len(ids_a), len(ids_b), groups, links)
        counts.update(links)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return {
        key: (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
              hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for key, (n_a, n_b, groups, links) in found.items()
    }


def test_scores_equal_those_of_whole_texts(spark):
    texts = dict(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, x, 1, "x", 2) for i, x in texts.items()], SCHEMA)
    found = {r[0]: tuple(r)[1:] for r in token_alignment.score_links(docs).collect()}
    assert found == plain(texts)


def test_pairs_that_are_common_and_rare_score_alike(spark, monkeypatch):
    texts = dict(enumerate(TEXTS * 2))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", 20)
    monkeypatch.setattr(token_alignment, "BATCH_CHARS", 50)
    assert {r[0]: tuple(r)[1:] for r in token_alignment.score_links(docs).collect()} == plain(texts)


def test_null_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, "c"), (7, "d")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in token_alignment.score_links(docs).collect()) == [(0, 2, 4), (0, 2, 4), (7, 1, 1), (7, 1, 1)]
    assert not token_alignment.score_links(docs.limit(0)).count()


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
def test_galloping_finds_all_common_numbers(short, long):
    short, long = sorted(short), sorted(long)
    common = sorted({*short} & {*long})
    assert token_alignment.common_ends(short, long) == [(bisect_left(short, x), bisect_left(long, x)) for x in common]
