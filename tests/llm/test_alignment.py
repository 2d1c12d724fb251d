"""Token alignments against a comparison of every two tokens. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import pytest

from cityflow.llm import alignment
from cityflow.llm.alignment import align_tokens, gallop, load_tokenizer

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
TEXTS = [
    None, "", " ", "a", "Unbelievable!  Two  spaces", "naïve café ＡＢＣ ﬁn", "▁ is a token's space", "<|endoftext|> and <s> are text", "\n\ttab\r\nend ",
    "日本語のテキスト", "🙂🙃 emoji", "x\x00y", "Unbelievable!  Two  spaces", "the the the", "antidisestablishmentarianism " * 300,
]


def slow_alignment(texts: list) -> list[tuple]:
    (encode_a, bytes_a), (encode_b, bytes_b) = map(load_tokenizer, FILES)
    linked, groups = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        spans = []
        for encode, table in ((encode_a, bytes_a), (encode_b, bytes_b)):
            ids, end, mine = encode(text) if text else [], 0, []
            for i in ids:
                mine.append((i, end, end + len(table[i])))
                end += len(table[i])
            spans.append(mine if b"".join(table[i] for i in ids) == whole else [])
        a, b = spans if all(spans) else ([], [])
        linked.append((len(a), len(b), [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]))
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        cut = [[[str(i) for i, _, e in side if low < e <= high] for side in (a, b)] for low, high in zip([0, *ends], ends)]
        groups.append(";".join("|".join(map(",".join, g)) for g in cut))
    count = Counter(pair for _, _, links in linked for pair in set(links))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(n, best.get(i, 0))
    return [
        (n_a, n_b, g.count(";") + 1 if g else 0, len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
         hashlib.sha256(g.encode()).hexdigest() if g else "")
        for (n_a, n_b, links), g in zip(linked, groups)
    ]


def test_gallop_finds_what_a_binary_search_finds():
    rng = random.Random(1)
    for _ in range(300):
        long = sorted(rng.sample(range(200), rng.randrange(1, 60)))
        short = sorted(rng.sample(range(long[-1] + 1), rng.randrange(min(long[-1] + 1, 20))))
        assert gallop(short, long) == [bisect_left(long, v) for v in short]


@pytest.mark.parametrize("sent", [1_000_000, 20])
def test_alignment_equals_a_comparison_of_all_tokens(spark, monkeypatch, sent):
    """With few pairs sent to every task, most counts come from the shuffled join."""
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent)
    rows = [(None if i == 3 else i // 2, t, "x", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, row int")
    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = sorted(((r[0], *e) for r, e in zip(rows, slow_alignment(TEXTS))), key=str)
    for first in (FILES[0], RANKS):
        assert sorted(map(tuple, align_tokens(docs, first, FILES[1]).select(columns).collect()), key=str) == expected


def test_no_documents_give_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
