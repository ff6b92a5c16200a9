"""Length histogram figures equal a direct count."""

import os

from tokenizers import Tokenizer

from tripledger.llm.lengths import context_limits, length_histogram, length_quantiles


def test_limits_match_direct_counts(documents, vocabulary):
    texts = [None, "", "a", "a", "b c"] + ["word " * n for n in range(0, 3000, 170)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = [len(tokenizer.encode(t or "").ids) for t in texts]
    limits = context_limits(length_histogram(documents(texts), vocabulary))
    rows = limits.collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        limit = r.context_limit
        assert r.documents == lengths.count(limit)
        assert r.documents_over == sum(n > limit for n in lengths)
        assert r.tokens_over == sum(n for n in lengths if n > limit)
        assert r.total_tokens == sum(lengths)
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert abs(r.share_within - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12
    got = {r.share: r.length for r in length_quantiles(limits, [0.5, 1.0]).collect()}
    assert got == {0.5: sorted(lengths)[(len(lengths) + 1) // 2 - 1], 1.0: max(lengths)}


def test_no_documents(documents, vocabulary):
    assert context_limits(length_histogram(documents([]), vocabulary)).collect() == []
