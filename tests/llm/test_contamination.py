"""Tiling against a plain version, and contaminated documents with moved, cut and re-cased passages."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tripledger.llm.contamination import contaminated, repetitive_tiles, tiles

ITEMS = "item_id long, text string"


def plain_tiles(text, item, seed):
    """Greedy string tiling by comparing every place with every other."""
    used_text, used_item, covered = set(), set(), []
    while True:
        best = 0
        for i in range(len(item)):
            for t in range(len(text)):
                k = 0
                while (i + k < len(item) and t + k < len(text) and text[t + k] == item[i + k]
                       and t + k not in used_text and i + k not in used_item):
                    k += 1
                if k > best:
                    best, at = k, (t, i)
        if best < seed:
            return covered
        covered.append(best)
        used_text.update(range(at[0], at[0] + best))
        used_item.update(range(at[1], at[1] + best))


@settings(max_examples=300, deadline=None)
@given(st.text("abc", max_size=25), st.text("abc", min_size=2, max_size=15))
def test_tiles_follow_the_greedy_rule(text, item):
    seeds = [(t, i) for t in range(len(text) - 1) for i in range(len(item) - 1) if text[t:t + 2] == item[i:i + 2]]
    if not seeds:
        assert plain_tiles(text, item, 2) == []
        return
    found = tiles(*np.array(seeds).T, 2, len(item))
    expected = plain_tiles(text, item, 2)
    assert found[0][2] == expected[0]
    assert [n for _, _, n in found] == sorted((n for _, _, n in found), reverse=True)
    for t, i, n in found:
        assert text[t:t + n] == item[i:i + n]
    for side in (0, 1):
        words = [f[side] + k for f in found for k in range(f[2])]
        assert len(words) == len(set(words))


@settings(max_examples=500, deadline=None)
@given(st.text("abc", max_size=25), st.text("abc", min_size=2, max_size=15))
def test_tiling_by_words_follows_the_greedy_rule(text, item):
    found = repetitive_tiles(list(text), list(item), 2)
    assert [n for _, _, n in found][:1] == plain_tiles(text, item, 2)[:1]
    assert all(text[t:t + n] == item[i:i + n] for t, i, n in found)
    used = [{f[side] + k for f in found for k in range(f[2])} for side in (0, 1)]
    assert len(used[0]) == len(used[1]) == sum(n for _, _, n in found)
    left = [(t, i) for t in range(len(text) - 1) for i in range(len(item) - 1) if text[t:t + 2] == item[i:i + 2]
            and not {t, t + 1} & used[0] and not {i, i + 1} & used[1]]
    assert not left


def test_tables_of_equal_numbers(documents, spark):
    bench = spark.createDataFrame([(1, "0 " * 900), (2, "0 1 " * 450 + "end of it all now"), (3, "0 " * 300 + "7 8 9 " * 300)], ITEMS)
    texts = ["0 " * 1_000_000, "0 1 " * 30_000, "0 " * 50]
    rows = contaminated(documents(texts), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.covered_words, r.tiles) for r in rows) == [(0, 1, 900, 1), (1, 2, 900, 1)]


def test_documents(documents, spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(40)] for _ in range(6)]
    prose = lambda n: " ".join(word() for _ in range(n))
    whole, moved = " ".join(items[0]), " ".join(items[1][20:] + [word()] + items[1][:20])
    texts = [None, "", prose(200), f"{prose(90)} {whole.upper()}! {prose(50)}", f"{prose(9)}\n{moved}",
             f"{prose(30)} {' '.join(items[2][:12])}", " ".join(items[3]) + " " + " ".join(items[4]), "be " * 30000, whole, whole]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "be " * 40)], ITEMS)
    expected = [(3, 0), (4, 1), (6, 3), (6, 4), (7, 92), (8, 0), (9, 0)]
    for block_bytes in (1 << 20, 400):
        found = contaminated(documents(texts), bench, block_bytes=block_bytes).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == expected
        assert all(r.coverage == 1 for r in found)
    assert contaminated(documents([]), bench).collect() == []
    assert contaminated(documents(texts), bench.limit(0)).collect() == []


def test_short_items_and_scripts_without_spaces(documents, spark):
    chinese, japanese, thai = "长江是亚洲最长的河流，流经十一个省份。", "富士山は日本で一番高い山です", "แม่น้ำเจ้าพระยาไหลผ่านกรุงเทพ"
    items = [chinese, japanese, thai, "Who wrote Hamlet?", "seven tall grey herons stood—quite still—there", "河流", "..."]
    bench = spark.createDataFrame(list(enumerate(items)), ITEMS)
    texts = [f"很久以前有人说过{chinese}后来大家都忘记了。", f"昔の人は{japanese}と言いました。", f"เขาบอกว่า{thai}ทุกวัน",
             "They asked: “who wrote Hamlet”, and who wrote Hamlet first.", "Seven tall grey herons stood – quite still – there.",
             "Hamlet wrote: who?", "who wrote Hamlet", "没有别的", None]
    rows = contaminated(documents(texts), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 0), (0, 5), (1, 1), (2, 2), (3, 3), (4, 4), (6, 3)]
    assert all(r.coverage == 1 for r in rows)
