"""Line rules, document figures against plain Python, and the verdict."""

import re
from pydoc_data.topics import topics

import pytest

from tripledger.llm.cleaning import clean_documents, clean_lines, line_fault

WORD = re.compile("[^\x20\x09-\x0d]+")
PROSE = "The river rises in the hills and runs past three small towns before it meets the sea"


@pytest.mark.parametrize(("line", "fault"), [
    (PROSE + ".", None), ("", None), ("   ", None), ("River", "punctuation"), ("Well done.", None),
    ("Home | About | Contact | Login", "navigation"), ("previous next search help login", "navigation"),
    ("We use cookies to improve this site.", "boilerplate"), ("a### b$$$ c%%% d&&&", "symbols"),
    ("BUY NOW AND SAVE MORE TODAY!!", "shouting"), ("go " * 30, "repetition"),
])
def test_line_rules(line, fault):
    assert line_fault(line) == fault


def test_long_lines_fail_for_repetition_only(documents):
    words = " ".join(topics[name] for name in sorted(topics)).split()[:20000]
    assert len(words) == 20000 and len(set(words)) < 0.3 * len(words)
    manual = " ".join(words)
    assert line_fault(manual) is None
    passage = " ".join(words[:400])
    assert line_fault(" ".join([passage] * 20)) == "repetition"
    assert line_fault("to be or not to be " * 3000) == "repetition"
    row = clean_lines(documents([manual])).first()
    assert row.kept and row.n_kept_words == 20000 and row.clean_text == manual


def plain(text):
    words = WORD.findall(text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_figures_and_verdicts(documents):
    story = "\n".join(" ".join(f"{w}{i}" for w in PROSE.lower().split()) + "." for i in range(5))
    texts = [None, "", " \n\t", "é😀 a b c", "a b c a b c a b c", "x\nx\n x\nx\n\n\n", story,
             story + "\nHome | About | Contact | Login", "A | B | C | D | E |\n" * 30, story + "\n" + "GO AWAY NOW OR PAY MORE!!\n" * 40,
             "tail x y z tail x y z\x0b#*$%&|<>", "one " * 20000]
    rows = {r.doc_id: r for r in clean_lines(documents(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:-1]):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text or ""), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert [i for i, r in sorted(rows.items()) if r.kept] == [6, 7]
    assert rows[6].clean_text == rows[7].clean_text == story
    assert rows[11].n_repeat_words == 20000
    cleaned = clean_documents(documents(texts))
    assert cleaned.schema == documents(texts).schema
    assert sorted((r.doc_id, r.text, r.lang) for r in cleaned.collect()) == [(6, story, "en"), (7, story, "en")]


def test_no_documents(documents):
    assert clean_lines(documents([])).collect() == []
