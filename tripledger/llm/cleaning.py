"""Line-first cleaning: rules judge each line, failing lines go, and documents that lose too much are rejected.

The document-level figures (words, symbols, repeated lines and repeated word windows) are computed in
the same pass over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.llm.blocks import TextBlock, mix, text_blocks, windows

# Words that menus, buttons and footers are made of, by language.
NAVIGATION = {
    "en": """about account back cart categories category comments contact faq forum help home login logout menu next page
        previous print privacy profile register reply search settings share sign sitemap skip subscribe tags top""",
    "de": """abmelden anmelden datenschutz drucken hilfe impressum kategorien konto kontakt menü nächste registrieren
        startseite suche teilen übersicht vorherige warenkorb weiter zurück""",
    "es": """ayuda buscar carrito categorías compartir contacto cuenta imprimir iniciar inicio menú página privacidad
        registrarse siguiente volver anterior""",
    "fr": """accueil aide compte connexion contact imprimer inscription menu panier partager plan précédent recherche
        retour suivant catégories confidentialité""",
}
NAVIGATION_WORDS = frozenset(" ".join(NAVIGATION.values()).split())
# Phrases of notices that sites repeat, by language.
NOTICES = {
    "en": r"lorem ipsum|(?:enable|activate) javascript|javascript is (?:disabled|required)|cookies? (?:policy|settings|preferences)"
          r"|we use cookies|all rights reserved|terms of (?:use|service)|privacy policy|click here to|subscribe to our"
          r"|page not found|access denied",
    "de": r"(?:wir verwenden|verwendet) cookies|cookie-(?:einstellungen|richtlinie)|alle rechte vorbehalten"
          r"|allgemeine geschäftsbedingungen|javascript aktivieren|datenschutzerklärung|nutzungsbedingungen|seite nicht gefunden"
          r"|zugriff verweigert|newsletter abonnieren",
    "es": r"(?:utilizamos|usamos|utiliza|usa) cookies|política de (?:cookies|privacidad)|todos los derechos reservados"
          r"|(?:términos|condiciones) de (?:uso|servicio)|(?:active|activar|habilite) javascript|haga clic aquí"
          r"|página no encontrada|acceso denegado",
    "fr": r"(?:nous utilisons des|utilise des) cookies|politique de (?:cookies|confidentialité)|tous droits réservés"
          r"|conditions (?:générales|d'utilisation)|activer javascript|cliquez ici|page introuvable|accès refusé",
}
# Searched in lower-case lines, from the start of a word on: both spare most attempts.
BOILERPLATE = re.compile(rf"\b(?:{'|'.join(NOTICES.values())})")
CLOSING = frozenset(".!?:;,\"'”’»)]…。！？")
SEPARATORS = "|»›•"
SYMBOLS = "#*$%&<>{}=~^\\"
WORD = re.compile("[^\x20\x09-\x0D]+")
STRETCH_WORDS = 200
PHRASE_WORDS = 8
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class CleaningRules:
    """Limits of the cleaning; shares are of a document's or a line's words."""

    least_words: int = 50
    most_repeated_share: float = 0.5
    least_kept_share: float = 0.5
    most_symbol_share: float = 0.25
    most_capital_share: float = 0.6
    least_distinct_share: float = 0.3
    most_notice_share: float = 0.25


def _repetitive(words: list[str], least_distinct: float) -> bool:
    """Whether too few words are distinct in stretches of a fixed length, or too few phrases in the whole line.

    The distinct share of single words falls in any text as it grows, so it's only taken within stretches.
    Phrases of several words hardly recur in good text of any length; they show long passages said again.
    """
    n = len(words)
    if len(set(words)) >= least_distinct * n:
        return False
    if sum(len(set(words[i:i + STRETCH_WORDS])) for i in range(0, n, STRETCH_WORDS)) < least_distinct * n:
        return True
    phrases = np.fromiter(map(hash, zip(*[islice(words, k, None) for k in range(PHRASE_WORDS)])), np.int64)
    return len(np.unique(phrases)) < least_distinct * len(phrases)


def line_fault(line: str, rules: CleaningRules = CleaningRules()) -> str | None:
    """Why a line fails, or None: boilerplate, navigation, symbols, shouting, repetition or punctuation.

    Lines without a word never fail, so that paragraph breaks stay.
    """
    words = line.split()
    n = len(words)
    if not n:
        return None
    # A sentence may speak of a privacy policy; a notice consists of little else.
    if n <= 40 and sum(len(m.split()) for m in BOILERPLATE.findall(line.lower())) > rules.most_notice_share * n:
        return "boilerplate"
    bars = sum(line.count(mark) for mark in SEPARATORS)
    if bars >= 3 and 4 * bars >= n:
        return "navigation"
    if n <= 12 and 2 * sum(w.strip(".,:;|").lower() in NAVIGATION_WORDS for w in words) > n:
        return "navigation"
    if sum(map(line.count, SYMBOLS)) > rules.most_symbol_share * n + 1:
        return "symbols"
    if n >= 5 and sum(map(str.isupper, words)) > rules.most_capital_share * n:
        return "shouting"
    if n >= 10 and _repetitive(words, rules.least_distinct_share):
        return "repetition"
    if n < 4 and line.rstrip()[-1] not in CLOSING:
        return "punctuation"
    return None


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, the words inside three-word windows that occur at least twice in it."""
    grams, gram_bounds = windows(hashes, bounds, 3)
    counts = np.diff(gram_bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    _, which, seen = np.unique(grams ^ mix(text.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = np.flatnonzero(seen[which] > 1)
    at = bounds[:-1][text[again]] + again - gram_bounds[:-1][text[again]]
    inside = np.zeros(len(hashes) + 1, np.int64)
    for k in range(3):
        inside[at + k] = 1
    sums = np.append(0, np.cumsum(inside))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _clean_block(block: TextBlock, rules: CleaningRules) -> dict[str, object]:
    words = block.runs()
    lead = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=lead[1:])
    chars = np.append(0, np.cumsum(lead[words.ends] - lead[words.starts]))[words.bounds]
    symbols = np.append(0, np.cumsum(_SYMBOLS[block.data]))[block.bounds]
    texts, kept_words, repeated_lines = [], [], []
    for i in range(len(block)):
        seen: set[str] = set()
        stay, count, again = [], 0, 0
        for line in block.text(i).split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
            if line_fault(line, rules) is None:
                stay.append(line)
                count += len(WORD.findall(line))
        texts.append("\n".join(stay))
        kept_words.append(count)
        repeated_lines.append(again)
    return {"n_words": np.diff(words.bounds), "word_chars": np.diff(chars), "n_symbols": np.diff(symbols),
            "n_dup_lines": repeated_lines, "n_repeat_words": _repeated_words(words.hashes(), words.bounds),
            "n_kept_words": kept_words, "clean_text": texts}


def clean_lines(docs: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Judge every line of every text and keep the documents that hold enough good text.

    Returns doc_id, the figures of the whole text (n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words), n_kept_words and clean_text (the lines that passed), base_failed (too few words, or
    too many inside repeated three-word windows) and kept. A document is kept unless base_failed or its
    failing lines hold more than the allowed share of its words. A NULL text counts as empty and is
    not kept. Repeated rows are judged one by one; other columns of ``docs`` are not read.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                found = _clean_block(block, rules)
                yield pa.record_batch([rows.column("doc_id"), *[pa.array(found[c], t) for c, t in kinds.items()]],
                                      ["doc_id", *kinds])

    kinds = {c: pa.int64() for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                     "n_kept_words")} | {"clean_text": pa.string()}
    schema = T.StructType([docs.schema["doc_id"], *[
        T.StructField(c, T.StringType() if c == "clean_text" else T.LongType()) for c in kinds]])
    found = docs.select("doc_id", "text").mapInArrow(judge, schema)
    failed = (F.col("n_words") < rules.least_words) | (
        F.col("n_repeat_words") > rules.most_repeated_share * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("n_kept_words") >= rules.least_kept_share * F.col("n_words")))


def clean_documents(docs: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The documents that ``clean_lines`` keeps, with only the lines that passed; all other columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                found = _clean_block(block, rules)
                n, repeated, good = (np.asarray(found[c]) for c in ("n_words", "n_repeat_words", "n_kept_words"))
                kept = ((n >= rules.least_words) & (repeated <= rules.most_repeated_share * n)
                        & (good >= rules.least_kept_share * n))
                at = rows.schema.get_field_index("text")
                yield rows.set_column(at, "text", pa.array(found["clean_text"], pa.string())).filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
